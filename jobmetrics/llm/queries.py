"""Job entry points for the corpus operators. Each takes a session and a folder or named DataFrames.

The input tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``), ``pages`` (``page_id``, ``url``) and ``embeddings`` (``vec_id``, ``embedding``). Jobs
that train a model select a holdout set by a checksum of the document id, so their output can also
be used for evaluation. Documents with a null id are never held out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmetrics.llm.bpe import encode_and_decode
from jobmetrics.llm.columns import text_or_empty
from jobmetrics.llm.compression_quality import score_quality, train_quality_model
from jobmetrics.llm.exact_dedup import find_duplicates, without_whitespace
from jobmetrics.llm.jaccard_join import similarity_groups
from jobmetrics.llm.language_id import identify_languages, train_identifier
from jobmetrics.llm.lm_scoring import score_texts, train_language_model
from jobmetrics.llm.packing import pack_pieces, tokenize_pieces
from jobmetrics.llm.prefix_forest import nearest_neighbors
from jobmetrics.llm.sharding import assign_shards
from jobmetrics.llm.url_rules import ALLOW, BLOCK, classify_urls
from jobmetrics.sources.tables import Inputs, read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Explicit URL rules as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _is_held_out(num_folds: int, fold: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % num_folds).eqNullSafe(fold)


def document_shards(
    spark: SparkSession, data: Inputs, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for file verification.

    ``size`` is the text length in bytes plus one separator. ``law`` names the balance guarantee:
    ``rows`` means that shard row counts differ by at most one. ``grown_shard``, the assignment
    after adding one shard, is null because the id alone does not determine the shard.
    """
    text = text_or_empty("text")
    manifest_df = read_table(spark, data, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = assign_shards(manifest_df, "doc_id", num_shards)
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def language_model_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each document's log-probability under a model trained on 90% of the documents."""
    docs = read_table(spark, data, "documents")
    held_out = _is_held_out(10, 0)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicates(spark: SparkSession, data: Inputs) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    digest = F.sha2(without_whitespace(text_or_empty("text")), 256)
    docs = read_table(spark, data, "documents").withColumn("text_sha256", digest)
    return find_duplicates(docs, carry=["text_sha256"]).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, data: Inputs) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    groups_df = similarity_groups(
        read_table(spark, data, "documents"), width=5, similarity=0.75
    )
    return groups_df.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data: Inputs) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data, "documents")
    held_out = _is_held_out(4, 2)
    return identify_languages(docs, train_identifier(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def document_quality(spark: SparkSession, data: Inputs) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    docs = read_table(spark, data, "documents")
    held_out = _is_held_out(3, 1)
    labels_df = read_table(spark, data, "labels").filter(~held_out)
    score = F.col("quality_score")
    return score_quality(docs, train_quality_model(docs, labels_df)).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def training_pieces(
    docs: DataFrame, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, and add a checksum to each."""
    pieces_df = tokenize_pieces(docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(
    spark: SparkSession, data: Inputs, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return each piece's position."""
    pieces_df = training_pieces(read_table(spark, data, "documents"), tokenizer_file)
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Classify pages as allowed or blocked by ``URL_RULES`` or rules mined from their verdicts."""
    rules_df = spark.createDataFrame(
        URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(
        read_table(spark, data, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def similar_embeddings(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find the top 20 neighbors by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data, "embeddings")
    return nearest_neighbors(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, count=20
    )


def token_round_trip(
    spark: SparkSession, data: Inputs, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data, "documents"), tokenizer_file
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
