"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. The first
four only filter rows and preserve all columns, regardless of their names. Every stage returns an
empty result for empty input.

When run as a script, the pipeline also assembles the sequences and writes them as shards.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmetrics.llm.compression_quality import drop_low_quality, train_quality_model
from jobmetrics.llm.exact_dedup import drop_duplicates
from jobmetrics.llm.jaccard_join import drop_near_duplicates
from jobmetrics.llm.language_id import drop_unidentified, train_identifier
from jobmetrics.llm.packing import assemble_sequences, pack_pieces
from jobmetrics.llm.queries import SEQUENCE_TOKENS, training_pieces
from jobmetrics.llm.sharding import assign_shards, write_shards
from jobmetrics.sources.outputs import new_version
from jobmetrics.sources.tables import Inputs, read_table
from jobmetrics.sources.workspace import (
    materialize,
    release,
    stored_result,
    temporary_tables,
)

_log = logging.getLogger("jobmetrics.llm")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop documents with no match or no letters.

    Documents with a null ``lang`` are excluded from training but are still classified.
    """
    return drop_unidentified(docs, train_identifier(docs))


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop documents predicted to be low quality.

    If no documents are labelled, all are kept.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (smallest id on ties)."""
    return drop_duplicates(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.75, 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.75)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset``."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Inputs) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_results = ()
    for name, stage in STAGES:
        docs = stored_result(stage)(spark, docs, sf_dir)
        if _log.isEnabledFor(logging.INFO):
            _log.info("%s gave %d rows", name, docs.count())
        release(*previous_results)
        previous_results = (docs,)
    return docs


@temporary_tables()
def publish_sequences(
    spark: SparkSession, data: Inputs, output_dir: str, shards: int
) -> None:
    """Run the pipeline and write the ``sequences`` table, replacing any previous version.

    The table has one row per training sequence and one directory per shard. A failed run publishes
    nothing.
    """
    sequences = materialize(assemble_sequences(run(spark, data)))
    with new_version(spark, f"{output_dir}/sequences") as version_dir:
        write_shards(assign_shards(sequences, "sequence_id", shards), version_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline CLI. The master and resources are configured through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the table of sequences")
    parser.add_argument(
        "--shards", type=int, default=16, metavar="N", help="default: 16"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobmetrics").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    publish_sequences(spark, options.data_dir, options.output_dir, options.shards)


if __name__ == "__main__":
    main()
