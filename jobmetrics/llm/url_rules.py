"""URL classification using an allow/block list, with mined association rules as a fallback.

FP-growth finds itemsets of URL tokens that co-occur with a verdict in labelled URLs. Each itemset
is stored in an inverted index under its rarest token, so a URL is only tested against candidates it
could match. The labelled URLs are matched against the index first to compute exact support and
confidence. Itemsets that meet both thresholds become rules.
"""

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmetrics.llm.columns import column, text_or_empty, unpack_rows
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.settings import shuffle_partitions
from jobmetrics.sources.workspace import materialize, stored_result

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")

# URLs with more frequent tokens than this are split into several baskets for FP-growth.
_MAX_UNSPLIT_BASKET_TOKENS = 12
_SPLIT_BASKET_TOKENS = 9


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(url, _URL_PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct tokens prefixed with their URL component, such as ``host:casino``."""

    def extract_tokens(component: str, group: int) -> Column:
        text = F.lower(F.regexp_extract(url, _URL_PARTS, group))
        words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


@stored_result
def _apply_listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``rule`` and ``verdict`` for each ``key`` whose URL matches a listed rule."""
    rules = rules.select(
        F.lower("host").alias("domain"), F.col("path").alias("prefix"), "verdict"
    )
    rules = materialize(rules.dropna().filter(F.col("verdict").isin(ALLOW, BLOCK)))
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    def host_suffix(num_labels: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        )

    domains = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.lit(max_labels)), host_suffix)
    )
    candidates = urls.select("key", "path", F.explode(domains).alias("domain"))
    matches = join_materialized(candidates, rules, ["domain"]).filter(
        F.startswith("path", "prefix")
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == BLOCK, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("key").agg(F.max(precedence).alias("best"))
    return best_matches.select("key", "best.rule", "best.verdict")


def _match_antecedents(token_sets: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to every index entry whose ``antecedent`` is a subset of its ``tokens``."""
    probes = token_sets.withColumn("anchor", F.explode("tokens"))
    candidates = join_materialized(probes, index, ["anchor"])
    return candidates.filter(F.size(F.array_except("antecedent", "tokens")) == 0)


def _match_best_rules(token_sets: DataFrame, mined: DataFrame) -> DataFrame:
    """Return the ``best`` mined rule for each ``key`` whose ``tokens`` contain an antecedent.

    Rules are ranked by highest confidence, then shortest antecedent, then highest support.
    """
    precedence = F.struct(
        "confidence", -F.size("antecedent"), "support", "verdict", "antecedent"
    )
    return (
        _match_antecedents(token_sets, mined)
        .groupBy("key")
        .agg(F.max(precedence).alias("best"))
    )


def _split_large_baskets(baskets: DataFrame, rule_tokens: int) -> DataFrame:
    """Split large baskets so that any ``rule_tokens`` tokens of a URL still co-occur in ``items``.

    FP-growth has no maximum itemset size and would enumerate all 2^n subsets of n co-occurring
    tokens. Large baskets are therefore split into blocks, with one basket per block combination.
    """
    num_tokens = F.size("tokens")
    split_block_size = max(_SPLIT_BASKET_TOKENS // rule_tokens, 1)
    block_size = F.when(num_tokens <= _MAX_UNSPLIT_BASKET_TOKENS, num_tokens).otherwise(
        split_block_size
    )
    extra_blocks = F.greatest(
        F.ceil(num_tokens / block_size).cast("int") - rule_tokens, F.lit(0)
    )
    selected_blocks, min_block = [], F.lit(0)
    for i in range(rule_tokens):
        block_col = f"block_{i}"
        baskets = baskets.withColumn(
            block_col, F.explode(F.sequence(min_block, extra_blocks + i))
        )
        selected_blocks.append(
            F.slice("tokens", F.col(block_col) * block_size + 1, block_size)
        )
        min_block = F.col(block_col) + 1
    return baskets.select(F.concat(*selected_blocks, F.array("verdict")).alias("items"))


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, rule_tokens: int
) -> DataFrame:
    """Return every ``antecedent`` that co-occurs with one verdict at least ``min_count`` times.

    The result may also include less frequent antecedents.
    """
    split_baskets = materialize(_split_large_baskets(baskets, rule_tokens))
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(split_baskets.count(), min_count),
        numPartitions=shuffle_partitions(baskets.sparkSession),
    )
    antecedent = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    is_rule = (F.size(antecedent) < F.size("items")) & F.size("items").between(
        2, rule_tokens + 1
    )
    itemsets = fp_growth.fit(split_baskets).freqItemsets.filter(is_rule)
    return itemsets.select(antecedent.alias("antecedent")).distinct()


def _with_anchor_token(antecedents: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each ``antecedent`` with its rarest token as ``anchor``."""
    exploded = materialize(antecedents).withColumn("token", F.explode("antecedent"))
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("anchor")
    return (
        join_materialized(exploded, token_counts, ["token"])
        .groupBy("antecedent")
        .agg(rarest_token)
    )


def _compute_rule_metrics(baskets: DataFrame, index: DataFrame) -> DataFrame:
    """Compute exact ``hits`` and ``confidence`` per indexed antecedent and ``verdict``."""
    basket_counts = materialize(baskets.groupBy("tokens", "verdict").count())
    hits = _match_antecedents(basket_counts, index).groupBy(
        "antecedent", "anchor", "verdict"
    )
    hits = hits.agg(F.sum("count").alias("hits"))
    total_hits = F.sum("hits").over(Window.partitionBy("antecedent"))
    return hits.withColumn("confidence", F.col("hits") / total_hits)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with higher confidence than every rule on a proper subset of their antecedent."""
    masks = F.sequence(F.lit(0), F.pow(F.lit(2), F.size("antecedent")).cast("int") - 2)
    subset = F.filter("antecedent", lambda _, i: F.getbit("mask", i) == 1)
    subsets = rules.withColumn("mask", F.explode(masks)).withColumn("part", subset)
    subset_rules = rules.select("antecedent", "confidence").toDF("part", "rival")
    compared = join_materialized(subsets, subset_rules, ["part"], "left").groupBy(
        rules.columns
    )
    compared = compared.agg(F.coalesce(F.max("rival"), F.lit(0.0)).alias("rival"))
    return compared.filter(F.col("confidence") > F.col("rival")).drop("rival")


@stored_result
def mine_rules(
    labelled: DataFrame,
    url_column: str = "url",
    verdict_column: str = "verdict",
    min_support: float = 0.005,
    min_count: int = 3,
    min_confidence: float = 0.95,
    rule_tokens: int = 3,
) -> DataFrame:
    """Mine association rules (token ``antecedent`` -> ``verdict``) from URLs labelled allow or block.

    Returns every rule of up to ``rule_tokens`` tokens that meets ``min_confidence``, ``min_support``
    and ``min_count`` over the distinct labelled URLs. A rule is pruned if a rule on a proper subset
    of its antecedent has at least the same confidence. ``anchor`` is the rule's rarest token.

    URLs are never truncated; one with n frequent tokens costs O(n ** ``rule_tokens``). A null URL
    is treated as having no tokens. Rows with a null or unrecognized label are ignored, and the
    result is empty if there are no labelled rows.
    """
    if not 1 <= rule_tokens <= _SPLIT_BASKET_TOKENS:
        raise ValueError(f"rule_tokens must be from 1 to {_SPLIT_BASKET_TOKENS}")
    examples = labelled.select(
        text_or_empty(url_column).alias("url"), column(verdict_column).alias("verdict")
    )
    examples = examples.filter(F.col("verdict").isin(ALLOW, BLOCK)).distinct()
    examples = materialize(examples.withColumn("key", F.monotonically_increasing_id()))
    num_examples = max(examples.count(), 1)
    min_hits = max(math.ceil(round(min_support * num_examples, 6)), min_count, 1)

    token = F.explode(url_tokens(F.col("url"))).alias("token")
    occurrences = examples.select("key", "verdict", token)
    frequent_tokens = materialize(
        occurrences.groupBy("token").count().filter(F.col("count") >= min_hits)
    )
    baskets = join_materialized(
        occurrences, frequent_tokens, ["token"], "left_semi"
    ).groupBy("key", "verdict")
    baskets = materialize(
        baskets.agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    )

    index = materialize(
        _with_anchor_token(
            _mine_frequent_itemsets(baskets, min_hits, rule_tokens), frequent_tokens
        )
    )
    meets_thresholds = (F.col("hits") >= min_hits) & (
        F.col("confidence") >= min_confidence
    )
    rules = _prune_redundant_rules(
        materialize(_compute_rule_metrics(baskets, index).filter(meets_thresholds))
    )
    support = (F.col("hits") / num_examples).alias("support")
    return rules.select("antecedent", "verdict", "confidence", support, "anchor")


@stored_result
def _classify_distinct_urls(
    urls: DataFrame, listed: DataFrame, mined: DataFrame | None, default: str
) -> DataFrame:
    url = F.col("url")
    derived_cols = {
        "host": url_host(url),
        "path": url_path(url),
        "key": F.monotonically_increasing_id(),
    }
    urls = materialize(urls.distinct().withColumns(derived_cols))
    urls = materialize(urls.join(_apply_listed_rules(urls, listed), "key", "left"))
    if mined is None:
        mined = mine_rules(urls)
    unmatched = urls.filter(F.isnull("rule")).select(
        "key", url_tokens(url).alias("tokens")
    )
    return urls.join(_match_best_rules(unmatched, mined), "key", "left").select(
        "url",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "best.verdict", F.lit(default)).alias("verdict"),
        F.array_join("best.antecedent", " ").alias("mined_rule"),
        "best.confidence",
    )


def classify_urls(
    pages: DataFrame,
    listed: DataFrame,
    mined: DataFrame | None = None,
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to each row.

    ``listed`` has the columns ``host``, ``path`` and ``verdict``. A listed rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest match takes precedence
    (block over allow on ties) and is reported in ``rule``. Unmatched URLs fall back to the best
    matching ``mined`` rule, then to ``default``. If ``mined`` is omitted, rules are mined from the
    verdicts assigned by the listed rules.

    Null URLs and URLs without ``://`` get an empty host and path and the default verdict. Rules
    containing nulls are ignored. Duplicate rows are preserved but classified only once. Existing
    columns with the output names are overwritten, and empty input yields an empty result.
    """
    packed = pages.select(
        F.struct("*").alias("row"), text_or_empty(url_column).alias("url")
    )
    classified = join_materialized(
        packed,
        _classify_distinct_urls(packed.select("url"), listed, mined, default),
        ["url"],
    )
    return unpack_rows(classified, *_RESULT_COLUMNS)
