"""Label postings using prioritized keyword rules from a user-maintained table.

Rules are compiled into column expressions, so text is matched during the scan without being joined
or shuffled. A rule table that is too large for a single expression is applied in batches.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobmetrics.functions.keywords import FALLBACK_LABEL, FALLBACK_RANK
from jobmetrics.operators.cleaning import deduplicate_postings
from jobmetrics.operators.summaries import first_per_group
from jobmetrics.sources.postings import read_valid
from jobmetrics.sources.tables import Inputs, read_table
from jobmetrics.sources.workspace import materialize, stored_result

SEARCHABLE_COLUMNS = (
    "business_title",
    "job_description",
    "minimum_qual_requirements",
    "preferred_skills",
)
RULES_PER_BATCH = 500

_RULE_RESULTS_TYPE = (
    "array<struct<rule_set: string, rule_id: bigint, label: string, label_rank: int>>"
)


def _batch_rules(rules: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    rule_iter = rules.toLocalIterator()
    while batch := list(islice(rule_iter, batch_size)):
        yield batch


def _first_match_index(rules: Sequence[Row]) -> Column:
    """Return the index of the first matching rule, or ``len(rules)`` if none matches."""
    matches = [
        F.when(
            F.contains(f"lowered_{rule.text_column}", F.lower(F.lit(rule.keyword))),
            index,
        )
        for index, rule in enumerate(rules)
        if rule.text_column in SEARCHABLE_COLUMNS
    ]
    return F.coalesce(*matches, F.lit(len(rules)))


def _build_rule_result(rules: Sequence[Row], match_index: Column) -> Column:
    def get_field(field: str, fallback: object) -> Column:
        return F.lit([*(rule[field] for rule in rules), fallback])[match_index]

    return F.struct(
        F.lit(rules[0].rule_set),
        get_field("rule_id", None).cast("bigint"),
        get_field("label", FALLBACK_LABEL),
        get_field("label_rank", FALLBACK_RANK),
    )


def _apply_rule_batch(
    postings: DataFrame, batch: Sequence[Row], keep: Sequence[str]
) -> DataFrame:
    rule_sets = [list(rules) for _, rules in groupby(batch, lambda rule: rule.rule_set)]
    match_indices = [
        _first_match_index(rules).alias(f"winner_{i}")
        for i, rules in enumerate(rule_sets)
    ]
    results = [
        _build_rule_result(rules, F.col(f"winner_{i}"))
        for i, rules in enumerate(rule_sets)
    ]
    evaluated = deduplicate_postings(postings, *keep, *match_indices)
    return evaluated.select(*keep, F.inline(F.array(*results).cast(_RULE_RESULTS_TYPE)))


@stored_result
def _apply_rule_batches(
    postings: DataFrame, pages: Iterator[list[Row]], keep: Sequence[str]
) -> DataFrame:
    """Deduplicate once, apply each batch, and keep the first match per posting and rule set."""
    texts = deduplicate_postings(
        postings, *keep, *[f"lowered_{name}" for name in SEARCHABLE_COLUMNS]
    )
    texts = materialize(texts.withColumn("posting_no", F.monotonically_increasing_id()))
    batch_results = [
        materialize(
            _apply_rule_batch(texts, batch, ["posting_no", *keep]).withColumn(
                "page", F.lit(i)
            )
        )
        for i, batch in enumerate(pages)
    ]
    candidates = reduce(DataFrame.unionByName, batch_results)
    no_match = F.col("rule_id").isNull()
    first_matches = first_per_group(
        candidates, ["posting_no", "rule_set"], no_match, "page"
    )
    return first_matches.drop("posting_no", "page")


def label_postings(
    valid_postings: DataFrame,
    rules: DataFrame,
    keep: Sequence[str],
    rules_per_page: int = RULES_PER_BATCH,
) -> DataFrame:
    """Return the ``keep`` columns and the first matching rule per distinct posting and rule set.

    ``valid_postings`` holds curated postings or the output of :func:`prepare_keyed_postings`.
    """
    postings = valid_postings.withColumns(
        {f"lowered_{name}": F.lower(name) for name in SEARCHABLE_COLUMNS}
    )
    rules = rules.orderBy("rule_set", "priority", "rule_id")
    first_rules = rules.take(rules_per_page + 1)
    if len(first_rules) <= rules_per_page:
        return _apply_rule_batch(postings, first_rules, keep)
    return _apply_rule_batches(postings, _batch_rules(rules, rules_per_page), keep)


def keyword_rule_labels(spark: SparkSession, data: Inputs) -> DataFrame:
    """Label each posting once per rule set in ``keyword_rules``, such as seniority or license.

    Keywords are matched as literal, case-insensitive substrings. The match with the lowest priority
    value is used, with ties broken by lowest ``rule_id``. If none matches, the label is ``Other``.
    """
    rules = read_table(spark, data, "keyword_rules")
    keep_columns = ["job_id", "posting_type", "business_title"]
    return label_postings(read_valid(spark, data), rules, keep_columns)
