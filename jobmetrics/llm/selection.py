"""Apply keep/drop decisions computed on narrow summary tables to the full documents.

Ids may be null or duplicated, so documents are identified by a composite key of id and text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmetrics.llm.columns import column, text_or_empty
from jobmetrics.operators.lookup import join_materialized
from jobmetrics.sources.workspace import materialize

IDENTITY_COLUMNS = ["doc_id", "text_hash"]


def identity(id_column: str, text_column: str) -> list[Column]:
    """Return the column expressions for ``IDENTITY_COLUMNS``."""
    text_hash = F.xxhash64(text_or_empty(text_column))
    return [column(id_column).alias("doc_id"), text_hash.alias("text_hash")]


def identity_sort_fields() -> list[Column]:
    """Return struct fields that sort document keys by id, with nulls last."""
    return [F.isnull("doc_id").alias("lacks_id"), *map(F.col, IDENTITY_COLUMNS)]


def filter_kept_documents(
    docs: DataFrame, decisions_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row of ``docs`` per key marked ``kept``. Every row must have a decision.

    Only the exceptions, keys that are dropped or duplicated, are joined to the documents.
    """
    exceptions_df = materialize(
        decisions_df.groupBy(IDENTITY_COLUMNS)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
        .filter(~F.col("kept") | (F.col("repeats") > 1))
    )
    keyed_df = docs.select(
        *identity(id_column, text_column), F.struct("*").alias("row")
    )
    result_df = join_materialized(
        keyed_df, exceptions_df.select(IDENTITY_COLUMNS), IDENTITY_COLUMNS, "left_anti"
    )
    duplicate_keys_df = exceptions_df.filter("kept").select(IDENTITY_COLUMNS)
    if not duplicate_keys_df.isEmpty():
        deduped_df = join_materialized(
            keyed_df, duplicate_keys_df, IDENTITY_COLUMNS, "left_semi"
        ).dropDuplicates(IDENTITY_COLUMNS)
        result_df = result_df.unionByName(deduped_df)
    return result_df.select("row.*")
