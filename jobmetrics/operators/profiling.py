"""Single-pass column profiling for any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobmetrics.functions.digest import canonical_text, short_identity


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with ``row_count``, ``null_count`` and exact ``distinct_count``.

    String columns also get ``blank_count`` (values that are empty or all spaces) and
    ``max_length``. Counts are pre-aggregated before the shuffle, and long values are shuffled as
    digests.
    """
    values = F.array(*[canonical_text(field) for field in df.schema])
    unpivoted = df.select(F.posexplode(values).alias("position", "value"))
    value = F.col("value")
    value_counts = unpivoted.groupBy(
        "position",
        short_identity(value).alias("identity"),
        F.length(value).alias("length"),
        (F.trim(value) == "").alias("is_blank"),
    ).count()
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("identity").isNull(), F.col("count"))).alias("null_count"),
        F.count("identity").alias("distinct_count"),
        F.sum(F.when(F.col("is_blank"), F.col("count"))).alias("blank_count"),
        F.max("length").alias("max_length"),
    )

    column_metadata = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(isinstance(field.dataType, StringType)).alias("is_text"),
        )
        for position, field in enumerate(df.schema)
    ]
    count_cols = ["row_count", "null_count", "distinct_count"]
    return (
        df.sparkSession.tvf.inline(F.array(*column_metadata))
        .join(column_stats, "position", "left")
        .fillna(0, [*count_cols, "blank_count"])
        .select(
            "column_name",
            *count_cols,
            F.when(F.col("is_text"), F.col("blank_count")).alias("blank_count"),
            F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
        )
    )
