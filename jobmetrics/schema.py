"""Schemas of the input tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A raw posting. Dates are strings because their format varies across exports.
POSTING_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("agency", StringType()),
        StructField("posting_type", StringType()),
        StructField("number_of_positions", IntegerType()),
        StructField("business_title", StringType()),
        StructField("civil_service_title", StringType()),
        StructField("title_code_no", StringType()),
        StructField("job_category", StringType()),
        StructField("full_time_part_time_indicator", StringType()),
        StructField("salary_range_from", DoubleType()),
        StructField("salary_range_to", DoubleType()),
        StructField("salary_frequency", StringType()),
        StructField("work_location", StringType()),
        StructField("division_work_unit", StringType()),
        StructField("job_description", StringType()),
        StructField("minimum_qual_requirements", StringType()),
        StructField("preferred_skills", StringType()),
        StructField("posting_date", StringType()),
        StructField("post_until", StringType()),
    ]
)
POSTING_COLUMNS = tuple(POSTING_SCHEMA.names)

# A change feed record: the change type and timestamps, followed by the listing's full after-image.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("change_type", StringType()),
        StructField("posting_updated", TimestampType()),
        StructField("process_date", TimestampType()),
        *POSTING_SCHEMA.fields,
    ]
)

# A vacancy usually has an internal and an external listing, which are updated independently.
LISTING_KEY = ("job_id", "posting_type")

# Columns that an export must contain to compute the KPIs.
REQUIRED_COLUMNS = (
    "agency",
    "business_title",
    "job_category",
    "salary_range_from",
    "salary_range_to",
    "work_location",
    "minimum_qual_requirements",
    "preferred_skills",
    "posting_date",
    "post_until",
)
