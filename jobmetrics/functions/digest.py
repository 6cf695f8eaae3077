"""Fixed-size hashes for comparing wide rows without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampType,
)

from jobmetrics.functions.names import quoted

_DIGEST_BYTES = 32


def _field_to_json_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalizes -0.0 to 0.0.
        return f"string({name} + 0D)"
    if isinstance(field.dataType, TimestampType):
        return f"string(unix_micros({name}))"
    if isinstance(field.dataType, BinaryType):
        return f"hex({name})"
    if isinstance(field.dataType, AtomicType):
        return f"string({name})"
    return f"nvl2({name}, to_json(array({name})), NULL)"


def canonical_text(field: StructField) -> Column:
    """Serialize a column to a string with the same equality semantics as ``GROUP BY``."""
    return F.expr(_field_to_json_sql(field))


def sha256(value: Column) -> Column:
    """Return the SHA-256 digest of a value as binary."""
    return F.unhex(F.sha2(value, _DIGEST_BYTES * 8))


def short_identity(text: Column) -> Column:
    """Return an equality key of at most 32 bytes: the text itself if short, else its digest."""
    return F.when(F.octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        sha256(text)
    )


def row_digest(schema: StructType) -> Column:
    """Hash all columns in ``schema`` with SHA-256. Nulls compare equal, as do NaNs.

    A 64-bit hash would start to collide at a few billion rows. With 256 bits, the probability of
    any collision among a trillion rows is below 1e-50.
    """
    # FE is the null marker and FF is the field delimiter. Neither byte occurs in UTF-8, so distinct
    # rows never have the same encoding.
    fields = ", ".join(
        f"coalesce({_field_to_json_sql(field)}, string(X'FE'))" for field in schema
    )
    return sha256(F.expr(f"concat_ws(string(X'FF'), {fields})"))
