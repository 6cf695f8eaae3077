"""Expressions for parsing and casting CSV text stored in a column.

``from_csv`` parses a single record with a known schema and cannot distinguish missing fields from
empty ones. These expressions parse whole files with any schema and preserve the field count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from jobmetrics.functions.dates import parse_date

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Repeated groups are possessive, so long fields match in linear time without growing the stack.
# The inner character classes stay greedy because Java has a faster loop for greedy quantifiers.
_OPEN_QUOTED_FIELD = r'"(?:[^"]+|"")*+'
_QUOTED_FIELD = f'{_OPEN_QUOTED_FIELD}"'
_RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED_FIELD}|"|\r(?!\n))++'
_FIELD_AND_COMMA = rf"((?:{_QUOTED_FIELD})?+[^,]*),"

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TIMESTAMP = r"\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?)?"


def _strip_bom(content: Column) -> Column:
    has_bom = content.startswith(BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside an unterminated quoted field."""
    return _is_full_match(
        line, f'(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*,)*+{_OPEN_QUOTED_FIELD}'
    )


def first_record(content: Column) -> Column:
    """Return the raw text of a file's first record, or null if there are no records."""
    return F.regexp_substr(_strip_bom(content), F.lit(_RECORD))


def split_records(content: Column) -> Column:
    """Split a file into raw records, skipping empty lines and preserving quoted line breaks."""
    return F.regexp_extract_all(_strip_bom(content), F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Backslashes are not treated as escape characters."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.transform(fields, _unquote)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field if ``data_type`` is numeric. Empty fields and invalid numbers become null."""
    if isinstance(data_type, IntegralType):
        return F.when(_is_full_match(F.trim(text), _INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(_is_full_match(F.trim(text), _DECIMAL), text.try_cast(data_type))
    return F.when(text != "", text)


def check_castable_types(text: Column) -> dict[str, Column]:
    """Check whether a field can be cast to each inferable type, ordered narrowest first."""
    return {
        "bigint": _is_full_match(text, r"-?\d{1,18}"),
        "double": _is_full_match(text, f"{_DECIMAL}|NaN"),
        "timestamp": _is_full_match(text, _TIMESTAMP) & parse_date(text).isNotNull(),
    }
