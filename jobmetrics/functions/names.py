"""Export header normalization and column name quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each of these characters is replaced with one underscore in column names.
_SEPARATORS = " /-"
_UNDERSCORES = "_" * len(_SEPARATORS)


def normalize_name(header: str) -> str:
    """The column name for a header, such as ``division_work_unit`` for ``Division/Work Unit``."""
    return header.lower().translate(str.maketrans(_SEPARATORS, _UNDERSCORES))


def normalized_name(header: Column) -> Column:
    """Normalize a column of headers using the same rules as :func:`normalize_name`."""
    return F.translate(F.lower(header), _SEPARATORS, _UNDERSCORES)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"
