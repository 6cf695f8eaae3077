"""Reference SQL queries that define each job's expected output.

The queries target DuckDB and favor clarity over scalability. The tests compare each job against its
reference query. A ``${name}`` placeholder expands to ``name.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


@cache
def definition_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_definition(name: str) -> str:
    """Load a query with all includes expanded. It expects views named after the input tables."""
    sql = definition_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_sql_definition(match[1])})", sql)
