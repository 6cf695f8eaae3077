"""Reference export parser built on Python's ``csv`` module, used to validate the Spark jobs."""

import csv
import io
import re
from datetime import datetime

import pyarrow.parquet as pq

from jobmetrics.schema import POSTING_COLUMNS, REQUIRED_COLUMNS

_INTEGER_BITS = {"job_id": 63, "number_of_positions": 31}
NUMBER_COLUMNS = (*_INTEGER_BITS, "salary_range_from", "salary_range_to")


def _try_parse(parse, text: str, extra_chars: str):
    try:
        return parse(text) if set(text) <= set(f"0123456789{extra_chars}") else None
    except ValueError:
        return None


def parse_field(name: str, text: str):
    """Parse a field as the type of the named posting column, returning None if empty or invalid."""
    if name in _INTEGER_BITS:
        number = _try_parse(int, text, " +-")
        limit = 2 ** _INTEGER_BITS[name]
        return number if number is not None and -limit <= number < limit else None
    if name in NUMBER_COLUMNS:
        return _try_parse(float, text, " +-.eE")
    return text or None


def inferred_type(values: list[str]) -> str:
    """Infer the narrowest Spark SQL type for a list of non-empty field values."""

    def is_timestamp(text: str) -> bool:
        pattern = re.sub(r"\.9+\Z", ".", re.sub("[0-9]", "9", text).replace("T", " "))
        matches_format = pattern in (
            "9999-99-99",
            "9999-99-99 99:99:99",
            "9999-99-99 99:99:99.",
        )
        return (
            matches_format
            and _try_parse(datetime.fromisoformat, text, "-:.T ") is not None
        )

    checks = {
        "bigint": lambda text: re.fullmatch("-?[0-9]{1,18}", text),
        "double": lambda text: text == "NaN"
        or _try_parse(float, text, "+-.eE") is not None,
        "timestamp": is_timestamp,
    }
    return next(
        (name for name, check in checks.items() if values and all(map(check, values))),
        "string",
    )


class Export:
    """A parsed CSV export file."""

    def __init__(
        self, file_id: int, file_name: str, delivered_at: datetime, content: str
    ) -> None:
        self.file_id = file_id
        self.file_name = file_name
        self.delivered_at = delivered_at
        buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        self.header, *self.records = [
            record for record in csv.reader(buffer) if record
        ] or [[]]
        self.names = [re.sub("[ /-]", "_", field.lower()) for field in self.header]
        numbered = enumerate(self.records, 1)
        self.malformed = [
            (i, record) for i, record in numbered if len(record) != len(self.names)
        ]

    @property
    def status(self) -> str:
        if not self.names:
            return "empty"
        if len(set(self.names)) < len(self.names):
            return "name_collision"
        return "ok" if set(REQUIRED_COLUMNS) <= set(self.names) else "missing_column"

    @property
    def texts(self) -> list[dict[str, str]]:
        """Well-formed records as raw strings keyed by column name; empty if the header is invalid."""
        records = self.records if self.status == "ok" else []
        return [
            dict(zip(self.names, row)) for row in records if len(row) == len(self.names)
        ]

    @property
    def postings(self) -> list[dict]:
        return [
            {name: parse_field(name, row.get(name, "")) for name in POSTING_COLUMNS}
            for row in self.texts
        ]


def read_reference_exports(data_dir: str) -> list[Export]:
    """Read the exports in a data directory, sorted by delivery time and file ID."""
    rows = pq.read_table(f"{data_dir}/posting_files.parquet").to_pylist()
    return sorted(
        (Export(**row) for row in rows), key=lambda f: (f.delivered_at, f.file_id)
    )
