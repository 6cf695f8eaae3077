"""Builders for test input tables. All values, including the malformed ones, are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from jobmetrics.schema import POSTING_COLUMNS, POSTING_SCHEMA, UPDATE_SCHEMA

START = datetime(2024, 1, 1, tzinfo=UTC)

SCHEMAS = {
    "postings": to_arrow_schema(POSTING_SCHEMA),
    "posting_updates": to_arrow_schema(UPDATE_SCHEMA),
    "posting_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "delivered_at": pa.timestamp("us", "UTC"),
            "content": pa.string(),
        }
    ),
    "keyword_rules": pa.schema(
        {
            "rule_id": pa.int64(),
            "rule_set": pa.string(),
            "text_column": pa.string(),
            "priority": pa.int32(),
            "keyword": pa.string(),
            "label": pa.string(),
            "label_rank": pa.int32(),
        }
    ),
}


def posting(pay: float | None = None, **values) -> dict:
    """Build a valid raw posting; ``pay`` sets both bounds of its salary range."""
    defaults = dict.fromkeys(POSTING_COLUMNS) | {
        "job_id": 1,
        "agency": "Ferry Office",
        "posting_type": "External",
        "business_title": "Deckhand",
        "job_category": "Transit",
        "salary_range_from": 40_000.0 if pay is None else float(pay),
        "salary_range_to": 50_000.0 if pay is None else float(pay),
        "salary_frequency": "Annual",
        "work_location": "Pier 4, Brooklyn",
        "posting_date": "2024-03-01",
    }
    return defaults | values


def update(
    update_id: int, made: float, published: float | None = None, **values
) -> dict:
    """Build an edit event; ``made`` and ``published`` are offsets in days from ``START``."""
    metadata = {
        "update_id": update_id,
        "change_type": "edit",
        "posting_updated": START + timedelta(made),
        "process_date": START + timedelta(made if published is None else published),
    }
    return metadata | posting(**values)


def make_delivery(file_id: int, content: str, day_offset: float = 0) -> dict:
    """Build a row for an export file delivered ``day_offset`` days after ``START``."""
    return {
        "file_id": file_id,
        "file_name": f"export_{file_id}.csv",
        "delivered_at": START + timedelta(day_offset),
        "content": content,
    }


def csv_text(
    rows: Iterable[Mapping], columns: Sequence[str] = POSTING_COLUMNS, **dialect
) -> str:
    """Serialize rows to CSV with title-case headers such as ``Job Id``."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(name.replace("_", " ").title() for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], table_name: str = "postings"
) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def write_data(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        temp_path = table_dir / "_draft"
        pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[name]), temp_path)
        temp_path.rename(part_path)
    return str(data_dir)


_EDGE_CASE_VALUES = {
    "agency": ["Ferries"] * 4
    + ["ferries", "Ferries ", "Parks", "Éire House", "", None],
    "posting_type": ["Internal", "External", "External", "internal", "", None],
    "number_of_positions": [1, 1, 3, 0, -2, 2**31 - 1, None],
    "civil_service_title": ["CLERK", "PILOT", None],
    "job_category": ["Transit"] * 4 + ["transit", "Law, Order", "🚢", "Ｚ", "", None],
    "salary_frequency": ["Annual"] * 6
    + ["annual ", "Hourly", "DAILY", "Daily\t", "Weekly", None],
    "division_work_unit": ["Docks", "Docks", "", None],
    "job_description": [
        'Says "ahoy",\r\nthen C:\\',
        "NIGHT shift, 100% on site",
        "  ",
        "x" * 40,
    ],
    "work_location": [
        "Queens",
        "(Brooklyn/Bronx)",
        "NY, NY",
        "ny,ny",
        "Staten  Island",
        "Queensmere",
        "éBronx",
        "_nyc",
        "New York\n",
        None,
    ],
    "minimum_qual_requirements": [
        "Undergraduate study and 3 years",
        "High School graduate, ten years or 2 years",
        "MASTERS or PhD; 100 years, someone year",
        "Bachelor’s, associated trades, one year",
        "associate or vocational, 07 year",
        "high schools",
        "Ph.D.",
        None,
    ],
}
_EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    "03/14/2021",
    "2021-02-30",
    "2021-3-4",
    "2022-07",
    "2023",
    " 2020-02-29 noon",
    "2024-02-29T00:00:00.000",
    "2022-07T10",
    "20210304",
    "+2021-03-04",
    "12021-03-04",
]
_EDGE_CASE_PAY = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -10_000.0,
    -12_345.5,
    17.25,
]
_EDGE_CASE_SKILLS = [
    *["SQL", " sql ", "Python", "(python)", "Rigging", "C++", "Node.js"] * 3,
    *[
        "python )",
        "( python",
        "r",
        "3d",
        "and",
        "",
        "\tknots",
        "knots\n",
        "good\nsense",
        "écrit",
    ],
]


def _make_edge_case_posting(rng: random.Random) -> dict:
    def generate_date(day_offset: int) -> str | None:
        valid_date = f"{START + timedelta(day_offset):%Y-%m-%d}"
        return rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.2 else valid_date

    def generate_salary(default: float) -> float | None:
        return rng.choice(_EDGE_CASE_PAY) if rng.random() < 0.15 else default

    posting_day = rng.randrange(-1700, 0)
    min_salary = rng.randrange(20, 60) * 1000.0
    title_code = rng.randrange(40)
    # Nearby title codes share titles, which creates multi-hop chains in the code-title graph.
    titles = [
        f"Mate {title_code}",
        f" MATE {title_code + title_code % 7 // 2}",
        "",
        None,
    ]
    skills = rng.choices(_EDGE_CASE_SKILLS, k=rng.randrange(8))
    if rng.random() < 0.03:
        skills += [f"tool {i}" for i in range(rng.randrange(33, 40))]
    return posting(
        **{name: rng.choice(values) for name, values in _EDGE_CASE_VALUES.items()},
        job_id=rng.choice([None, 7, 2**40, rng.randrange(60), rng.randrange(60)]),
        business_title=rng.choice(titles),
        title_code_no=rng.choice([f"{title_code:03}"] * 5 + ["", None]),
        salary_range_from=generate_salary(min_salary),
        salary_range_to=generate_salary(min_salary * rng.choice([1, 1, 1.25, 1.5, 20])),
        preferred_skills=rng.choice(",;/|").join(skills) or None,
        posting_date=generate_date(posting_day),
        post_until=generate_date(posting_day + rng.choice([-1, 0, 30, 400, 30_000])),
    )


def _make_edge_case_update(rng: random.Random, update_id: int) -> dict:
    event_day = rng.randrange(60) / 2
    values = _make_edge_case_posting(rng) | {
        "job_id": rng.choice([7, rng.randrange(40, 90), rng.randrange(40, 90)]),
        "change_type": rng.choice(["new", "edit", "edit", "withdraw", "Withdraw"]),
    }
    row = update(
        update_id, event_day, event_day + rng.choice([-1, 0, 1, 1.001, 40]), **values
    )
    return row | {"posting_updated": None} if rng.random() < 0.1 else row


def _make_edge_case_export(rng: random.Random, postings: Sequence[Mapping]) -> str:
    columns = rng.sample(POSTING_COLUMNS, len(POSTING_COLUMNS))
    columns = rng.choice(
        [columns, columns, columns[1:], [*columns, ""], [*columns, "job-id"]]
    )
    edge_case_numbers = [
        "$58,000",
        " 12 ",
        "1e3",
        "1.5",
        "-1",
        "0x1F",
        "1d",
        "3000000000",
        "7\n",
    ]
    rows = rng.sample(postings, rng.randrange(30))
    rows += [
        posting(number_of_positions=value, salary_range_from=value)
        for value in rng.sample(edge_case_numbers, rng.randrange(3))
    ]
    newline = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    content = csv_text(rows, columns, lineterminator=newline, quoting=quoting)
    prefix = rng.choice(["", "\N{BYTE ORDER MARK}", newline])
    suffix = rng.choice(
        ["", newline * 3, f"{newline}End of export", f'{newline}""{newline}{"," * 30}']
    )
    return prefix + content.removesuffix(newline) + suffix


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with nulls, ties, duplicates, hot keys and malformed values."""
    rng = random.Random(seed)
    postings = [_make_edge_case_posting(rng) for _ in range(500)]
    updates = [_make_edge_case_update(rng, update_id) for update_id in range(250)]
    exports = [_make_edge_case_export(rng, postings[:120]) for _ in range(25)]
    exports += ["", "\N{BYTE ORDER MARK}\r\n\n", csv_text([]), *exports[:3]]
    rules = [
        (1, "tools", "preferred_skills", 2, "c++", "Systems", 3),
        (2, "tools", "preferred_skills", 2, "SQL", "Queries", 2),
        (3, "tools", "preferred_skills", 1, "e.js", "Web", 4),
        (4, "tools", "business_title", 9, "", "Titled", 1),
        (5, "hours", "job_description", 1, "100% on", "OnSite", 1),
        (6, "hours", "job_description", 0, "n_ght%", "Never", 2),
        (7, "hours", "job_description", 5, "c:\\", "Paths", 3),
        (8, "it's unused", "agency", 1, "ferries", "Never", 1),
    ]
    return {
        "postings": postings + rng.choices(postings, k=60) + [posting()] * 250,
        "posting_updates": updates + rng.choices(updates, k=40),
        "posting_files": [
            make_delivery(file_id, text, rng.randrange(10))
            for file_id, text in enumerate(exports)
        ],
        "keyword_rules": [
            dict(zip(SCHEMAS["keyword_rules"].names, rule)) for rule in rules
        ],
    }
