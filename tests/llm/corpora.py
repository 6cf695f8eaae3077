"""Builders for small test corpora. All texts defined here are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nTHREE ",
    "12345 !!! ---",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße e\u0301té ǅ",
    "no\u00a0break\u2003wide\u3000 spaces\u0085 here\x1c.",
    "汉字 と かな 🙂👩‍👩‍👧 nul\x00byte",
    "it's  <|endoftext|> we'LL<|startoftext|>go, <|ENDOFTEXT|>\n\n\nend.  ",
    "x" * 20_000,
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row text_hash kept key label count length number position cell lane rank lot pick block "
    "node size digest score ids piece start rule host a.b"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace, in pure Python."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ra tu ven"
) -> str:
    """Generate ``num_words`` random words, each made of one to three of the given syllables."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_long_text(seed: int = 0) -> str:
    """Generate a text larger than the chunk size that tasks use."""
    return generate_text(random.Random(seed), 450_000)


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CLASHING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def make_edge_case_documents() -> list[tuple]:
    """Return ``EDGE_CASE_TEXTS`` with IDs, followed by duplicate rows, a duplicate ID and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[4],
        rows[4],
        rows[0],
        (3, "another text"),
        (None, "one"),
        (None, "orphan"),
    ]


def sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
