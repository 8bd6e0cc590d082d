"""Small synthetic corpora and helpers for comparing results with reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb

from sitesync.definitions import build_job_sql

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "rank",
    "version",
    "row",
    "count",
    "copy",
    "start",
    "size",
    "kept",
    "piece",
    "a.b",
)

_SYLLABLES = "ba re mi to lu sen kor ath ing ple dra vo es ñu ée the on".split()
_LEXICON = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 3))
    for seed in range(3000)
]
_FREQUENCIES = [1 / (rank + 5) for rank in range(len(_LEXICON))]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(_LEXICON, _FREQUENCIES, k=num_words))


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, unusual characters, very long text and duplicate rows/IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "no\xa0break\u2003wide\x00nul \x1c \x85 😀 ÉCOLE École"),
        (904, generate_text(904, 30_000)),
        (905, generate_text(905, 70)),
        (905, generate_text(905, 70)),
        (906, generate_text(906, 70)),
        (906, generate_text(907, 70)),
        (None, generate_text(908, 70)),
        (None, None),
        (-3, generate_text(909, 70)),
    ]


def create_test_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def run_reference_sql(query, data_dir: str) -> Counter:
    """Run a query's reference SQL in DuckDB and return the rows as a multiset."""
    with duckdb.connect() as conn:
        for table in ("documents", "conversations"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return to_multiset(conn.execute(build_job_sql(query)).fetchall())
