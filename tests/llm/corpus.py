"""Small test corpora. All texts, names, numbers and credentials in them are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.building import make_dataframe

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
SPECIAL_CHAR_COLUMN = "my `own`.column"

# Names that operators use, or might use, for internal columns.
INTERNAL_COLUMN_NAMES = (
    *(
        "row_hash",
        "count",
        "start",
        "end",
        "starts",
        "key",
        "group",
        "weight",
        "index",
        "first",
    ),
    *("found", "item", "name", "tie", "text_hash", "x0", "length", "_found", "_range"),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of stop words and random pseudo-words, some with non-ASCII characters."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tos",
        "vu",
        "é",
        "ßa",
        "ni",
        "dor",
        "pe",
        "shu",
    ]

    def generate_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    words = [generate_word(position) for position in range(num_words)]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of at most three partitions from ``(doc_id, text[, lang, source])`` rows."""
    full_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    docs = make_dataframe(spark, full_rows, **COLUMNS).withColumn(
        "n_chars", length("text").cast("long")
    )
    return docs.coalesce(3)


EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web"),
    (1, generate_text(1), "en", "web"),
    (1, generate_text(2), "de", "books"),
    (2, generate_text(1), None, None),
    (None, generate_text(3), "en", "web"),
    (None, generate_text(2), "en", None),
    (None, None, None, None),
    (3, None, "en", "web"),
    (4, "", "", ""),
    (5, " \t\n\x0b\x0c\r ", "en", "books"),
    (6, "one", "en", "web"),
    (7, "\u00a0non\u00a0breaking \x1c\x85 \U0001d11e \x00 İSTANBUL Ünï", "tr", "Ünï"),
    (8, "a" * 5000, "en", "web"),
    (9, "ab ba " * 700, "en", "books"),
    (-(2**63), generate_text(4, 30_000), "en", "web"),
    (2**63 - 1, generate_text(4, 30_000)[:900], "en", "books"),
]


def make_edge_case_documents(spark: SparkSession, *colliding_names: str) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with extra columns to test for name collisions."""
    extra_columns = {
        name: lit("mine")
        for name in (*INTERNAL_COLUMN_NAMES, *colliding_names, SPECIAL_CHAR_COLUMN)
    }
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


def assert_edge_case_rows_preserved(rows: list) -> None:
    assert Counter(tuple(row[name] for name in COLUMNS) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert {
        row[name]
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, SPECIAL_CHAR_COLUMN)
    } == {"mine"}
