"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

_SYLLABLES = "ka lo mi ner os pa qui rut sa té ul vo wen xa yo zü bri dan".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "numbers",
    "result",
    "removed",
    "key",
    "node",
    "row",
    "lot",
    "a.b",
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n"),
    (None, "a text that has no id of its own"),
    (None, None),
    (9004, "one row that was delivered twice over"),
    (9004, "one row that was delivered twice over"),
    (9005, "the first of two texts under one id"),
    (9005, "and here is the second, quite unlike it"),
    (-9006, "x"),
    (9007, "ÀÉ İß 漢字 \U0001f600▁ é \x00\x1c�"),
    (9008, random_text(random.Random(0), 30_000)),
    (9009, "z" * 20_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return docs.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
