"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import skew_join
from martwright.session import session_options
from martwright.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Run `materialize`, letting Spark clean up the shuffle files once the table is written."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def shuffled_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `skew_join` with a sort-merge hint, for two tables that both grow with the corpus.

    The hint prevents a broadcast join, which Spark would choose based on a stored table's
    compressed size. The table can be 40 times larger in memory.
    """
    return skew_join(left, right.hint("merge"), on, how)


def document_key() -> Column:
    """Build an (id, text hash) key to identify and sort documents despite null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
