"""Relational DataFrame operators that handle data skew."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from martwright.functions.columns import all_of, named, quote_identifier, text_literal
from martwright.schemas import ROW_NO
from martwright.workspace import materialize

# Large enough that hashing leaves no salt bucket empty, which would yield false unmatched rows.
_ROWS_PER_SALT = 5_000
_MAX_HOT_KEYS = 1_000

# About two million 64-bit words. A prime size reduces collisions between evenly spaced ids.
_BITMAP_BITS = 2**27 - 39

_TASK_COLUMN = "_task"


class Partitioner(NamedTuple):
    """Hash-partitions rows into `tasks` partitions, co-locating rows with the same `by` value.

    An operator that uses it returns rows already clustered for writing by that value. Unlike the
    operator's own shuffle it cannot split a hot key, so the caller must ensure `by` is not skewed.
    """

    by: Column
    tasks: int

    def gather(self, frame: DataFrame) -> DataFrame:
        """Repartition by `_TASK_COLUMN`, so groupings and joins that include it need no shuffle."""
        with_task_id = frame.withColumn(
            _TASK_COLUMN, F.pmod(F.hash(self.by), F.lit(self.tasks))
        )
        return with_task_id.repartitionById(self.tasks, F.col(_TASK_COLUMN))

    def join(self, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        """Co-partition both sides and inner join them on `key`, which must determine `by`."""
        return (
            self.gather(left)
            .join(self.gather(right).hint("merge"), [_TASK_COLUMN, key])
            .drop(_TASK_COLUMN)
        )


def select_existing(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the `columns` that exist in the DataFrame, in the given order."""
    existing = set(frame.columns)
    return frame.selectExpr(
        *[quote_identifier(name) for name in dict.fromkeys(columns) if name in existing]
    )


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def union_with_labels(frames: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames by column name, prepending each one's name as `label_column`."""
    return stack(
        frame.selectExpr(
            f"{text_literal(name)} AS {quote_identifier(label_column)}", "*"
        )
        for name, frame in frames.items()
    )


def concat_columns(*frames: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row."""
    unioned = reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def decimals_as_doubles(frame: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply after the final aggregation to keep sums exact."""
    decimal_columns = [
        name for name, dtype in frame.dtypes if dtype.startswith("decimal")
    ]
    return frame.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def with_expensive_columns(
    frame: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, evaluating each expression only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a range
    check on a parsed column would parse it three times. It cannot inline a generator's output.
    """
    if not columns:
        return frame
    aliases = {name: f"_costly_{index}" for index, name in enumerate(columns)}
    values = F.struct(*[value.alias(aliases[name]) for name, value in columns.items()])
    names = list(dict.fromkeys([*frame.columns, *columns]))
    computed = frame.select("*", F.inline(F.array(values)))
    return computed.select(*[aliases.get(name) or named(name) for name in names]).toDF(
        *names
    )


def first_per_key(frame: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, keeping the first row and dropping `row_no`.

    Without a `row_no` column, rows are ordered by their values, nulls last, so the result is still
    deterministic. Partial aggregation reduces hot keys before the shuffle.
    """
    columns = [
        quote_identifier(name) for name in frame.columns if name not in (key, ROW_NO)
    ]
    if not columns:
        return frame.select(key).distinct()
    sort_fields = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    order_by = ROW_NO if ROW_NO in frame.columns else f"struct({sort_fields})"
    first_values = [
        F.expr(f"min_by({column}, {order_by}) AS {column}") for column in columns
    ]
    return frame.groupBy(key).agg(*first_values)


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values (nulls lowest).

    The remaining columns break ties, so the result does not depend on input order.
    """
    tiebreakers = [name for name in frame.columns if name not in (*keys, *order_by)]
    latest = frame.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*frame.columns)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed keys in `left`.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle
    and no later step reuses its partitioning. A lookup table just grouped by the join key would
    prevent that. Keys are therefore compared in an equivalent form that hashes differently from a
    grouping, forcing dedicated shuffles for the join. Null keys still never match, and a side
    that Spark measures as small is still broadcast. The column order of `left` is preserved.
    """
    keys = [on] if isinstance(on, str) else list(on)
    non_null_right = right.filter(all_of(map(F.isnotnull, keys)))
    key_types = [side.schema[key].dataType for side in (left, right) for key in keys]
    if all(isinstance(dtype, IntegralType) for dtype in key_types):
        # Bitwise NOT keeps the keys integral, so Spark still uses its fast hash table and radix sort.
        return _join(
            left,
            non_null_right,
            keys,
            how,
            lambda a, b: F.bitwise_not(a) == F.bitwise_not(b),
        )
    return null_safe_join(left, non_null_right, keys, how)


def salted_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a left `skew_join`, salting the hot keys in `right`, which Spark cannot split.

    A hot key's rows in `right` are hashed into salt buckets, and its rows in `left` are replicated
    to every bucket. Only the 1,000 most frequent keys are salted, which bounds the lookup sent to
    the tasks and leaves no other key more than 0.1% of the rows. `right` must not contain
    duplicate rows.
    """
    salt_counts = right.groupBy(key).agg(
        (F.count("*") / _ROWS_PER_SALT).cast("int").alias("parts")
    )
    hot_keys = (
        salt_counts.dropna()
        .filter("parts > 1")
        .orderBy(F.desc("parts"), key)
        .limit(_MAX_HOT_KEYS)
    )
    lookup = hot_keys.agg(
        F.map_from_entries(F.collect_list(F.struct(key, "parts")))
    ).scalar()

    def with_salt_count(frame: DataFrame) -> DataFrame:
        salt_count = F.coalesce(F.col("_salt")[F.col(key)], F.lit(1))
        return frame.withColumn("_salt", lookup).withColumn("_salt", salt_count)

    # A nullable salt would push a filter into `right`, preventing shuffle reuse with the lookup.
    right_salt = F.zeroifnull(F.pmod(F.hash(*right.columns), F.col("_salt")))
    left_salts = F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    return skew_join(
        with_salt_count(left).withColumn("_salt", left_salts),
        with_salt_count(right).withColumn("_salt", right_salt),
        [key, "_salt"],
    ).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match each other."""
    return _join(left, right, keys, how, F.equal_null)


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, partitioner: Partitioner | None = None
) -> DataFrame:
    """Return the distinct `incoming` rows not in `existing`, in one shuffle. Nulls compare equal."""
    columns = [named(name) for name in incoming.columns]
    unioned = incoming.withColumn("_is_new", F.lit(True)).union(
        existing.select(*columns, F.lit(False))
    )
    grouped = (
        partitioner.gather(unioned).groupBy(_TASK_COLUMN, *columns)
        if partitioner
        else unioned.groupBy(*columns)
    )
    return (
        grouped.agg(F.min("_is_new").alias("_is_new"))
        .filter("_is_new")
        .select(*columns)
    )


def build_id_bitmap(frame: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the integer ids in `key`. Its size is bounded, so it is safe to broadcast."""
    word, bit = _bitmap_position(key)
    return frame.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def filter_by_bitmap(frame: DataFrame, bitmap: DataFrame, key: str) -> DataFrame:
    """Filter to the ids in a `build_id_bitmap` result, without a shuffle. Nulls compare equal.

    Distant ids can share a bit, causing false positives, so an exact check must follow.
    """
    word, bit = _bitmap_position(key)
    is_bit_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return frame.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def top_k(
    frame: DataFrame, k: int, order_by: Sequence[Column], rank_column: str
) -> DataFrame:
    """Return the first `k` rows by `order_by`, ranked from 1. Each task emits at most `k` rows."""
    top_rows = frame.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )


def top_k_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    k: int,
    order_by: Sequence[Column],
    rank_column: str,
) -> DataFrame:
    """Return the `top_k` rows per group. Spark applies the limit before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def with_global_rank(
    frame: DataFrame, order_by: Sequence[Column], rank_column: str
) -> DataFrame:
    """Number all rows from 1 in a total order, without moving them into one partition."""
    return number_rows(frame.orderBy(*order_by), F.spark_partition_id(), rank_column)


def number_rows(frame: DataFrame, split: Column, output_column: str) -> DataFrame:
    """Number rows from 1, ordered by `split` (a partition or file block) and then by read order.

    Rows are numbered within their split and offset by the sizes of the preceding splits. They are
    materialized first, because split boundaries can differ between evaluations.
    """
    indexed = materialize(
        frame.withColumns({"_split": split, "_slot": F.monotonically_increasing_id()})
    )
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_split"))
    split_offsets = indexed.groupBy("_split").agg(
        (cumulative_count - F.max("_slot")).alias("_offset")
    )
    return (
        indexed.join(split_offsets, "_split", "left")
        .withColumn(output_column, F.col("_slot") + F.col("_offset"))
        .drop("_split", "_slot", "_offset")
    )


def _bitmap_position(key: str) -> tuple[Column, Column]:
    bit_index = f"pmod(coalesce({quote_identifier(key)}, 0), {_BITMAP_BITS})"
    return F.expr(f"{bit_index} div 64"), F.expr(
        f"shiftleft(1L, int({bit_index} % 64))"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    keys_equal: Callable[[str, str], Column],
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(keys_equal(key, alias) for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
