"""Column expressions for locating regex matches and replacing spans in text.

They operate within a row, so they need no shuffle, and their cost is nearly linear in the text
length and the number of spans. Offsets are 0-based code points; end offsets are exclusive.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.tables import let


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with `combine`, starting from 0.

    Appending to an array copies it, so the scan runs in blocks of about sqrt(n) elements.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_total(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.slice(
            F.aggregate(items, F.array(initial), append_total), 1, F.array_size(items)
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.array_size(items)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.array_size(items) + 1, block_size)
        return F.transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: combine(x, y))
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(searches: Sequence[tuple[Column, str]], context_chars: int) -> Column:
    """Find the leftmost non-overlapping matches for each (text, pattern) pair.

    Each match has a `start`, a `value`, and `before` and `after` context that stops at adjacent
    matches. Null text has no matches. Spark does not return match offsets, so they are derived from
    the lengths of the matches and the gaps between them.
    """

    def extract_parts(text: Column, pattern: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            return F.array(
                values, F.when(F.array_size(values) > 0, F.split(text, pattern))
            )

        return let(F.regexp_extract_all(text, pattern, 0), with_gaps)

    def locate(parts: Column) -> Column:
        values, gaps = parts[0], parts[1]
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        matches = F.transform(
            exclusive_scan(strides, operator.add),
            lambda previous_end, i: F.struct(
                (previous_end + F.length(gaps[i])).alias("start"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )
        return F.when(F.isnotnull(gaps), matches).otherwise(F.array())

    return F.transform(
        F.array(*[extract_parts(text, F.lit(pattern)) for text, pattern in searches]),
        locate,
    )


def max_preceding_end(spans: Column) -> Column:
    """For each span, return the maximum end of all earlier spans. Spans must be sorted by start."""
    return exclusive_scan(spans["end"], F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with "[KIND]". Overlapping spans share one placeholder."""

    def rebuild_text(chars: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, max_end: Column) -> Column:
            marker = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_end,
                F.concat(substring(max_end, span["start"]), marker),
            )

        replaced = F.array_join(
            F.zip_with(spans, max_preceding_end(spans), render_segment), ""
        )
        return F.concat(
            replaced, substring(F.array_max(spans["end"]), F.array_size(chars))
        )

    return F.when(
        F.array_size(spans) > 0, let(F.split(text, ""), rebuild_text)
    ).otherwise(text)
