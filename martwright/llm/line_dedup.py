"""Remove lines that are exact or near duplicates (edit distance 1) of an earlier line.

Two lines are within one edit if deleting at most one character from each, at the same position,
produces the same variant. Each line's deletion variants are hashed into join keys, and the edit
distance of matching lines is verified. Keys include the position, so all lines that share a key are
within one edit of each other. Each is compared only with the earliest, never with the whole group.

A corpus has two variants per character, too many to shuffle, so they are generated coarse to fine.
A coarse variant deletes a whole segment of the line, and only segments whose variant matches
another line's are split further, down to single characters. Variants that match also match at every
coarser level, so there are no false negatives, and the cost stays linear in line length.

Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import named
from martwright.llm.tables import (
    document_key,
    let,
    shuffled_join,
    stored,
    unique_column_name,
)

_SEGMENTS_PER_STEP = 16
_LINE_KEY = ["document", "line_no"]


def dedup_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Remove duplicate lines from `text` and add a `lines_removed` count, keeping every row.

    A line is removed if an earlier line in any document is within one insertion, deletion or
    substitution, even if that line is itself removed. Lines are ordered by `doc_id`, nulls first,
    then by position. Blank lines and lines shorter than `min_chars` after trimming are excluded
    from matching and always kept. Null text stays null. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by hash. Other
    columns are preserved, except that an existing `lines_removed` column is replaced.
    """
    return _remove_duplicate_lines(docs, min_chars, "lines_removed")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Deduplicate like `dedup_lines`, but omit the count and drop documents that become blank."""
    count_col = unique_column_name(docs, "removed")
    became_blank = (F.col(count_col) > 0) & ~F.col("text").rlike(r"\S")
    return (
        _remove_duplicate_lines(docs, min_chars, count_col)
        .filter(~became_blank)
        .drop(count_col)
    )


def _remove_duplicate_lines(
    docs: DataFrame, min_chars: int, count_col: str
) -> DataFrame:
    """Keep first occurrences that are not near duplicates and count removed lines in `count_col`."""
    first_seen_df = stored(_first_occurrences(docs, min_chars))
    near_dups_df = stored(
        _find_near_duplicates(stored(_candidate_lines(docs, first_seen_df)))
    )
    line_keys_df = first_seen_df.unionByName(
        near_dups_df.toDF("document", "repeat"), allowMissingColumns=True
    )
    unique_line_numbers = F.array_except(
        F.collect_list("line_no"), F.collect_list("repeat")
    )
    joined_df, line_numbers = _with_line_numbers(
        docs, line_keys_df.groupBy("document").agg(unique_line_numbers), "left"
    )

    def rebuild_text(lines: Column) -> Column:
        exempt_numbers = F.transform(
            lines, lambda line, n: F.when(~_meets_min_length(line, min_chars), n)
        )
        retained_numbers = F.concat(
            F.coalesce(line_numbers, F.array()), F.array_compact(exempt_numbers)
        )
        return let(
            F.transform(F.sort_array(retained_numbers), lambda n: lines[n]),
            lambda retained_lines: F.struct(
                F.array_join(retained_lines, "\n").alias("text"),
                (F.array_size(lines) - F.array_size(retained_lines)).alias("removed"),
            ),
        )

    result_col = unique_column_name(joined_df, "result")
    joined_df = joined_df.withColumn(
        result_col, F.explode(F.array(let(F.split("text", "\n"), rebuild_text)))
    )
    updates = {
        "text": F.col(result_col).text,
        count_col: F.zeroifnull(F.col(result_col).removed),
    }
    output_cols = [name for name in docs.columns if name.lower() != count_col]
    return joined_df.withColumns(updates).select(*map(named, output_cols), count_col)


def _meets_min_length(line: Column, min_chars: int) -> Column:
    """Check that the trimmed line has at least `min_chars` characters. The regex short-circuits."""
    return line.rlike(rf"(?s)\A\s*+.{{{max(min_chars - 1, 0)}}}\s*+\S")


def _first_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the earliest line key and `halves` of each distinct line, without shuffling text."""
    lines = docs.select(document_key().alias("document"), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line_hashes = [F.xxhash64(F.lit(seed), "line") for seed in (1, 2)]
    return (
        lines.filter(_meets_min_length(F.col("line"), min_chars))
        .groupBy(*line_hashes, _half_hashes(F.col("line")).alias("halves"))
        .agg(F.min(F.struct(*_LINE_KEY)).alias("place"))
        .select("place.*", "halves")
    )


def _half_hashes(line: Column) -> Column:
    """Hash each half of a line as a blocking key, since a single edit leaves one half unchanged.

    The half width is based on the shorter line of a pair, which has this length or one less.
    Rounding it down to a multiple of 8 gives the same width in both cases for most lines.
    """
    widths = [
        F.shiftright(F.length(line) - length_diff, 4) * 8 for length_diff in (0, 1)
    ]
    prefix_hashes = [F.xxhash64(F.lit("head"), F.left(line, width)) for width in widths]
    suffix_hashes = [
        F.xxhash64(F.lit("tail"), F.right(line, width)) for width in widths
    ]
    return F.array_distinct(F.array(*prefix_hashes, *suffix_hashes))


def _candidate_lines(docs: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Return `place` and `line` for distinct lines that share a half hash with another line."""
    halves_df = first_seen_df.select(*_LINE_KEY, F.explode("halves").alias("half"))
    shared_halves_df = (
        halves_df.groupBy("half").count().filter("count > 1").select("half")
    )
    line_numbers_df = (
        shuffled_join(halves_df, shared_halves_df, "half")
        .groupBy("document")
        .agg(F.collect_set("line_no"))
    )
    joined_df, line_numbers = _with_line_numbers(
        docs.select("doc_id", "text"), line_numbers_df, "inner"
    )
    candidates = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            line_numbers, lambda n: F.struct(n.alias("line_no"), lines[n].alias("line"))
        ),
    )
    lines = joined_df.select("document", F.inline_outer(candidates))
    return lines.select(F.struct(*_LINE_KEY).alias("place"), "line").distinct()


def _find_near_duplicates(lines: DataFrame) -> DataFrame:
    """Return the line keys of distinct lines that are within one edit of an earlier line."""
    # A variant has the same length as its line, or one less if a character is `deleted`.
    variants_df = lines.withColumn("deleted", F.explode(F.lit([0, 1]))).select(
        "place",
        "deleted",
        F.xxhash64(F.length("line") - F.col("deleted")).alias("key"),
        F.col("line").alias("stretch"),
        F.lit(0).alias("position"),
    )
    max_length = lines.agg(F.max(F.length("line"))).first()[0] or 1
    while max_length:
        variants_df = stored(_filter_shared_variants(_refine_variants(variants_df)))
        max_length //= _SEGMENTS_PER_STEP

    earliest_df = variants_df.groupBy("key").agg(F.min("place").alias("earlier"))
    pairs_df = shuffled_join(variants_df, earliest_df, "key").filter("earlier < place")
    pairs_df = pairs_df.groupBy("place", "earlier").agg(
        F.min("position").alias("position")
    )
    pairs_df = shuffled_join(pairs_df, lines, "place")
    pairs_df = shuffled_join(pairs_df, lines.toDF("earlier", "earlier_line"), "earlier")
    is_near_duplicate = _within_one_edit(
        F.col("line"), F.col("earlier_line"), F.col("position")
    )
    return pairs_df.filter(is_near_duplicate).select("place.*")


def _within_one_edit(left: Column, right: Column, position: Column) -> Column:
    """Verify the edit distance of two lines whose variants suggest an edit at `position`.

    `levenshtein` takes quadratic time even with a threshold. A common prefix and suffix do not
    affect the distance, so they are compared directly and only the middle is passed to it.
    """
    suffix_len = F.greatest(
        F.least(F.length(left), F.length(right)) - position - 1, F.lit(0)
    )
    middles = [
        F.substr(x, position + 1, F.length(x) - position - suffix_len)
        for x in (left, right)
    ]
    same_prefix = F.left(left, position) == F.left(right, position)
    same_suffix = F.right(left, suffix_len) == F.right(right, suffix_len)
    return same_prefix & same_suffix & (F.levenshtein(*middles) <= 1)


def _refine_variants(variants_df: DataFrame) -> DataFrame:
    """Split each variant's deleted `stretch` into segments and emit one variant per segment.

    The text before and after the segment is hashed into the key. Splits are based on the possible
    edit positions, so segment boundaries align whether or not a character is deleted.
    """
    span, deleted, start, width = map(F.col, ("stretch", "deleted", "start", "width"))
    last_position = F.length(span) - deleted
    segments_df = variants_df.withColumn(
        "width", (last_position / _SEGMENTS_PER_STEP).cast("int") + 1
    )
    segments_df = segments_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_position, width))
    )
    prefix = F.left(span, start)
    suffix = F.substr(span, start + width + deleted)
    return segments_df.select(
        "place",
        "deleted",
        F.xxhash64("key", start, prefix, suffix).alias("key"),
        F.substr(span, start + 1, width - 1 + deleted).alias("stretch"),
        (F.col("position") + start).alias("position"),
    )


def _filter_shared_variants(variants_df: DataFrame) -> DataFrame:
    """Keep the variants shared by more than one line."""
    shared_keys_df = (
        variants_df.groupBy("key").count().filter("count > 1").select("key")
    )
    return shuffled_join(variants_df, shared_keys_df, "key")


def _with_line_numbers(
    docs: DataFrame, line_numbers_df: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join per-document line number arrays to `docs` and return the result and the array column."""
    join_key = unique_column_name(docs, "document")
    numbers_col = unique_column_name(docs, "numbers")
    keyed_df = docs.withColumn(join_key, document_key())
    return shuffled_join(
        keyed_df, stored(line_numbers_df.toDF(join_key, numbers_col)), join_key, how
    ), F.col(numbers_col)
