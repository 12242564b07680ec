"""Passage deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from candlewright.functions.columns import with_columns_evaluated_once
from candlewright.llm.execution import materialize
from candlewright.llm.expressions import content_hash, indices, let

_TRIM_CHARS = " \t\r\x0b\x0c"


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a window that duplicates an earlier one.

    Windows are ordered by ``doc_id`` (nulls first), then by position, so the corpus keeps every
    distinct line. Lines are split on ``\\n`` and trimmed for comparison. Blank lines are excluded
    from windows and are dropped only inside a removed passage. Adds ``removed``, the merged
    passages as zero-based (first, last) line ranges, and ``n_removed``, the number of removed
    lines. Existing columns with those names are overwritten.

    All rows are preserved. Null and empty texts, and those shorter than a window, are unchanged.
    Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by hash. Texts are never truncated; empty input yields no rows.

    Only hashes are shuffled to find duplicates. A hot window, such as one shared by a third of the
    corpus, is aggregated map-side and split by Spark's skew join handling. Texts are shuffled
    once, in a join that handles skew from a heavily duplicated row in the same way.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    document_key = struct("doc_id", xxhash64("text").alias("version")).alias("document")
    # Select the key separately to avoid rehashing the whole text for every window.
    keyed_df = documents.select(document_key, "text")
    duplicates_df = _find_duplicate_windows(
        keyed_df.select("document", inline(_hash_line_windows(window_lines)))
    )
    ranges_df = duplicates_df.groupBy("document").agg(
        sort_array(collect_set("lines")).alias("lines")
    )
    merged_ranges_df = materialize(
        ranges_df.select("document", let(col("lines"), _merged).alias("removed"))
    )
    rows_df = documents.select(document_key, struct("*").alias("row"))
    # Pass top-level columns: Spark can misplace the output of a generator reading a struct field.
    joined_df = rows_df.join(merged_ranges_df, "document", "left").select(
        "row", "row.text", coalesce("removed", array()).alias("removed")
    )
    cleaned_df = with_columns_evaluated_once(
        joined_df, {"rest": _remove_line_ranges(col("text"), col("removed"))}
    )
    output_row = (
        col("row")
        .withField("text", col("rest"))
        .withField("removed", col("removed"))
        .withField(
            "n_removed",
            aggregate(
                "removed",
                lit(0),
                lambda acc, span: acc + span["last"] - span["first"] + 1,
            ),
        )
    )
    return cleaned_df.select(output_row.alias("row")).select("row.*")


def _hash_line_windows(window_lines: int) -> Column:
    """Return a text's sliding windows as (window, lines) structs: content hash and line range."""

    def build_window(non_blank_lines: Column, start: Column) -> Column:
        lines = F.slice(non_blank_lines, start + 1, window_lines)
        return struct(
            content_hash(lines["key"]).alias("window"),
            _line_range(
                non_blank_lines[start]["no"],
                non_blank_lines[start + window_lines - 1]["no"],
            ).alias("lines"),
        )

    def hash_line(line: Column, line_no: Column) -> Column:
        return when(
            line != "", struct(line_no.alias("no"), content_hash(line).alias("key"))
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
    )
    return let(
        array_compact(transform(trimmed_lines, hash_line)),
        lambda non_blank_lines: transform(
            indices(size(non_blank_lines) - window_lines + 1),
            lambda start: build_window(non_blank_lines, start),
        ),
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    windows_df = materialize(windows_df)
    position = struct("document", "lines")
    duplicates_df = (
        windows_df.groupBy("window")
        .agg(F.min(position).alias("earliest"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return windows_df.join(materialize(duplicates_df), "window").filter(
        position != col("earliest")
    )


def _line_range(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _merged(ranges: Column) -> Column:
    """Merge overlapping or adjacent line ranges. Both starts and ends must be ascending."""

    def has_gap_after(i: Column) -> Column:
        has_gap = get(ranges, i + 1)["first"] > get(ranges, i)["last"] + 1
        return coalesce(has_gap, lit(True))

    start_ranges = F.filter(ranges, lambda _, i: has_gap_after(i - 1))
    end_ranges = F.filter(ranges, lambda _, i: has_gap_after(i))
    return zip_with(
        start_ranges,
        end_ranges,
        lambda start, end: _line_range(start["first"], end["last"]),
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    def get_segment_before(lines: Column, i: Column) -> Column:
        start = coalesce(get(ranges, i - 1)["last"] + 1, lit(0))
        end = coalesce(get(ranges, i)["first"], size(lines))
        return F.slice(lines, start + 1, end - start)

    def join_remaining_lines(lines: Column) -> Column:
        segments = transform(
            indices(size(ranges) + 1), lambda i: get_segment_before(lines, i)
        )
        return array_join(flatten(segments), "\n")

    return when(
        size(ranges) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
