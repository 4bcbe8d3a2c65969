"""Corpus-wide deduplication of consecutive lines, keeping the first occurrence.

This is the three-sentence rule of Raffel et al., "Exploring the Limits of Transfer Learning" (2020),
applied to lines. Only 128-bit window hashes are counted and joined; texts are shuffled once, by
document, to join them with the line ranges to remove. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rostermart.functions.names import unique_column_name
from rostermart.llm.columns import has_word, let, expand_struct
from rostermart.llm.runtime import stored
from rostermart.operators.joins import lookup_join
from rostermart.sources.scratch import materialized


def remove_repeated_lines(
    docs: DataFrame, window_size: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every window of `window_size` consecutive lines that duplicates an earlier window.

    "Earlier" means in a document with a smaller id, or earlier in the same one. Lines must match exactly.
    Blank lines are skipped when building windows and are removed only if they fall inside a removed window.
    Adds `n_lines_removed` and `removed_lines`, which holds merged, inclusive ranges of zero-based line
    numbers. Every row is returned, even if its text ends up empty.

    Null texts and texts shorter than a window are unchanged. Null ids sort last. Different texts with
    the same id are ordered by hash; rows with the same id and text are treated as one document and get
    identical results. Other columns pass through, unless replaced by a result column of the same name.
    """
    if window_size < 1:
        raise ValueError("A window has at least one line")
    # Field order sets the sort precedence, and struct equality is null-safe for the fields.
    doc_key = struct(
        col(doc_id).isNull().alias("is_unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text_hash"),
    )
    lines = split(text, "\n")
    occurrences = docs.select(
        doc_key.alias("doc"), inline(_windows(lines, window_size))
    )
    with materialized(occurrences, "windows") as windows:
        sorted_ranges = sort_array(collect_set(struct("first", "last")))
        ranges_df = stored(
            _find_duplicate_windows(windows)
            .groupBy("doc")
            .agg(let(sorted_ranges, _merged).alias("ranges")),
            "cuts",
        )

    key_col = unique_column_name(docs, "doc")
    ranges_col = unique_column_name(docs, "ranges")
    joined = docs.withColumn(key_col, doc_key).join(
        ranges_df.toDF(key_col, ranges_col).hint("shuffle_hash"), key_col, "left"
    )
    removed_ranges = coalesce(ranges_col, array())
    removed_indices = flatten(
        transform(removed_ranges, lambda span: sequence(span["first"], span["last"]))
    )
    deduplicated_text = let(
        lines, lambda all_lines: _without(all_lines, removed_indices)
    )
    result = struct(
        when(col(ranges_col).isNull(), col(text))
        .otherwise(deduplicated_text)
        .alias(text),
        size(removed_indices).cast("long").alias("n_lines_removed"),
        removed_ranges.alias("removed_lines"),
    )
    return expand_struct(joined, result).drop(key_col, ranges_col)


def _windows(lines: Column, window_size: int) -> Column:
    """Return two hashes and the first and last line numbers for each sliding window of non-blank lines."""

    def build_sliding_windows(nonblank_lines: Column) -> Column:
        def build_window(line: Column, index: Column) -> Column:
            texts = [
                nonblank_lines[index + offset]["text"] for offset in range(window_size)
            ]
            return struct(
                xxhash64(*texts).alias("hash"),
                xxhash64(lit(window_size), *texts).alias("check"),
                line["number"].alias("first"),
                nonblank_lines[index + window_size - 1]["number"].alias("last"),
            )

        return transform(
            F.slice(
                nonblank_lines,
                1,
                greatest(size(nonblank_lines) - window_size + 1, lit(0)),
            ),
            build_window,
        )

    numbered_lines = transform(
        lines, lambda line, index: struct(line.alias("text"), index.alias("number"))
    )
    return let(
        F.filter(numbered_lines, lambda line: has_word(line["text"])),
        build_sliding_windows,
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return every occurrence of each window except the first.

    To avoid skew, each task aggregates a frequent window to one row before the shuffle, and the join back is salted.
    """
    position = struct("doc", "first")
    first_occurrences = windows.groupBy("hash", "check").agg(
        F.min(position).alias("original"), count("*").alias("copies")
    )
    repeated = stored(
        first_occurrences.where("copies > 1").drop("copies"), "repeated-windows"
    )
    return lookup_join(windows, repeated, ["hash", "check"]).where(
        position != col("original")
    )


def _merged(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into ranges. The windows must be sorted."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later["first"] > earlier["last"] + 1, lit(True))

    range_starts = F.filter(
        windows, lambda window, index: has_gap(get(windows, index - 1), window)
    )
    range_ends = F.filter(
        windows, lambda window, index: has_gap(window, get(windows, index + 1))
    )
    return zip_with(
        range_starts,
        range_ends,
        lambda start, end: struct(
            start["first"].alias("first"), end["last"].alias("last")
        ),
    )


def _without(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(remaining_indices, lambda index: lines[index]), "\n")
