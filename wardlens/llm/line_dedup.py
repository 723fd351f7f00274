"""Corpus-wide deduplication of consecutive lines, using only built-in Spark functions.

Only the first occurrence of each window of lines is computed, using an aggregation with a map-side combine
before the shuffle. All other windows in a document are then known to be duplicates. Windows are never used
as a join key, so a passage shared by millions of documents does not become a hot key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.corpus import DOC_KEY_COLUMNS, key_columns, select_keyed_rows
from wardlens.operators.joins import null_safe_join

WINDOW_LINES = 3
WHITE_SPACE = " \t\v\f\r"

# A window's span is packed into one long: its first line in the high 32 bits, and the offset to its last in the low 32.
# Spark's array functions hash a long by XORing its halves, so packing two line numbers would nearly always collide.
_SPAN_SHIFT_BITS = 32


def remove_repeated_lines(
    docs: DataFrame, *, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as described in ``find_repeated_lines``."""
    deduplicated = _with_deduplicated_text(select_keyed_rows(docs), docs, window_lines)
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_repeated_lines(
    docs: DataFrame, *, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_removed_lines``, ``removed`` ranges and remaining ``text``.

    A window is ``window_lines`` consecutive non-blank lines, trimmed of whitespace and compared by a 128-bit hash.
    Every occurrence after the first, ordered by ``doc_id`` and then position, is a duplicate, even within the same
    document. All lines covered by a duplicate are removed, including blank lines in between. ``removed`` lists
    the merged ranges as zero-based ``start`` (inclusive) and ``end`` (exclusive).

    A null text stays null and has no lines. A text shorter than one window is unchanged, a text containing only
    duplicates becomes empty, and long texts take linear time. Null ids sort last, and texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, and each gets its result. Empty input
    produces empty output. Other columns are ignored.
    """
    deduplicated = _with_deduplicated_text(
        select_keyed_rows(docs.select("doc_id", "text")), docs, window_lines
    )
    next_line_numbers = F.transform("covered", lambda line_number: line_number + 1)
    removed_ranges = F.zip_with(
        F.array_except("covered", next_line_numbers),
        F.array_except(next_line_numbers, "covered"),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return deduplicated.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("covered").cast("long").alias("n_removed_lines"),
        removed_ranges.alias("removed"),
        "text",
    )


def _with_deduplicated_text(
    keyed_rows: DataFrame, docs: DataFrame, window_lines: int
) -> DataFrame:
    """Add ``lines``, ``covered`` (ascending line numbers in duplicate windows) and the deduplicated ``text``."""
    if window_lines < 1:
        raise ValueError("a window holds at least one line")
    text = F.col("row.text").cast("string")
    duplicate_spans = F.array_except(
        _evaluate_once(
            _non_blank_lines(F.col("lines")),
            lambda non_blank: _window_spans(non_blank, window_lines),
        ),
        F.coalesce("first_spans", F.array().cast("array<long>")),
    )
    removed_line_numbers = F.array_distinct(
        F.flatten(F.transform(duplicate_spans, _span_line_numbers))
    )
    retained_line_numbers = F.array_except(
        F.transform("lines", lambda _, i: i), "covered"
    )
    retained_lines = _evaluate_once(
        F.col("lines"),
        lambda lines: F.transform(retained_line_numbers, lambda i: lines[i]),
    )
    return (
        null_safe_join(
            keyed_rows,
            _find_first_occurrence_spans(docs, window_lines),
            DOC_KEY_COLUMNS,
            "left",
        )
        .withColumn("lines", _split_lines(text))
        .withColumn("covered", removed_line_numbers)
        .withColumn(
            "text",
            F.when(F.size("covered") > 0, F.array_join(retained_lines, "\n")).otherwise(
                text
            ),
        )
    )


def _find_first_occurrence_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the span of each window's first occurrence, grouped by document."""

    def build_windows(non_blank: Column) -> Column:
        def build_window(span: Column, i: Column) -> Column:
            hashes = F.array(
                *(non_blank[i + offset]["hash"] for offset in range(window_lines))
            )
            return F.struct(span.alias("span"), hashes.alias("hashes"))

        return F.transform(_window_spans(non_blank, window_lines), build_window)

    doc_windows = docs.select(
        *key_columns(),
        _evaluate_once(
            _non_blank_lines(_split_lines(F.col("text"))), build_windows
        ).alias("windows")
    )
    # A non-outer explode would make Spark compute the windows a second time to filter out empty arrays.
    occurrences = doc_windows.select(
        *DOC_KEY_COLUMNS, F.inline_outer("windows")
    ).filter(F.col("span").isNotNull())
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS, "span"
    )
    first_occurrences = occurrences.groupBy(
        F.xxhash64("hashes"), F.xxhash64(F.lit(1), "hashes")
    ).agg(F.min(sort_key).alias("place"))
    return (
        first_occurrences.select("place.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list("span").alias("first_spans"))
    )


def _split_lines(text: Column) -> Column:
    return F.coalesce(F.split(text, r"\n"), F.array().cast("array<string>"))


def _non_blank_lines(lines: Column) -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line."""
    hashed_lines = F.transform(
        lines,
        lambda line, i: F.struct(
            i.cast("long").alias("number"),
            F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE))).alias("hash"),
        ),
    )
    return F.filter(hashed_lines, lambda line: line["hash"] != F.xxhash64(F.lit("")))


def _window_spans(non_blank: Column, window_lines: int) -> Column:
    def pack_span(last_line: Column, i: Column) -> Column:
        start = non_blank[i]["number"]
        return F.shiftleft(start, _SPAN_SHIFT_BITS) + last_line["number"] - start

    return F.transform(F.slice(non_blank, window_lines, F.size(non_blank)), pack_span)


def _span_line_numbers(span: Column) -> Column:
    start = F.shiftright(span, _SPAN_SHIFT_BITS).cast("int")
    return F.sequence(start, start + (span % (1 << _SPAN_SHIFT_BITS)).cast("int"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Used directly in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]
