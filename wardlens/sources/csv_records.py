"""Parallel CSV record reader that splits files across tasks and supports multiline quoted fields.

A record ends at each line feed preceded by an even number of double quotes in the file. Files are read as lines
in blocks (input splits). Each block counts its lines with an odd number of quotes, and a cumulative sum over the
file's blocks gives the quote parity at the start of each block. Each read task also tracks its running quote parity,
so lines can be assigned to records without a sort. Only multiline records are shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.sources import scratch

_BLOCK = ["file", "block"]
_BYTE_ORDER_MARK_BYTES = 3
_LINES = "file string, block long, file_size long, serial long, line string, size int, odd int, open long, opened long"

# Use compact Parquet options because the materialized lines are a full copy of the input.
materialize = partial(scratch.materialize, **scratch.COMPACT_PARQUET_OPTIONS)


def read_records(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return the ``file`` path, 1-based ``record_no``, ``record_text`` and ``file_records`` of each CSV record.

    The record terminator (LF or CRLF) is stripped. Any non-empty text after the last terminator is also a
    record, so an unclosed quote turns the rest of the file into a single record.
    """
    lines = materialize(_read_lines(spark, locations))
    block_offsets = materialize(_compute_block_offsets(lines))
    lines_before = F.col("serial") - F.col("first_serial")
    open_lines_before = F.col("opened") - F.col("first_opened")
    indexed_lines = lines.join(block_offsets, _BLOCK).withColumns(
        {
            "ends": (F.col("open") == F.col("inverted")).cast("int"),
            "nth": F.when(F.col("inverted") == 1, open_lines_before).otherwise(
                lines_before - open_lines_before
            ),
        }
    )
    is_single_line = (F.col("ends") == 1) & (F.col("odd") == 0)
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "serial", "record_text"))
    )
    multiline_records = (
        _to_record_fragments(indexed_lines.filter(~is_single_line))
        .groupBy("file", "record_no", "file_records")
        .agg(F.array_join(sorted_fragments["record_text"], "").alias("record_text"))
    )
    return (
        _to_record_fragments(indexed_lines.filter(is_single_line))
        .select(multiline_records.columns)
        .union(multiline_records)
    )


def _read_lines(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read lines with each task's running quote parity (``open``) and count of preceding open lines (``opened``)."""

    def track_quote_parity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        odd_line_count = open_line_count = 0
        for batch in batches:
            line_parity = batch["odd"].to_numpy().astype("int64")
            is_open = (odd_line_count + line_parity.cumsum()) % 2
            open_lines_before = open_line_count + is_open.cumsum() - is_open
            yield batch.append_column("open", pa.array(is_open)).append_column(
                "opened", pa.array(open_lines_before)
            )
            odd_line_count = odd_line_count + line_parity.sum()
            open_line_count = open_line_count + is_open.sum()

    lines = spark.read.text(list(locations), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
        F.octet_length("value").alias("size"),
        (
            (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'))))
            % 2
        ).alias("odd"),
    )
    return lines.mapInArrow(track_quote_parity, _LINES)


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's ``records_before`` offset, its file metadata, and whether ``open`` is ``inverted``."""
    block_stats = lines.groupBy(*_BLOCK, "file_size").agg(
        F.min("serial").alias("first_serial"),
        F.count("*").alias("lines"),
        F.sum(F.col("size") + 1).alias("bytes"),
        F.sum("odd").alias("odd_lines"),
        F.sum("open").alias("open_lines"),
        F.min("opened").alias("first_opened"),
        F.min_by((F.col("open") + F.col("odd")) % 2, "serial").alias("starts_open"),
    )
    file_window = Window.partitionBy("file")
    preceding_blocks = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end_serial = F.col("first_serial") + F.col("lines")
    open_lines = F.col("open_lines")
    # The reader reports neither a missing trailing newline nor a byte order mark, so infer them from the file size.
    is_unterminated = (
        F.col("file_size") - F.sum("bytes").over(file_window)
    ) % _BYTE_ORDER_MARK_BYTES != 0
    path = F.url_decode(
        F.replace(
            F.regexp_replace("file", r"^[^:/]+:(//[^/]*)?", ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    return (
        block_stats.withColumn(
            "inverted",
            (
                F.col("starts_open")
                + F.zeroifnull(F.sum("odd_lines").over(preceding_blocks))
            )
            % 2,
        )
        .withColumn(
            "records",
            F.when(F.col("inverted") == 1, open_lines).otherwise(
                F.col("lines") - open_lines
            ),
        )
        .select(
            *_BLOCK,
            "first_serial",
            "first_opened",
            "inverted",
            path.alias("path"),
            F.zeroifnull(F.sum("records").over(preceding_blocks)).alias(
                "records_before"
            ),
            (
                F.sum("records").over(file_window)
                + F.sum("odd_lines").over(file_window) % 2
            ).alias("file_records"),
            F.when(
                is_unterminated & (F.col("block") == F.max("block").over(file_window)),
                end_serial - 1,
            ).alias("bare_serial"),
        )
    )


def _to_record_fragments(lines: DataFrame) -> DataFrame:
    """Convert lines to record fragments, restoring line feeds inside quotes and stripping record terminators."""
    line = F.col("line")
    fragment_text = (
        F.when(F.col("serial") == F.col("bare_serial"), line)
        .when(F.col("ends") == 0, F.concat(line, F.lit("\n")))
        .when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
    )
    record_no = (F.col("records_before") + F.col("nth") + 1).alias("record_no")
    position_cols = (
        F.col("path").alias("file"),
        record_no,
        "file_records",
        "block",
        "serial",
    )
    return lines.select(*position_cols, fragment_text.alias("record_text"))
