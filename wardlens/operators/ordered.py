"""Window functions over ordered groups of any size.

A plain window sorts each group in one task. That fails when the group is the whole table, or a skewed key
such as a catch-all patient record with a large share of all encounters. Here such groups are range-partitioned
into slices at sampled boundaries, and the window runs per slice:

* for ``lead`` and ``lag``, each boundary row is replicated to the end of the previous slice;
* for ``accumulate``, each slice is offset by the sum of the preceding slices.

Sampling only affects the distribution of work; every row is kept and the result is exact. Groups
that fit in one task are not split, so without a large group the plan is one ordinary window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardlens.functions.columns import ColumnLike, as_column
from wardlens.operators.joins import null_safe_join
from wardlens.schema import struct
from wardlens.session import shuffle_partitions

# Use many more slices than partitions, so that hash partitioning balances the load.
SLICES_PER_PARTITION = 16
# A group is split once it reaches about half the size of an average partition.
MIN_BOUNDARIES_PER_GROUP = SLICES_PER_PARTITION // 2
MIN_SLICE_ROWS = 256
# Caps the sample size, and therefore everything that this module collects or broadcasts.
MAX_BOUNDARIES = 65_536

_SLICE = "_slice"
_ON_BOUNDARY = "_on_cut"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared for window functions. Created by ``sort_within_groups``; operations can be chained."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    cut_groups: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self.sliced.drop(_SLICE, _ON_BOUNDARY)

    def lead(self, **values: ColumnLike) -> "OrderedGroups":
        """Add one column per keyword with its value from the group's next row; null in the group's last row."""
        window = self._partition().orderBy(*self.order)
        return self._look_across_cuts(
            {name: F.lead(value).over(window) for name, value in values.items()}, keep=0
        )

    def lag(self, **values: ColumnLike) -> "OrderedGroups":
        """Add one column per keyword with its value from the group's previous row; null in the group's first row."""
        window = self._partition().orderBy(*self.order)
        return self._look_across_cuts(
            {name: F.lag(value).over(window) for name, value in values.items()}, keep=1
        )

    def accumulate(self, **values: ColumnLike) -> "OrderedGroups":
        """Add each non-null value's running sum as ``<keyword>`` and its group total as ``<keyword>_total``."""
        partition_window = self._partition()
        running_window = partition_window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        summed = self.sliced.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
            | {
                f"{name}_total": F.sum(value).over(partition_window)
                for name, value in values.items()
            }
        )
        if self.cut_groups is None:
            return replace(self, sliced=summed)
        adjusted_sums = {}
        for name in values:
            adjusted_sums[name] = F.col(name) + F.zeroifnull(f"_{name}_before")
            adjusted_sums[f"{name}_total"] = F.coalesce(
                f"_{name}_overall", f"{name}_total"
            )
        joined = null_safe_join(
            summed,
            F.broadcast(self._slice_offsets(values)),
            [*self.keys, _SLICE],
            "left",
        )
        return replace(
            self, sliced=joined.withColumns(adjusted_sums).select(summed.columns)
        )

    def label_positions(
        self, output_col: str, label_fn: Callable[[Column, Column], Column]
    ) -> "OrderedGroups":
        """Add ``label_fn(row_number, group_size)``, which must be non-decreasing in the one-based row number.

        A slice whose first and last rows have the same label is neither shuffled nor sorted.
        """
        count_exprs = {"_nth": F.lit(1)}
        label = label_fn(F.col("_nth"), F.col("_nth_total"))
        columns = [*self.sliced.columns, label.alias(output_col)]
        if self.cut_groups is None or self.keys:
            return replace(
                self, sliced=self.accumulate(**count_exprs).sliced.select(columns)
            )
        offsets = F.broadcast(
            self._slice_offsets(count_exprs).withColumnRenamed(
                "__nth_overall", "_nth_total"
            )
        )
        joined = self.sliced.join(offsets, _SLICE)
        row_offset = F.zeroifnull("__nth_before")
        is_uniform = label_fn(row_offset + 1, F.col("_nth_total")) == label_fn(
            row_offset + F.col("__nth_own"), F.col("_nth_total")
        )
        row_number = F.row_number().over(self._partition().orderBy(*self.order))
        uniform_slices = joined.filter(is_uniform).withColumn("_nth", row_offset + 1)
        mixed_slices = joined.filter(~is_uniform).withColumn(
            "_nth", row_offset + row_number
        )
        return replace(self, sliced=uniform_slices.union(mixed_slices).select(columns))

    def number_runs(self, output_col: str, ends_run: Column) -> "OrderedGroups":
        """Number each group's runs of consecutive rows from 1. ``ends_run`` is true on a run's last row."""
        end_flag = ends_run.cast("long")
        counted = self.accumulate(_ended=end_flag).sliced
        numbered = counted.withColumn(output_col, F.col("_ended") - end_flag + 1)
        return replace(self, sliced=numbered.drop("_ended", "_ended_total"))

    def _partition(self) -> WindowSpec:
        if self.cut_groups is None:
            return Window.partitionBy(*self.keys)
        return Window.partitionBy(*self.keys, _SLICE)

    def _look_across_cuts(
        self, columns: dict[str, Column], keep: int
    ) -> "OrderedGroups":
        """Evaluate the window ``columns`` with each boundary row replicated to the previous slice.

        ``keep`` selects the copy to retain: 0 for the row's own slice, 1 for the previous slice.
        """
        if self.cut_groups is None:
            return replace(self, sliced=self.sliced.withColumns(columns))
        slice_shift = F.col("_back")
        replicated = self.sliced.withColumn(
            "_back",
            F.explode(F.when(F.col(_ON_BOUNDARY), F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        windowed = replicated.withColumn(
            _SLICE, F.col(_SLICE) - slice_shift
        ).withColumns(columns)
        deduped = windowed.filter(~F.col(_ON_BOUNDARY) | (slice_shift == keep))
        # Leaving the slice column untouched when it is already correct lets the next step reuse the shuffle.
        return replace(
            self,
            sliced=(
                deduped.withColumn(_SLICE, F.col(_SLICE) + slice_shift)
                if keep
                else deduped
            ).drop("_back"),
        )

    def _slice_offsets(self, values: dict[str, ColumnLike]) -> DataFrame:
        """Return the sum, offset and group total for each slice of a split group; at most two rows per boundary."""
        df = self.sliced
        if self.keys:
            df = null_safe_join(
                df, F.broadcast(self.cut_groups), self.keys, "left_semi"
            )
        group_window = Window.partitionBy(*self.keys)
        preceding_window = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_sums = df.groupBy(*self.keys, _SLICE).agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        return slice_sums.select(
            *self.keys,
            _SLICE,
            *(F.col(name).alias(f"_{name}_own") for name in values),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in values
            ),
            *(
                F.sum(name).over(group_window).alias(f"_{name}_overall")
                for name in values
            ),
        )


def sort_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    *,
    sample_from: DataFrame | None = None,
    min_slice_rows: int | None = None,
) -> OrderedGroups:
    """Group ``df`` by ``keys`` (empty for the whole table) and sort each group by ``order_by``.

    ``order_by`` is ascending with nulls first and must be unique within a group. ``df`` is sampled
    eagerly and read again later, so it must be a materialized table or be derived from one
    deterministically. ``sample_from`` is a cheaper DataFrame with the same key and sort values, such
    as the table that ``df`` adds columns to. Slices hold at least ``min_slice_rows`` rows on average.
    """
    order_by = [as_column(column) for column in order_by]
    sort_key = F.struct(
        *keys,
        *(column.alias(f"_order_{index}") for index, column in enumerate(order_by)),
    )
    sort_keys_df = (df if sample_from is None else sample_from).select(
        sort_key.alias("place")
    )
    boundaries = _sample_boundaries(
        sort_keys_df, keys, min_slice_rows or MIN_SLICE_ROWS
    )
    if not len(boundaries):
        return OrderedGroups(df, keys, order_by, None)
    # Pack the boundaries into one array in a single local row, so they reach every task without a join.
    boundaries_df = df.sparkSession.createDataFrame(
        pa.table({"cuts": pa.ListArray.from_arrays([0, len(boundaries)], boundaries)}),
        struct(cuts=ArrayType(sort_keys_df.schema["place"].dataType)),
    )
    sliced = _with_slice_id(
        df,
        sort_key,
        boundaries_df.select(F.sort_array("cuts")).scalar(),
        len(boundaries),
    )
    return OrderedGroups(
        sliced, keys, order_by, boundaries_df.select(F.inline("cuts")).select(*keys)
    )


def _sample_boundaries(
    sort_keys_df: DataFrame, keys: Sequence[str], min_slice_rows: int
) -> pa.StructArray:
    """Sample slice boundaries uniformly from the large groups. Collecting them keeps them stable on task retries."""
    bucket_count = min(
        SLICES_PER_PARTITION * shuffle_partitions(sort_keys_df.sparkSession),
        MAX_BOUNDARIES,
    )
    # Keep one sort key per hash bucket, which bounds the sample without a pass to count the rows.
    key_hash = F.xxhash64("place")
    buckets = (
        # PySpark ignores the seed keyword unless the fraction is a keyword too.
        sort_keys_df.sample(fraction=1 / min_slice_rows, seed=0)
        .groupBy(F.pmod(key_hash, F.lit(bucket_count)))
        .agg(F.min_by("place", key_hash).alias("place"), F.count("*").alias("sampled"))
        .toArrow()
    )
    candidates = buckets["place"].combine_chunks()
    if not keys or not len(candidates):
        return candidates
    groups = list(zip(*(candidates.field(key).to_pylist() for key in keys)))
    group_counts = Counter(groups)
    # In a small sample some sort keys collide while other buckets stay empty, so weight the candidates to compensate.
    weight = min(sum(buckets["sampled"].to_pylist()), bucket_count) / len(candidates)
    return candidates.filter(
        [group_counts[group] * weight >= MIN_BOUNDARIES_PER_GROUP for group in groups]
    )


def _with_slice_id(
    df: DataFrame, sort_key: Column, boundaries: Column, boundary_count: int
) -> DataFrame:
    """Assign each row a slice id by counting the boundaries at or before it, with an unrolled binary search."""
    slice_id, row_key = F.col(_SLICE), F.col("_place")
    df = df.withColumns({"_place": sort_key, _SLICE: F.lit(0)})
    for bit in reversed(range(boundary_count.bit_length())):
        probe = slice_id + 2**bit
        df = df.withColumn(
            _SLICE,
            F.when(F.try_element_at(boundaries, probe) <= row_key, probe).otherwise(
                slice_id
            ),
        )
    return df.withColumn(
        _ON_BOUNDARY, F.equal_null(F.get(boundaries, slice_id - 1), row_key)
    ).drop("_place")
