"""Skew-resistant ordered window operations that spread a key's rows across tasks.

A plain window partitioned by player sorts the most active player's whole history in a single task.
This module first range-partitions the rows into slices of roughly equal size, splitting a key
across slices where necessary. The window runs within each slice, and only per-slice aggregates go
through a window over the whole key. Only the first and last key of a slice can span a slice
boundary, so at most two aggregate rows per slice are carried over.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from gamegraph.plans.scratch import materialize

_SLICE = "_slice"


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sum_preceding(value_col: Column | str, window: WindowSpec) -> Column:
    return coalesce(F.sum(value_col).over(_preceding_frame(window)), lit(0))


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending.

    With no ``keys``, the window covers the whole table. Keys must be non-null, and the ordering
    must have no ties within a key.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def total_before(
        self, df: DataFrame, value_col: Column | str, output_col: str
    ) -> DataFrame:
        """Add the running total of ``value_col`` per key, excluding the current row."""
        df = materialize(self._sliced(df))
        slice_totals = self._at_borders(df).agg(F.sum(value_col).alias("_total"))
        local_sums = df.withColumn(output_col, _sum_preceding(value_col, self._within))
        joined = self._with_carried(
            local_sums, slice_totals, _sum_preceding("_total", self._across)
        )
        running_total = col(output_col) + coalesce("_carried", lit(0))
        return joined.withColumn(output_col, running_total).drop(_SLICE, "_carried")

    def fill_forward(self, df: DataFrame, value_col: str) -> DataFrame:
        """Forward-fill nulls in ``value_col`` with the key's last non-null value."""
        df = materialize(self._sliced(df))
        filled = df.withColumn(
            value_col,
            last(value_col, ignorenulls=True).over(_cumulative_frame(self._within)),
        )
        sort_key = when(col(value_col).isNotNull(), struct(*self.order))
        last_values = self._at_borders(df).agg(
            max_by(value_col, sort_key).alias("_closing")
        )
        carry_over = last("_closing", ignorenulls=True).over(
            _preceding_frame(self._across)
        )
        joined = self._with_carried(filled, last_values, carry_over)
        return joined.withColumn(value_col, coalesce(value_col, "_carried")).drop(
            _SLICE, "_carried"
        )

    def runs(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return one row per run of consecutive equal values in ``value_col`` (gaps and islands).

        Each row has the keys, the value, ``run`` (numbered from 1 per key) and ``length``. The
        structs ``start`` and ``next_start`` hold the order columns of the first row of this run
        and of the next run.
        """
        segments = materialize(self._runs_within_slices(self._sliced(df), value_col))
        joined = segments.join(self._seams(segments, value_col), self._slice_keys)
        run_number = (col("_runs_before") + col("_piece")).alias("run")
        return joined.groupBy(*self.keys, run_number, value_col).agg(
            F.sum("length").alias("length"),
            F.min("start").alias("start"),
            max_by(coalesce("_next_piece", "_next_slice"), _SLICE).alias("next_start"),
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and tag each with its slice ID.

        Range boundaries are sampled, so the result must be materialized before it is read twice.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return partitioned.withColumn(_SLICE, spark_partition_id())

    def _at_borders(self, df: DataFrame) -> GroupedData:
        """Return the rows of each slice's first and last key, grouped by key and slice."""
        if self.keys:
            key = struct(*self.keys)
            boundary_keys = df.groupBy(_SLICE).agg(
                array(F.min(key), F.max(key)).alias("_ends")
            )
            df = df.join(broadcast(boundary_keys), _SLICE).filter(
                array_contains("_ends", key)
            )
        return df.groupBy(*self._slice_keys)

    def _with_carried(
        self, df: DataFrame, slice_aggs: DataFrame, carry_over: Column
    ) -> DataFrame:
        carry_over_df = slice_aggs.select(
            *self._slice_keys, carry_over.alias("_carried")
        )
        return df.join(broadcast(carry_over_df), self._slice_keys, "left")

    def _runs_within_slices(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return the first row of each run segment within a slice.

        A segment's length is the distance to the next segment, or to the key's end in the slice.
        """
        value_struct = struct(value_col)
        position = col("_position")
        flagged = df.select(
            *self._slice_keys,
            value_col,
            struct(*self.order).alias("start"),
            row_number().over(self._within).alias("_position"),
            count("*").over(Window.partitionBy(*self._slice_keys)).alias("_rows"),
            value_struct.eqNullSafe(lag(value_struct).over(self._within)).alias(
                "_goes_on"
            ),
        )
        segment_window = Window.partitionBy(*self._slice_keys).orderBy(position)
        end = coalesce(lead(position).over(segment_window), col("_rows") + 1)
        return flagged.filter(~col("_goes_on")).select(
            *self._slice_keys,
            value_col,
            "start",
            (end - position).alias("length"),
            row_number().over(segment_window).alias("_piece"),
            lead("start").over(segment_window).alias("_next_piece"),
        )

    def _seams(self, segments: DataFrame, value_col: str) -> DataFrame:
        """Return the run number offset and the start of the next slice, per key and slice."""
        boundary_segments = segments.filter(
            (col("_piece") == 1) | col("_next_piece").isNull()
        )
        slices = boundary_segments.groupBy(*self._slice_keys).agg(
            F.max("_piece").alias("_pieces"),
            F.min("start").alias("_start"),
            min_by(struct(value_col), "_piece").alias("_opening"),
            max_by(struct(value_col), "_piece").alias("_closing"),
        )
        continues_run = (
            col("_opening").eqNullSafe(lag("_closing").over(self._across)).cast("int")
        )
        prior_run_count = _sum_preceding(col("_pieces") - col("_goes_on"), self._across)
        return slices.withColumn("_goes_on", continues_run).select(
            *self._slice_keys,
            (prior_run_count - col("_goes_on")).alias("_runs_before"),
            lead("_start").over(self._across).alias("_next_slice"),
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE]

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
