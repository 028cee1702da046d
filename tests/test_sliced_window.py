"""Test that SlicedWindow matches a standard window while splitting hot keys across tasks."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit

from gamegraph.operators.sliced import SlicedWindow
from tests.support import assert_same_rows, to_tuples

TIMELINE_WINDOW = SlicedWindow(["key"], ["moment"])


@pytest.fixture
def events(spark, configure):
    """Create events with a hot key spanning most slices and a run of nulls spanning several."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    rows = [
        (
            rng.choice("ahhhhhhz"),
            i,
            None if 100 < i < 300 else rng.choice([None, 1, 1, 2]),
        )
        for i in range(400)
    ]
    return spark.createDataFrame(rows, "key string, moment int, value int")


@pytest.fixture
def plain(spark):
    return Window.partitionBy("key").orderBy("moment")


def test_hot_key_is_split_across_slices(events):
    slice_sizes_df = TIMELINE_WINDOW._sliced(events).groupBy("_slice").count()
    assert max(size for _, size in to_tuples(slice_sizes_df)) <= 100


def test_total_before_matches_standard_window(events, plain):
    preceding_sum = F.sum("value").over(
        plain.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.withColumn("total", coalesce(preceding_sum, lit(0)))
    assert_same_rows(
        TIMELINE_WINDOW.total_before(events, "value", "total"), to_tuples(expected_df)
    )


def test_fill_forward_matches_standard_window(events, plain):
    expected_df = events.withColumn(
        "value", last("value", ignorenulls=True).over(plain)
    )
    assert_same_rows(
        TIMELINE_WINDOW.fill_forward(events, "value"), to_tuples(expected_df)
    )


def test_runs_group_consecutive_equal_values(events):
    expected = []
    for key, key_rows in groupby(sorted(to_tuples(events)), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        starts = [run[0][1] for run in runs] + [None]
        for i, run in enumerate(runs):
            expected.append((key, i + 1, run[0][2], len(run), starts[i], starts[i + 1]))
    actual_df = TIMELINE_WINDOW.runs(events, "value")
    flattened_df = actual_df.withColumns(
        {boundary: col(f"{boundary}.moment") for boundary in ("start", "next_start")}
    )
    assert_same_rows(flattened_df, expected)
