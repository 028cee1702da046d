"""Pre-partitioned edges for the repeated joins in iterative graph algorithms.

Edges are partitioned and sorted by source and then cached, so each iteration shuffles only the
vertex state and the partially aggregated messages. To handle skew, the edges of a hub (a vertex
with too many edges for one task) are salted, and its state is replicated to each salt bucket.
The ``lane`` column holds the salt.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from gamegraph.operators.joins import salt_bucket_count
from gamegraph.plans.loops import get_loop_session
from gamegraph.plans.scratch import cached, materialize, save_with_metrics, scratch_path
from gamegraph.plans.shaping import task_count
from gamegraph.sources.tables import read_written_table, write_table

# Spark doesn't treat a single partition as partitioned by the join key, and would reshuffle it on
# every iteration.
_MIN_TASKS = 2
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class Network:
    """A graph prepared for message passing; see `network`.

    ``vertices`` holds each ``name`` and its out-degree as ``degree``. It and all DataFrames derived
    from it belong to the session from `get_loop_session`, until `result` moves them back to the
    original session. ``size`` is the number of edges.
    """

    edges: DataFrame
    vertices: DataFrame
    size: int
    _routes: DataFrame
    _hubs: dict[str, int]

    def deliver(self, state: DataFrame, senders: Column | None = None) -> DataFrame:
        """Send each vertex's ``state`` row to its out-neighbours and to itself.

        The result has the receiver as ``name``, the sender's other columns and the edge columns.
        ``own`` flags self-messages, so a single ``groupBy("name")`` can aggregate the previous
        state together with the incoming messages. Rows that don't match ``senders`` produce only
        a self-message.
        """
        join_keys = ["src"]
        if self._hubs:
            salts = sequence(lit(0), salt_bucket_count(col("name"), self._hubs) - 1)
            state = state.withColumn("lane", explode(salts))
            join_keys.append("lane")
        if senders is not None:
            own_flags = when(senders, lit([False, True])).otherwise(lit([True]))
            state = state.withColumn("own", explode_outer(own_flags))
            join_keys.append("own")
        messages = self._routes.join(state.withColumnRenamed("name", "src"), join_keys)
        return messages.withColumnRenamed("dst", "name")

    def edges_from(self, names: Collection[str]) -> DataFrame:
        """Return the outgoing edges of a small set of vertices, without a shuffle."""
        return self._routes.filter(col("src").isin(*names) & ~col("own"))

    def meet(self, state: DataFrame, *columns: str) -> DataFrame:
        """Like `deliver`, but add the receiver's value of each column ``x`` as ``receiver_x``.

        Messages to a hub are salted, and its self-message is replicated to each salt bucket. The
        edges must therefore be symmetric, and ``own`` rows must not be counted or summed.
        """
        messages = self.deliver(state)
        partition_keys = ["name"]
        if self._hubs:
            num_buckets = salt_bucket_count(col("name"), self._hubs)
            all_salts = sequence(lit(0), num_buckets - 1)
            sender_salt = array(pmod(F.hash("src"), num_buckets))
            messages = messages.withColumn(
                "lane", explode(when(col("own"), all_salts).otherwise(sender_salt))
            )
            partition_keys.append("lane")
        window = Window.partitionBy(*partition_keys)
        return messages.withColumns(
            {f"receiver_{c}": own_value(c).over(window) for c in columns}
        )

    def during(self, period: int) -> Network:
        """Return a network with the same vertices that sends only along edges in ``period``."""
        return replace(
            self, _routes=self._routes.filter(f"period IS NULL OR period = {period:d}")
        )

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a loop's result and return it in the input edges' Spark session."""
        return materialize(rows, reader=self.edges.sparkSession)


@contextmanager
def network(
    edges: DataFrame,
    names: DataFrame | None = None,
    *,
    load: int = 1,
    total_of: str | None = None,
) -> Iterator[Network]:
    """Partition and cache directed edges (``src``, ``dst``, any other columns) within a context.

    ``names`` lists the vertices as ``name`` and defaults to the edge endpoints. ``load`` estimates
    the cost of each edge per iteration, relative to an ordinary row. If ``total_of`` is set, each
    vertex also gets that column's sum over its outgoing edges as ``total``. Edges with a ``period``
    column are sorted by it, so that `Network.during` can skip other periods' cached batches.
    """
    spark = edges.sparkSession
    path = scratch_path(spark, "edges")
    edges, metrics = save_with_metrics(
        partial(write_table, path=path), edges, rows=count("*")
    )
    num_edges = metrics["rows"]
    num_tasks = max(_MIN_TASKS, task_count(spark, num_edges * load))
    loop_session = get_loop_session(spark, num_tasks)

    # A hub's degree exceeds twice the bucket size, so the driver collects fewer hubs than there
    # are buckets, regardless of graph size.
    bucket_size = max(1, num_edges // (num_tasks * _BUCKETS_PER_TASK))
    hub = when(col("degree") > 2 * bucket_size, struct("name", "degree"))
    save = partial(materialize, reader=loop_session)
    vertices, metrics = save_with_metrics(
        save, _aggregate_vertices(edges, names, total_of), hubs=collect_list(hub)
    )
    hubs = {name: ceil(degree / bucket_size) for name, degree in metrics["hubs"]}

    routes = _routes(
        read_written_table(loop_session, path, edges.schema), vertices, hubs, num_tasks
    )
    with cached(routes):
        yield Network(edges, vertices, num_edges, routes, hubs)


def own_value(column: str) -> Column:
    """Aggregate `Network.deliver` output to the receiver's previous value of ``column``."""
    return F.max(when(col("own"), col(column)))


def sum_received(value: Column) -> Column:
    """Sum ``value`` over `Network.deliver` output, excluding self-messages and defaulting to 0."""
    return coalesce(F.sum(when(~col("own"), value)), lit(0.0))


def _aggregate_vertices(
    edges: DataFrame, names: DataFrame | None, total_of: str | None
) -> DataFrame:
    vertex_names = (edges.select("dst") if names is None else names).toDF("src")
    combined = edges.unionByName(vertex_names, allowMissingColumns=True)
    totals = [F.sum(total_of).alias("total")] if total_of else []
    return combined.groupBy(col("src").alias("name")).agg(
        count("dst").alias("degree"), *totals
    )


def _routes(
    edges: DataFrame, vertices: DataFrame, hubs: dict[str, int], num_tasks: int
) -> DataFrame:
    """Add an ``own`` self-loop per vertex, then partition and sort edges for `Network.deliver`."""
    self_loops = vertices.select(col("name").alias("src"), col("name").alias("dst"))
    routes = edges.withColumn("own", lit(False)).unionByName(
        self_loops.withColumn("own", lit(True)), allowMissingColumns=True
    )
    partition_keys = ["src"]
    if hubs:
        routes = routes.withColumn(
            "lane", pmod(F.hash("dst"), salt_bucket_count(col("src"), hubs))
        )
        partition_keys.append("lane")
    sort_keys = (
        ["period", *partition_keys] if "period" in edges.columns else partition_keys
    )
    return routes.repartition(num_tasks, *partition_keys).sortWithinPartitions(
        *sort_keys, "own"
    )
