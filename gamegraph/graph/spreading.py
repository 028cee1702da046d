"""Let changes spread through a network until no vertex is active, paying mainly for active ones.

While many vertices are active, each step joins them with all edges. But most loops end in a long
tail, in which a few vertices work their way down a chain. In a large graph the settled vertices are
then set aside, and a step only looks up the edges and the rows around the active ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count_if, lit, when

from gamegraph.graph.network import Network
from gamegraph.plans.loops import Step, chain
from gamegraph.plans.scratch import cached, checkpoint, save_with_metrics

log = logging.getLogger(__name__)

_STEPS_PER_CONVERGENCE_CHECK = 4

# Both change only the plan. Below this many edges, a full step costs less than a lookup.
_MIN_EDGES_FOR_LOOKUPS = 2_000_000
_MAX_NAMES_IN_TAIL = 1000


def propagate(
    net: Network, state: DataFrame, active: Column, update: Step
) -> DataFrame:
    """Have the ``active`` rows of ``state`` send until none is left, however long that takes.

    ``update`` turns an inbox as of `Network.deliver` into the new state of its receivers. It must
    leave a row that receives nothing as it is, but inactive.
    """

    def step(current: DataFrame) -> DataFrame:
        return update(net.deliver(current, senders=active))

    settled = False
    while not settled:
        ahead = chain(state, [step] * _STEPS_PER_CONVERGENCE_CHECK)
        state, seen = save_with_metrics(checkpoint, ahead, active=count_if(active))
        log.debug("%s vertices are active", seen["active"])
        settled = not seen["active"]
        if (
            0 < seen["active"] <= _MAX_NAMES_IN_TAIL
            and net.size >= _MIN_EDGES_FOR_LOOKUPS
        ):
            state, settled = _propagate_small_frontier(net, state, active, update)
    return state


def aggregate_messages(*aggregates: Column) -> Step:
    """The update that makes each receiver's new row out of these aggregates over its inbox."""
    return lambda inbox: inbox.groupBy("name").agg(*aggregates)


def _propagate_small_frontier(
    net: Network, state: DataFrame, active: Column, update: Step
) -> tuple[DataFrame, bool]:
    """Step on just the vertices that get touched, while those are few; tell if all has settled."""

    def saved(rows: DataFrame) -> tuple[DataFrame, list[str]]:
        names = collect_set(when(active, col("name")))
        rows, seen = save_with_metrics(checkpoint, rows, active=names)
        return rows, seen["active"]

    # Sorted, the cached blocks can be skipped by their least and greatest name.
    with cached(state.sortWithinPartitions("name")) as resting:
        touched, senders = saved(resting.filter(active).repartition(1))
        known = set(senders)
        while senders:
            edges = net.edges_from(senders)
            ends = edges.select("dst").orderBy("dst").take(_MAX_NAMES_IN_TAIL + 1)
            woken = {row.dst for row in ends} - known
            known |= woken
            if max(len(ends), len(known)) > _MAX_NAMES_IN_TAIL:
                break
            sending = broadcast(touched.filter(active).withColumnRenamed("name", "src"))
            messages = edges.join(sending, "src").withColumnRenamed("dst", "name")
            own = touched.unionByName(resting.filter(col("name").isin(woken)))
            inbox = messages.unionByName(own.withColumn("own", lit(True)), True)
            touched, senders = saved(update(inbox.repartition(1)))
    untouched = state.join(broadcast(touched.select("name")), "name", "left_anti")
    return untouched.unionByName(touched), not senders
