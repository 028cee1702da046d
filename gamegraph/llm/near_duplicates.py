"""Cluster near-duplicate documents without enumerating the pairs within a group.

Documents with identical shingle sets form one node. Nodes that share an LSH bucket are candidate
pairs, which are filtered by their b-bit signatures and verified against their full shingle sets.

Each node is first compared with the most similar of its buckets' pivots, which connects a group of
any size in linear work. After that, only candidates in different groups can change the result. All
of those are compared, but in blocks: a text is shuffled once to probe a few hundred others, and a
pair is only emitted as a row if it connects two groups.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gamegraph.graph.components import merge_connected_labels
from gamegraph.llm.batches import Batches, iter_chunks, map_batches
from gamegraph.llm.corpus import (
    KEY,
    NULL_ID,
    document_key,
    select_keyed_text,
    without_broadcast,
    stored,
    join_document_features,
)
from gamegraph.llm.minhash import MinHash, ShingleSetIndex
from gamegraph.operators.joins import lookup
from gamegraph.operators.ranking import top_per_group
from gamegraph.session import get_shuffle_partitions

# These only control how work is distributed; they do not affect the result.
_INITIAL_PIVOT_COUNT = 3
_SHINGLES_PER_BLOCK, _NODES_PER_BLOCK = 2**18, 256
_PROBES_PER_SALT = 256


def mark_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    The earliest document in each component is kept. A null or blank text has no shingles, matches
    nothing, and is kept. Duplicate rows of the same document all get the same values; see
    `drop_near_duplicates`.
    """
    corpus = select_keyed_text(docs, id_col, text_col)
    sketched = corpus.select(*KEY, scheme.sketch(col("text")).alias("sketch"))
    sketches = stored(sketched.select(*KEY, "sketch.*").filter("n_shingles > 0"))
    nodes = stored(_deduplicate_sketches(sketches))
    clustered = nodes.join(
        _cluster_nodes(corpus, nodes, scheme), "node", "left"
    ).select(
        "digest", coalesce("group", "node").alias("group"), struct(*KEY).alias("first")
    )
    clustered = stored(clustered)
    leaders = clustered.groupBy("group").agg(F.min("first").alias("leader"))
    leader_by_digest = lookup(clustered, leaders, "group").select("digest", "leader")
    doc_features = lookup(
        sketches.select(*KEY, "n_shingles", "digest").distinct(),
        leader_by_digest,
        "digest",
    )

    def build_output_columns(features: Column) -> dict[str, Column]:
        leader = features["leader"]
        is_leader = (leader["doc"] == features["doc"]) & (
            leader["variant"] == features["variant"]
        )
        return {
            "n_shingles": coalesce(features["n_shingles"], lit(0)),
            "component_id": coalesce(nullif(leader["doc"], lit(NULL_ID)), id_col),
            "kept": coalesce(is_leader, lit(True)),
        }

    return join_document_features(
        docs,
        stored(doc_features.drop("digest")),
        id_col,
        text_col,
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unchanged row for each document that `mark_near_duplicates` keeps."""
    packed_docs = docs.select(id_col, text_col, struct("*")).toDF(
        "doc_id", "text", "row"
    )
    retained_docs = mark_near_duplicates(packed_docs, scheme).filter("kept")
    grouped_by_key = retained_docs.groupBy(*document_key("doc_id", "text"))
    return grouped_by_key.agg(first("row").alias("row")).select("row.*")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the earliest document for each distinct shingle set and assign it a ``node`` id."""
    value_cols = [name for name in sketches.columns if name not in ("digest", *KEY)]
    deduplicated = sketches.groupBy("digest").agg(
        F.min(struct(*KEY, *value_cols)).alias("first")
    )
    return deduplicated.select(
        "digest", "first.*", monotonically_increasing_id().alias("node")
    )


def _cluster_nodes(corpus: DataFrame, nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Label each ``node`` in a shared bucket with its component's representative as ``group``."""
    members = stored(_shared_buckets(nodes))
    candidate_nodes = stored(
        nodes.join(members, "node", "semi").drop("bands", "digest")
    )
    texts = (
        corpus.join(without_broadcast(candidate_nodes), KEY)
        .dropDuplicates(KEY)
        .select("node", "text")
    )
    texts = stored(texts)
    sketch = struct("n_shingles", "signature").alias("sketch")
    sketches = candidate_nodes.select("node", sketch)

    pivot_pairs = (
        members.filter("node != pivot")
        .select("pivot", "node")
        .toDF("src", "dst")
        .distinct()
    )
    similarity = _candidate_similarity(
        scheme, col("src_sketch"), col("dst_sketch")
    ).alias("promise")
    scored_pairs = (
        _with_endpoint_values(pivot_pairs, sketches)
        .select("src", "dst", similarity)
        .dropna()
    )
    top_pairs = top_per_group(
        scored_pairs, ["dst"], [desc("promise"), "src"], _INITIAL_PIVOT_COUNT
    )
    is_link = scheme.is_link(col("src_text"), col("dst_text"))
    links = _with_endpoint_values(top_pairs, texts).filter(is_link).select("src", "dst")
    groups = _merge_groups(
        candidate_nodes.select("node", col("node").alias("group")), links
    )

    multi_group_members = stored(
        _multi_group_bucket_members(members, groups).join(sketches, "node")
    )
    block_rows = lookup(
        _build_comparison_blocks(multi_group_members, scheme), texts, "node"
    )
    # Compute cost grows faster than data size, so Spark must not coalesce these partitions.
    num_partitions = get_shuffle_partitions(corpus.sparkSession)
    sorted_rows = block_rows.repartition(num_partitions, "block").sortWithinPartitions(
        "block", "is_visitor"
    )
    return _merge_groups(
        groups,
        map_batches(
            sorted_rows, partial(_find_group_links, scheme), "src long, dst long"
        ),
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the minimum node as ``pivot``."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    pivot = F.min("node").alias("pivot")
    size = count("*").alias("size")
    buckets = members.groupBy("bucket").agg(pivot, size)
    return members.join(stored(buckets.filter("size > 1").drop("size")), "bucket")


def _multi_group_bucket_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups.

    Each row includes the bucket's ``largest`` group and ``others``, the member count outside it.
    """
    labeled_members = stored(members.drop("pivot").join(groups, "node"))
    group_counts = labeled_members.groupBy("bucket", "group").count()
    buckets = group_counts.groupBy("bucket").agg(
        F.max(struct("count", "group")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("others"),
    )
    return lookup(labeled_members, buckets.filter("others > 0"), "bucket")


def _build_comparison_blocks(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Assign each ``node`` and its ``group`` to a build-side ``block`` and the blocks it probes.

    Nodes whose buckets are dominated by the same group share blocks. Only nodes outside a bucket's
    largest group act as probes, against each block with a viable candidate in that bucket.
    """
    dominant_group = F.max("largest")["group"]
    load = greatest(
        F.max("sketch.n_shingles") / _SHINGLES_PER_BLOCK, lit(1 / _NODES_PER_BLOCK)
    )
    blocking_keys = members.groupBy("node", "group").agg(
        xxhash64(dominant_group, dominant_group == col("group")).alias("home"),
        load.alias("load"),
    )
    block_counts = blocking_keys.groupBy("home").agg(
        ceil(F.sum("load")).alias("blocks")
    )
    block = xxhash64("home", pmod(xxhash64("node"), "blocks")).alias("block")
    build_rows = stored(
        lookup(blocking_keys, block_counts, "home").select("node", "group", block)
    )

    num_salts = ceil(col("others") / _PROBES_PER_SALT)
    members_by_block = members.join(build_rows.drop("group"), "node").groupBy(
        "bucket", "others", "block"
    )
    block_candidates = members_by_block.agg(
        collect_list(struct("group", "sketch")).alias("hosts")
    )
    block_candidates = block_candidates.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    ).drop("others")
    probe_nodes = members.filter("group != largest.group")
    probe_nodes = probe_nodes.withColumn("lane", pmod(xxhash64("node"), num_salts))

    def should_compare(candidate: Column) -> Column:
        is_build_side = (candidate["group"] == col("largest.group")) | (
            candidate["group"] < col("group")
        )
        return (
            is_build_side
            & _candidate_similarity(
                scheme, candidate["sketch"], col("sketch")
            ).isNotNull()
        )

    probe_rows = block_candidates.join(probe_nodes, ["bucket", "lane"]).filter(
        exists("hosts", should_compare)
    )
    return _salt_blocks(
        build_rows, stored(probe_rows.select(*build_rows.columns).distinct())
    )


def _salt_blocks(build_rows: DataFrame, probe_rows: DataFrame) -> DataFrame:
    """Salt each block's probe rows and replicate its build rows for every salt value."""
    salt_counts = probe_rows.groupBy("block").agg(
        ceil(count("*") / _PROBES_PER_SALT).alias("lanes")
    )

    def apply_salt(rows: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        salted = lookup(rows, salt_counts, "block").withColumn("lane", salt)
        salted_block = xxhash64("block", "lane").alias("block")
        return salted.select(
            "node", "group", salted_block, lit(is_probe).alias("is_visitor")
        )

    replicated_rows = apply_salt(
        build_rows, explode(sequence(lit(0), col("lanes") - 1)), is_probe=False
    )
    return replicated_rows.union(
        apply_salt(probe_rows, pmod(xxhash64("node"), "lanes"), is_probe=True)
    )


def _find_group_links(scheme: MinHash, meetings: Batches) -> Batches:
    """Compare each block's probe rows with all its build rows and yield links between groups."""
    current_block = None
    for chunk in iter_chunks(meetings, "text"):
        links = {"src": [], "dst": []}
        rows = zip(
            *(chunk[name].to_pylist() for name in ("block", "is_visitor", "group"))
        )
        for (block, is_probe, group), shingles in zip(
            rows, scheme.shingle_sets(chunk["text"])
        ):
            if block != current_block:
                current_block = block
                sets = []
                groups = []
                index = None
            if not is_probe:
                sets.append(shingles)
                groups.append(group)
                continue
            if index is None:
                index = ShingleSetIndex(sets)
                groups = np.array(groups)
            is_match = scheme.reaches_threshold(
                index.shared_with(shingles), index.sizes + len(shingles)
            )
            matched_groups = np.setdiff1d(groups[is_match], group).tolist()
            groups[np.isin(groups, matched_groups)] = min(matched_groups, default=group)
            links["src"] += matched_groups
            links["dst"] += [group] * len(matched_groups)
        yield pa.record_batch(
            {endpoint: pa.array(ids, pa.int64()) for endpoint, ids in links.items()}
        )


def _candidate_similarity(scheme: MinHash, left: Column, right: Column) -> Column:
    """Estimate the similarity of two sketches; null if the estimate or sizes rule out a match."""
    sizes = left["n_shingles"], right["n_shingles"]
    estimate = scheme.estimate(left["signature"], right["signature"])
    passes_size_filter = 100 * least(*sizes) >= scheme.min_percent * greatest(*sizes)
    return when(passes_size_filter & (estimate >= scheme.least_estimate), estimate)


def _with_endpoint_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a single node attribute ``x`` to both endpoints of pairs, as ``src_x`` and ``dst_x``."""
    for endpoint in "src", "dst":
        pairs = lookup(
            pairs, values.toDF(endpoint, f"{endpoint}_{values.columns[1]}"), endpoint
        )
    return pairs


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge linked groups and return each node's resulting group."""
    return stored(
        merge_connected_labels(groups.toDF("name", "label"), links).toDF(
            "node", "group"
        )
    )
