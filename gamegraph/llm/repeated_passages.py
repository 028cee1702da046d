"""Exact substring deduplication: remove passages that occur earlier in the corpus.

A suffix array makes identical passages adjacent (Lee et al. 2022), but one for the whole corpus
would take eight times its size. It is therefore built per bucket and never materialized:

1. Suffixes are bucketed by anchor, which identical passages share. A bucket whose anchor occurs
   only once has no duplicates and needs no sorting.
2. The remaining suffixes are shuffled in runs, as text fragments. Identical fragments are
   deduplicated, keeping the first. Buckets that are still too large are deduplicated locally
   within each task, then rebucketed using longer anchors.
3. Tasks sort one bounded block of buckets at a time with `SuffixSorter` and emit the first
   occurrence of each passage. Every other suffix in those buckets starts a duplicate.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from gamegraph.llm import batches
from gamegraph.llm.anchors import MAX_LENGTH, find_anchored_runs
from gamegraph.llm.batches import (
    Batches,
    run_start_mask,
    apply_in_chunks,
    iter_chunks,
    flatten_bytes,
    map_batches,
)
from gamegraph.llm.corpus import (
    KEY,
    select_keyed_text,
    without_broadcast,
    stored,
    stored_briefly,
    text_or_empty,
    with_derived,
    join_document_features,
)
from gamegraph.llm.expressions import let
from gamegraph.llm.suffix_sorting import SuffixSorter
from gamegraph.operators.joins import lookup
from gamegraph.plans.scratch import save_with_metrics

_MIN_ANCHOR_BYTES = 8
_BLOCK_BYTES = 2**20
_LOCATION_SCHEMA = "doc long, variant int, start int, count int"
_RUN_SCHEMA = f"{_LOCATION_SCHEMA}, bucket long, anchors int"
_REMOVAL_SCHEMA = "struct<spans: array<struct<start: long, end: long>>, kept: binary>"


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 100,
    max_bucket_bytes: int = 2**19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``removed_spans`` (UTF-8 byte offsets ``start`` and exclusive ``end``) and ``kept_bytes``.

    A byte is removed if it is part of a ``length``-byte substring that also starts in an earlier
    document or earlier in the same one, even if the two overlap. Substrings never cross documents
    and are matched against the original input. A span may split a multi-byte character. Nothing is
    removed from null, empty or shorter texts, and duplicate rows do not match each other.

    ``max_bucket_bytes`` limits memory use per task and does not affect the result.
    """
    if not _MIN_ANCHOR_BYTES <= length <= MAX_LENGTH:
        raise ValueError(
            f"the length must be from {_MIN_ANCHOR_BYTES} to {MAX_LENGTH}, not {length}"
        )
    corpus = select_keyed_text(docs, id_col, text_col)
    width = max(_MIN_ANCHOR_BYTES, length // 3)
    candidates_df = _find_candidate_runs(corpus, length, width)
    fragments = _bounded(
        _extract_fragments(corpus, candidates_df, length),
        length,
        width,
        max_bucket_bytes,
    )
    partitioned_df = fragments.repartition("bucket").sortWithinPartitions("bucket")
    first_occurrences_df = map_batches(
        partitioned_df, partial(_first_occurrences, length=length), _LOCATION_SCHEMA
    )

    runs_df = (
        candidates_df.select(*KEY, inline("runs"))
        .drop("bucket")
        .unionByName(first_occurrences_df)
    )
    edges = flatten(collect_list(array("start", col("start") + col("count"))))
    doc_edges_df = stored(runs_df.groupBy(*KEY).agg(sort_array(edges).alias("edges")))

    def build_edge_columns(features: Column) -> dict[str, Column]:
        return {"removed_spans": features["edges"]}

    def build_output_columns(removal: Column) -> dict[str, Column]:
        return {"removed_spans": removal["spans"], "kept_bytes": removal["kept"]}

    text_bytes = text_or_empty(text_col).cast("binary")
    removal = apply_in_chunks(
        partial(_remove_repeated_spans, length=length),
        _REMOVAL_SCHEMA,
        text_bytes,
        col("removed_spans"),
    )
    return with_derived(
        join_document_features(
            docs, doc_edges_df, id_col, text_col, build_edge_columns
        ),
        removal,
        build_output_columns,
    )


def _find_candidate_runs(corpus: DataFrame, length: int, width: int) -> DataFrame:
    """Return each document's ``runs`` of suffixes whose anchor is not unique in the corpus."""
    full_texts_df = corpus.withColumn("start", lit(0))
    extract_fn = partial(_extract_runs, length=length, width=width)
    with stored_briefly(map_batches(full_texts_df, extract_fn, _RUN_SCHEMA)) as runs_df:
        repeated_anchors_df = (
            runs_df.groupBy("bucket")
            .agg(F.sum("anchors").alias("uses"))
            .filter("uses > 1")
        )
        candidates_df = runs_df.join(
            stored(repeated_anchors_df.select("bucket")), "bucket", "semi"
        )
        run = struct("start", "count", "bucket")
        return stored(candidates_df.groupBy(*KEY).agg(collect_set(run).alias("runs")))


def _extract_fragments(
    corpus: DataFrame, candidates_df: DataFrame, length: int
) -> DataFrame:
    def build_fragments(text_bytes: Column) -> Column:
        def with_text(run: Column) -> Column:
            text = substring(text_bytes, run["start"] + 1, run["count"] + length - 1)
            return run.withField("text", text)

        return transform("runs", with_text)

    fragment_array = let(col("text").cast("binary"), build_fragments)
    return corpus.join(without_broadcast(candidates_df), KEY).select(
        *KEY, inline(fragment_array)
    )


def _bounded(
    fragments: DataFrame, length: int, width: int, max_bytes: int
) -> DataFrame:
    """Deduplicate fragments, keeping the first, and split buckets larger than ``max_bytes``.

    The anchor width reaches ``length`` in a few passes, at which point a bucket holds one passage.
    """
    bounded_dfs = []
    while True:
        first_location = F.min(struct(*KEY, "start")).alias("first")
        deduped_df = fragments.groupBy("bucket", "text").agg(first_location)
        deduped_df = stored(deduped_df.select("first.*", "bucket", "text"))
        bucket_sizes_df = deduped_df.groupBy("bucket").agg(
            F.sum(F.length("text")).alias("size")
        )
        oversized_df = bucket_sizes_df.filter(col("size") > max_bytes).select("bucket")
        oversized_df, metrics = save_with_metrics(
            stored, oversized_df, buckets=count("*")
        )
        if not metrics["buckets"] or width == length:
            return reduce(DataFrame.unionByName, bounded_dfs, deduped_df)
        bounded_dfs.append(lookup(deduped_df, oversized_df, "bucket", "anti"))
        width = length - (length - width) // 4
        rebucket_fn = partial(_rebucket_fragments, length=length, width=width)
        to_rebucket_df = lookup(deduped_df, oversized_df, "bucket", "semi")
        fragments = map_batches(
            to_rebucket_df, rebucket_fn, f"{_RUN_SCHEMA}, text binary"
        )


def _rebucket_fragments(fragments: Batches, length: int, width: int) -> Batches:
    """Deduplicate each block, then rebucket the remaining suffixes by anchors of ``width`` bytes.

    Longer anchors produce shorter runs, down to one row per suffix. Each passage must therefore be
    emitted once per block, not once per occurrence: repetitive text can have thousands of them.
    """
    deduped_blocks = (_deduplicate_block(block, length) for block in _blocks(fragments))
    return _extract_runs(deduped_blocks, length, width, with_text=True)


def _blocks(rows: Batches) -> Batches:
    """Split batches into blocks that are small enough to sort."""
    for batch in rows:
        byte_offsets = batches.sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy()
        )[:-1]
        block_starts = np.flatnonzero(
            run_start_mask(byte_offsets // _BLOCK_BYTES)
        ).tolist()
        yield from (
            batch[low:high] for low, high in pairwise([*block_starts, len(batch)])
        )


def _deduplicate_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Trim fragments to first occurrences in the block, as only those can be first globally."""
    block = _sort_by_corpus_order(block)
    data, offsets = flatten_bytes(block["text"])
    starts, ends = _first_occurrence_runs(data, offsets, length)
    texts = _slices(data.tobytes(), starts, ends + length - 1)
    return pa.record_batch(
        {**_places(block, offsets, starts, ends - starts), "text": texts}
    )


def _extract_runs(
    rows: Batches, length: int, width: int, with_text: bool = False
) -> Batches:
    """Yield the suffix runs in each ``text``, which begins at offset ``start`` in its document."""
    for chunk in iter_chunks(rows, "text"):
        data, offsets = flatten_bytes(chunk["text"])
        runs = find_anchored_runs(data, offsets, length, width)
        run_batch = {
            **_places(chunk, offsets, runs.start, runs.count),
            "bucket": runs.bucket,
        }
        run_batch = pa.record_batch(
            {**run_batch, "anchors": runs.anchors.astype(np.int32)}
        )
        if not with_text:
            yield run_batch
            continue
        text_bytes, ends = data.tobytes(), runs.start + runs.count + length - 1
        batch_size = 1 + batches.CHUNK_BYTES // length
        for row_slice in (
            slice(low, low + batch_size) for low in range(0, len(ends), batch_size)
        ):
            yield run_batch[row_slice].append_column(
                "text", _slices(text_bytes, runs.start[row_slice], ends[row_slice])
            )


def _slices(text_bytes: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [text_bytes[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def _places(
    rows: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, counts: np.ndarray
):
    """Map run positions in the concatenated texts to document keys and offsets."""
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    doc_offsets = rows["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    keys = {name: rows[name].take(row_indices) for name in KEY}
    return {
        **keys,
        "start": doc_offsets.astype(np.int32),
        "count": counts.astype(np.int32),
    }


def _first_occurrences(rows: Batches, length: int) -> Batches:
    """Yield the runs of suffixes whose first ``length`` bytes have no earlier occurrence."""
    for block in map(_sort_by_corpus_order, _rebatch_by_bucket(rows)):
        data, offsets = flatten_bytes(block["text"])
        starts, ends = _first_occurrence_runs(data, offsets, length)
        yield pa.record_batch(_places(block, offsets, starts, ends - starts))


def _sort_by_corpus_order(block: pa.RecordBatch) -> pa.RecordBatch:
    """Sort by document key and offset so that the first occurrence has the lowest position."""
    return block.sort_by([(name, "ascending") for name in [*KEY, "start"]])


def _first_occurrence_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start and end offsets of first-occurrence runs in the concatenated texts."""
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    sorter = SuffixSorter(data)
    is_first = np.zeros(len(data), bool)
    for order in sorter.buckets(np.flatnonzero(remaining_bytes >= length)):
        is_group_start = np.append(True, ~sorter.agree(order[1:], order[:-1], length))
        is_first[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = True
    return np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T


def _rebatch_by_bucket(rows: Batches) -> Batches:
    """Regroup rows that are sorted by bucket into blocks aligned to bucket boundaries."""
    remainder = []
    for batch in rows:
        pending = pa.concat_batches([*remainder, batch])
        bucket_starts = np.flatnonzero(run_start_mask(pending["bucket"].to_numpy()))
        byte_offsets = batches.sizes_to_offsets(
            pc.binary_length(pending["text"]).to_numpy()
        )[bucket_starts]
        block_starts = bucket_starts[
            run_start_mask(byte_offsets // _BLOCK_BYTES)
        ].tolist()
        yield from (
            pending[low:high] for low, high in zip(block_starts, block_starts[1:])
        )
        remainder = [pending[low:] for low in block_starts[-1:]]
    yield from remainder


def _remove_repeated_spans(texts: pa.Array, edges: pa.Array, length: int) -> pa.Array:
    """Return each text's removed spans and kept bytes, given its sorted run boundaries (``edges``).

    First-occurrence runs are nested within candidate runs, so every second interval between
    boundaries contains the start offsets of duplicates.
    """
    spans, kept_bytes = [], []
    for text, doc_edges in zip(texts.to_pylist(), edges):
        lows, highs = (
            np.array(doc_edges.values if doc_edges.is_valid else [], np.int64)
            .reshape(-1, 2)
            .T
        )
        starts, ends = lows[lows < highs], highs[lows < highs] + length - 1
        has_gap = starts[1:] > ends[:-1]
        starts = [*starts[:1].tolist(), *starts[1:][has_gap].tolist()]
        ends = [*ends[:-1][has_gap].tolist(), *ends[-1:].tolist()]
        spans.append(list(zip(starts, ends)))
        kept_bytes.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    columns = pa.array(spans, pa.list_(span_type)), pa.array(kept_bytes, pa.binary())
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
