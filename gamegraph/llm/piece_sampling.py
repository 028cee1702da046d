"""Sample and decode SentencePiece segmentations for subword regularization (Kudo 2018).

The possible segmentations of a word form a lattice. A forward pass sums the path weights at each
position, once per distinct word. A path is then sampled backwards for each occurrence of the word,
so a segmentation is sampled in proportion to its probability raised to the power ``alpha``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from gamegraph.llm import batches
from gamegraph.llm.batches import (
    EncodedWords,
    apply_in_chunks,
    flatten_bytes,
    sizes_to_offsets,
)
from gamegraph.llm.workers import kept_between_tasks

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_START_NODE = 0


def sample_pieces(
    docs: DataFrame,
    model_file: str,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a segmentation of the text sampled from a SentencePiece model's lattice.

    ``alpha=0`` samples uniformly, while a large value almost always picks the most likely
    segmentation. The result depends only on the text, the row key (which may be null) and ``seed``,
    so it is the same for retries and duplicate rows; use a new seed per epoch. Requires no shuffle.

    Text is not normalized and out-of-vocabulary characters use byte fallback, so `decode_pieces`
    restores every text exactly. For the same reason, null text returns null and empty text returns
    an empty array.
    """
    sample_fn = partial(_sample, _read_model(model_file), alpha)
    row_seed = xxhash64(lit(seed), key_col)
    ids = apply_in_chunks(
        sample_fn, "array<int>", col(text_col).cast("string"), row_seed
    )
    return docs.withColumn("piece_ids", ids)


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column, which is null for a null array.

    Control pieces, null elements and out-of-range ids are skipped. Invalid UTF-8 bytes become the
    replacement character.
    """
    decode_fn = partial(_decode, _read_model(model_file))
    return df.withColumn("decoded", apply_in_chunks(decode_fn, "string", col(ids_col)))


class _Arcs(NamedTuple):
    sources: np.ndarray
    targets: np.ndarray
    ids: np.ndarray


class Vocabulary:
    """A model's pieces as UTF-8 bytes (``spellings``) with ``log_probs``, indexed by a reverse trie.

    Unigram model scores are log-probabilities. BPE model scores only encode the merge order, so
    probabilities are derived from piece ranks using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        texts = {
            i: processor.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        }
        spans_words = any(re.search(r"[^\0- ] ", text) for text in texts.values())
        if spans_words or processor.unk_id() in self.byte_ids:
            raise ValueError(
                "the model must have byte fallback, and no piece that spans two words"
            )
        chars_after_letters = re.findall(
            r"(?s)(?<=[A-Za-z]).", " ".join(texts.values())
        )
        self.after_letters = "".join(set(chars_after_letters))
        self.prefix = (
            " " if processor.encode("a", out_type=str)[0][0] == _SPACE_MARK else ""
        )

        piece_bytes = {i: text.encode() for i, text in texts.items()}
        self._build_trie(piece_bytes)
        piece_bytes.update(
            {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        )
        all_ids = range(len(processor) + 1)
        self.spellings = pa.array(
            [piece_bytes.get(i, b"") for i in all_ids], pa.large_binary()
        )
        self.sizes = pc.binary_length(self.spellings).to_numpy()
        self._is_character = np.array([len(texts.get(i, "")) == 1 for i in all_ids])

        self.log_probs = np.array(
            [processor.get_score(i) for i in range(len(processor))]
        )
        normal_ids = np.array(list(texts))
        if np.all(self.log_probs % 1 == 0):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            ranked_ids = normal_ids[
                np.argsort(-self.log_probs[normal_ids], kind="stable")
            ]
            self.log_probs[ranked_ids] = np.log(weights / weights.sum())
        self.log_probs[self.byte_ids] = self.log_probs[normal_ids].min()

    def arcs(self, data: np.ndarray, prev_nodes: np.ndarray) -> list[_Arcs]:
        """Return arcs for all matching pieces, grouped so that targets are unique within a group.

        The byte ``data[n]`` leads from ``prev_nodes[n]`` to node ``n``. Longer pieces come first
        because they are sampled more often.
        """
        arc_groups = []
        has_piece = np.zeros(len(data), bool)
        targets = sources = np.arange(1, len(data))
        states = np.zeros(len(targets), np.int64)
        while len(targets):
            states = self._edges.get_indexer(states * 256 + data[sources]) + 1
            sources = prev_nodes[sources]
            ids = self._piece_at[states]
            matches = np.flatnonzero(ids >= 0)
            arc_groups.append(_Arcs(sources[matches], targets[matches], ids[matches]))
            char_nodes = targets[self._is_character[ids]]
            for _ in arc_groups:
                has_piece[char_nodes], char_nodes = True, prev_nodes[char_nodes]
            active = np.flatnonzero((states > 0) & (sources != _START_NODE))
            sources = sources[active]
            targets = targets[active]
            states = states[active]
        fallback_nodes = np.flatnonzero(~has_piece)[1:]
        return [
            *reversed(arc_groups),
            _Arcs(
                prev_nodes[fallback_nodes],
                fallback_nodes,
                self.byte_ids[data[fallback_nodes]],
            ),
        ]

    def _build_trie(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the reverse trie. Edge ``i``, keyed by parent and byte, leads to node ``i + 1``."""
        edges, terminal_nodes = {}, []
        for piece in piece_bytes.values():
            node = 0
            for byte in reversed(piece):
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = list(piece_bytes)


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice for a batch of words, with arcs grouped by target node.

    Every word starts at node 0. The remaining nodes are ordered by byte position within their word,
    so each step of the forward pass operates on a contiguous range of nodes.
    """

    word_ends: np.ndarray
    first_arcs: np.ndarray
    ids: np.ndarray
    sources: np.ndarray
    chances: np.ndarray

    @classmethod
    def filtered(
        cls, words: pa.Array, vocabulary: Vocabulary, alpha: float
    ) -> _Lattice:
        """Build the lattice and run the forward pass, vectorized across words at each position."""
        data, offsets = flatten_bytes(words)
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        node_at_offset = np.zeros(len(data) + 1, np.int32)
        node_at_offset[order + 1] = np.arange(1, len(data) + 1)
        prev_nodes = np.where(depths > 0, node_at_offset[:-1], _START_NODE)
        arc_groups = vocabulary.arcs(
            np.pad(data[order], (1, 0)), np.pad(prev_nodes[order], (1, 0))
        )

        in_degrees = np.zeros(len(data) + 1, np.int32)
        for arcs in arc_groups:
            in_degrees[arcs.targets] += 1
        arc_offsets = sizes_to_offsets(in_degrees)
        (ids, sources), next_slot = (
            np.empty((2, arc_offsets[-1]), np.int32),
            arc_offsets[:-1].copy(),
        )
        for arcs in arc_groups:
            slots = next_slot[arcs.targets]
            ids[slots], sources[slots], next_slot[arcs.targets] = (
                arcs.ids,
                arcs.sources,
                slots + 1,
            )

        arc_scores = (alpha * vocabulary.log_probs)[ids]
        forward_scores = np.zeros(len(data) + 1)
        for low, high in pairwise((1 + sizes_to_offsets(np.bincount(depths))).tolist()):
            # No arc ends in the middle of an in-vocabulary character.
            arcs = slice(arc_offsets[low], arc_offsets[high])
            nodes = low + np.flatnonzero(in_degrees[low:high])
            log_weights = arc_scores[arcs] + forward_scores[sources[arcs]]
            forward_scores[nodes] = np.logaddexp.reduceat(
                log_weights, arc_offsets[nodes] - arc_offsets[low]
            )
            arc_scores[arcs] = np.exp(
                log_weights - forward_scores[low:high].repeat(in_degrees[low:high])
            )
        # Each node's last arc absorbs any probability mass lost to rounding.
        arc_scores[next_slot[in_degrees > 0] - 1] = np.inf
        return cls(node_at_offset[offsets[1:]], arc_offsets, ids, sources, arc_scores)

    def draw(
        self, word_codes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path backwards for each word; return the ordered piece ids and word offsets."""
        word_indices = np.arange(len(word_codes))
        nodes = self.word_ends[word_codes]
        steps = []
        lengths = np.zeros(len(word_codes), np.int64)
        while len(word_indices):
            seeds = batches.mix64(seeds)
            arcs = self._choose(nodes, (seeds >> 11) * 2.0**-53)
            steps.append((word_indices, self.ids[arcs]))
            lengths[word_indices] = len(steps)
            nodes = self.sources[arcs]
            active = np.flatnonzero(nodes != _START_NODE)
            word_indices = word_indices[active]
            nodes = nodes[active]
            seeds = seeds[active]
        offsets = sizes_to_offsets(lengths)
        ids = np.empty(offsets[-1], np.int32)
        for step, (word_indices, sampled_ids) in enumerate(steps, 1):
            ids[offsets[word_indices + 1] - step] = sampled_ids
        return ids, offsets

    def _choose(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        arcs = self.first_arcs[nodes]
        pending = np.arange(len(nodes))
        while len(pending):
            uniform = uniform - self.chances[arcs[pending]]
            active = np.flatnonzero(uniform >= 0)
            pending = pending[active]
            uniform = uniform[active]
            arcs[pending] += 1
        return arcs


@kept_between_tasks
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _read_model(model_file: str) -> bytes:
    """Read and validate the model so that an unsupported one fails on the driver, not in a task."""
    model = Path(model_file).read_bytes()
    Vocabulary(model)
    return model


def _sample(model: bytes, alpha: float, texts: pa.Array, seeds: pa.Array) -> pa.Array:
    vocabulary = _load_vocabulary(model)
    non_null_texts = texts.fill_null("")
    prefixed_texts = pc.binary_replace_slice(non_null_texts, 0, 0, vocabulary.prefix)
    input_texts = pc.if_else(
        pc.equal(non_null_texts, ""), non_null_texts, prefixed_texts
    )
    words = EncodedWords.spaced(input_texts, vocabulary.after_letters)
    row_indices = words.owners
    word_positions = np.arange(len(row_indices)) - words.offsets[row_indices]
    word_seeds = seeds.to_numpy().view(np.uint64)[row_indices] ^ batches.mix64(
        word_positions
    )
    lattice = _Lattice.filtered(words.distinct, vocabulary, alpha)
    ids, offsets = lattice.draw(words.codes, word_seeds)
    return pa.ListArray.from_arrays(offsets[words.offsets], ids, mask=texts.is_null())


def _decode(model: bytes, lists: pa.Array) -> pa.Array:
    vocabulary = _load_vocabulary(model)
    empty_id = len(vocabulary.spellings) - 1
    ids = lists.flatten().fill_null(empty_id).to_numpy()
    ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
    data, offsets = flatten_bytes(vocabulary.spellings.take(ids))
    row_offsets = sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    raw_texts = batches.binary_array(data, offsets[row_offsets]).to_pylist()
    texts = [
        raw.decode(errors="replace").removeprefix(vocabulary.prefix)
        for raw in raw_texts
    ]
    return pa.array(texts, pa.string(), mask=np.asarray(lists.is_null()))
