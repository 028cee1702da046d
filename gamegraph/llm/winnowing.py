"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken 2003), in built-in functions.

Every run of ``gram`` tokens gets a rolling hash, and every ``window`` of consecutive hashes gives
its least one to the fingerprint. So two texts that share ``gram + window - 1`` tokens in a row
share a hash, and its positions tell where. About 2 in ``window + 1`` hashes are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    call_function,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from gamegraph.llm.corpus import text_or_empty, with_derived
from gamegraph.llm.expressions import index_range, let, sorted_contains

# Kana and Han characters, which are written without spaces, or up to 16 other visible characters.
TOKEN = r"[^\s\x{3040}-\x{9fff}]{1,16}|[\x{3040}-\x{9fff}]"

# Arrays can only grow by being copied, so the hash rolls through stretches of this many grams.
_CHUNK_SIZE = 16


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints of lower-cased `TOKEN` runs; the kind and amount of white space don't matter."""

    gram: int = 4
    window: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.gram < 64 or self.window < 1:
            raise ValueError(f"{self} needs grams of 1 to 63 tokens and a window")

    def fingerprint(self, text: Column | str) -> Column:
        """The chosen grams in order, each with its ``hash`` and first token's ``position`` from 0.

        Of equal hashes in a window the rightmost is chosen. A text too short for a gram or a window
        has a single shorter one, and a null text or one without tokens has none.
        """
        tokens = regexp_extract_all(lower(text_or_empty(text)), lit(TOKEN), 0)
        grams = let(
            transform(tokens, lambda token: xxhash64(token)), self._rolling_hashes
        )
        return let(grams, self._least_per_window)

    def _rolling_hashes(self, tokens: Column) -> Column:
        """Cyclic polynomial hashes: rotate, take out the oldest token, and put in the next."""
        count = _count_windows(tokens, self.gram)

        def stretch(first: Column) -> Column:
            def roll(hashes: Column, step: Column) -> Column:
                left = tokens[first + step]
                came = tokens[first + step + self.gram]
                rest = _rotate_left(hashes[step], 1).bitwiseXOR(
                    _rotate_left(left, self.gram)
                )
                return array_append(hashes, rest.bitwiseXOR(came))

            opening = [
                _rotate_left(
                    coalesce(get(tokens, first + i), lit(0)), self.gram - 1 - i
                )
                for i in range(self.gram)
            ]
            start = array(reduce(lambda a, b: a.bitwiseXOR(b), opening))
            return aggregate(
                index_range(least(count - first, lit(_CHUNK_SIZE)) - 1), start, roll
            )

        return flatten(transform(index_range(count, _CHUNK_SIZE), stretch))

    def _least_per_window(self, hashes: Column) -> Column:
        """A window's winner is the better of its two halves' winners, so widths can double."""

        def widened(winners: Column, step: int) -> Column:
            def better(left: Column, first: Column) -> Column:
                right = get(winners, first + step)
                return call_function("if", hashes[right] <= hashes[left], right, left)

            return transform(winners, better)

        winners, width = index_range(size(hashes)), 1
        while width < self.window:
            step = min(width, self.window - width)
            winners, width = let(winners, partial(widened, step=step)), width + step
        chosen = array_distinct(
            F.slice(winners, 1, _count_windows(hashes, self.window))
        )
        return transform(
            chosen, lambda i: struct(hashes[i].alias("hash"), i.alias("position"))
        )


def with_fingerprints(
    docs: DataFrame,
    scheme: Winnowing = Winnowing(),
    text_col: str = "text",
    result_col: str = "fingerprint",
) -> DataFrame:
    """Add each text's `Winnowing.fingerprint`. Equal texts get equal ones; nothing is shuffled."""
    return with_derived(
        docs, scheme.fingerprint(text_col), lambda found: {result_col: found}
    )


def resemblance(first: Column, second: Column) -> Column:
    """The share of two fingerprints' distinct hashes that both have; 1 if neither has any."""
    shared = size(array_intersect(first["hash"], second["hash"]))
    either = size(array_union(first["hash"], second["hash"]))
    return coalesce(try_divide(shared, either), lit(1.0))


def matches(first: Column, second: Column) -> Column:
    """Where two texts agree: the ``first`` and the ``second`` one's grams with a shared hash."""

    def among(shared: Column) -> Column:
        def kept(grams: Column) -> Column:
            return F.filter(grams, lambda gram: sorted_contains(shared, gram["hash"]))

        return struct(kept(first).alias("first"), kept(second).alias("second"))

    return let(sort_array(array_intersect(first["hash"], second["hash"])), among)


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as ``position:hash`` entries with hexadecimal hashes, joined by commas."""
    entries = transform(
        fingerprint, lambda g: concat_ws(":", g["position"], F.hex(g["hash"]))
    )
    return array_join(entries, ",")


def _count_windows(items: Column, width: int) -> Column:
    """How many runs of ``width`` items there are; fewer items make one run, if there are any."""
    return greatest(size(items) - width + 1, least(size(items), lit(1)))


def _rotate_left(value: Column, bits: int) -> Column:
    if bits == 0:
        return value
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
