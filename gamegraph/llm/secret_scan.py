"""Detect and redact credentials using only built-in Spark functions.

Regex patterns detect well-known formats. Any other long token is scored by two character-level
Markov models, one of random strings and one of ordinary identifiers, and is flagged as a secret if
it is much more likely under the first.
"""

from __future__ import annotations

import json
import operator
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    instr,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from gamegraph.llm.corpus import text_or_empty, with_derived
from gamegraph.llm.expressions import let, prefix_scan

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
RANDOM_KIND = "random"

# This fraction of each transition probability depends only on the two character classes, so that
# words in a language missing from the training samples still score as words rather than noise.
BACKOFF_WEIGHT = 0.2

# State 0 is the start of a token, and state i is the character ALPHABET[i - 1].
_NUM_STATES = len(ALPHABET) + 1
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. ``group`` must end the match and be at least ``min_length`` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


# A credential assignment, a cloud access key id, and a long hexadecimal key.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-probability under the random model minus that under the ordinary one."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the random-to-ordinary log-likelihood ratio of an `ALPHABET` token, in nats."""
        table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, index: acc + table[index]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on rows with a ``token`` and an ``is_random`` label.

    Rows with a null or with characters outside `ALPHABET` are ignored. At most two transition count
    tables are collected to the driver. Unless both labels occur, the model flags nothing as random.
    """
    valid_samples = samples.dropna(subset="is_random").filter(
        col("token").rlike(rf"\A{_TOKEN_CHARACTER}+\z")
    )
    transitions = valid_samples.select(
        col("is_random").cast("int"), explode(_transition_indices(col("token")))
    )
    counts = np.zeros((2, _NUM_STATES, _NUM_STATES))
    for label, index, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[label].flat[index] = count
    if not counts.any(axis=(1, 2)).all():
        counts[:] = 0
    ordinary_log_probs, random_log_probs = map(_log_probabilities, counts)
    return RandomnessModel(
        tuple((random_log_probs - ordinary_log_probs).round(4).ravel().tolist())
    )


def build_training_samples(
    docs: DataFrame, max_samples: int = 20_000, text_col: str = "text"
) -> DataFrame:
    """Generate synthetic training samples from a corpus that has no labelled tokens.

    Extracts the first three consecutive words of each line and keeps the ``max_samples`` distinct
    phrases with the lowest hashes. Each phrase is formatted as ordinary identifiers in common
    naming styles, and its digest as random strings in common encodings.
    """
    lines = docs.select(explode(split(text_or_empty(text_col), "\n")).alias("line"))
    phrase = regexp_extract("line", r"\b[A-Za-z]{2,24}( [A-Za-z]{2,24}){2}\b", 0)
    phrases = lines.select(phrase.alias("phrase")).distinct()
    sampled_phrases = phrases.orderBy(xxhash64("phrase"), "phrase").limit(max_samples)

    words = lower("phrase")
    digest = sha2("phrase", 256)
    pascal_case = replace(initcap(words), lit(" "))
    number = pmod(xxhash64("phrase"), lit(10**9)).cast("string")
    ordinary_tokens = [
        *(translate(words, " ", separator) for separator in ("", "_", "-", "/")),
        upper(translate(words, " ", "_")),
        pascal_case,
        concat(pascal_case, right(number, lit(2))),
        concat_ws("-", substring_index(words, " ", 1), left(number, lit(4)), number),
    ]
    base64 = left(F.base64(unhex(digest)), lit(40))
    base62 = translate(base64, "+/", "")
    random_tokens = [
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        lower(base62),
        left(digest, lit(32)),
        upper(right(digest, lit(32))),
    ]
    labelled_tokens = [
        struct(token.alias("token"), lit(tokens is random_tokens).alias("is_random"))
        for tokens in (ordinary_tokens, random_tokens)
        for token in tokens
    ]
    return sampled_phrases.filter("phrase != ''").select(
        inline(array(*labelled_tokens))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    min_length: int = 20,
    min_nats_per_character: float = 0.5,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are zero-based code points and ends are exclusive. Each of the `PATTERNS` yields its
    leftmost non-overlapping matches. A run of at least ``min_length`` `ALPHABET` characters is
    reported as `RANDOM_KIND` if its log-likelihood ratio reaches ``min_nats_per_character``. Spans
    of different kinds may overlap; they are sorted by start and then by kind, in the order listed
    here. Null and empty texts have no secrets. Rows are scanned independently, with no shuffle. If
    ``model`` is omitted, one is trained on the output of `build_training_samples`.

    The span of an assignment covers only its value, which is the part to redact. With
    ``whole_matches`` it starts at the keyword instead.
    """
    model = model or train_randomness_model(
        build_training_samples(docs, text_col=text_col)
    )
    text = text_or_empty(text_col)
    token_pattern = SecretPattern(
        RANDOM_KIND, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    )

    def is_secret(pattern: SecretPattern, value: Column) -> Column:
        if pattern is token_pattern:
            return model.log_likelihood_ratio(value) >= min_nats_per_character * length(
                value
            )
        return length(value) >= pattern.min_length

    def find_spans(rank: int, pattern: SecretPattern) -> Column:
        def extract_matches(group: int) -> Column:
            return regexp_extract_all(text, lit(pattern.regex), group)

        def build_span(span_text: Column, end: Column) -> Column:
            return struct(end - length(span_text), lit(rank), end, lit(pattern.kind))

        def keep_if_secret(value: Column, span: Column) -> Column:
            return when(is_secret(pattern, value), span)

        def locate_secrets(values: Column) -> Column:
            span_texts = (
                extract_matches(0) if whole_matches and pattern.group else values
            )
            candidate_spans = zip_with(
                span_texts, _match_ends(text, pattern.regex), build_span
            )
            nullable_spans = zip_with(values, candidate_spans, keep_if_secret).cast(
                _SPANS_SCHEMA
            )
            has_secret = exists(values, lambda value: is_secret(pattern, value))
            return when(has_secret, array_compact(nullable_spans)).otherwise(
                array().cast(_SPANS_SCHEMA)
            )

        return let(extract_matches(pattern.group), locate_secrets)

    sorted_spans = sort_array(
        concat(*(find_spans(*entry) for entry in enumerate([*PATTERNS, token_pattern])))
    )
    fields = "kind", "start", "end"
    secret_spans = transform(
        sorted_spans, lambda span: struct(*(span[f].alias(f) for f in fields))
    )
    return with_derived(docs, secret_spans, lambda secrets: {"secrets": secrets})


def redact_text(text: Column, secrets: Column, mask: str = "<SECRET>") -> Column:
    """Replace each span in ``secrets`` with the mask, merging overlapping spans.

    Text without secrets is returned unchanged, even if it is null.
    """
    running_max_ends = prefix_scan(concat(array(lit(0)), secrets["end"]), greatest)
    starts = concat(secrets["start"], array(length(text)))

    def extract_unmasked_segments(utf32_bytes: Column) -> Column:
        # UTF-32 is fixed-width, so a segment can be sliced without scanning from the start.
        def slice_text(start: Column, end: Column) -> Column:
            segment = concat(
                lit(_UTF32_BOM),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return when(end >= start, decode(segment, "UTF-32"))

        return zip_with(running_max_ends, starts, slice_text)

    masked = array_join(let(encode(text, "UTF-32"), extract_unmasked_segments), mask)
    return when(size(secrets) > 0, masked).otherwise(text)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate transition log-probabilities from counts, smoothed by character class."""
    classes = np.repeat(
        np.arange(len(CHARACTER_CLASSES) + 1), [1, *map(len, CHARACTER_CLASSES)]
    )
    same_class = np.equal.outer(classes, classes)
    class_counts = same_class @ counts @ same_class / same_class.sum(axis=0)
    char_probs, class_probs = (
        (n + 1 / _NUM_STATES) / (n.sum(axis=1)[:, None] + 1)
        for n in (counts, class_counts)
    )
    return np.log((1 - BACKOFF_WEIGHT) * char_probs + BACKOFF_WEIGHT * class_probs)


def _match_ends(text: Column, regex: str) -> Column:
    """Return the end offset of each match, as a cumulative sum of gap and match lengths."""
    gaps = split(text, regex)
    matches = regexp_extract_all(text, lit(regex), 0)
    lengths = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
    return prefix_scan(array_compact(lengths), operator.add)


def _transition_indices(token: Column) -> Column:
    """Return the index of each of a token's transitions in the flattened transition matrix."""

    def to_flat_indices(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(
        transform(split(token, ""), lambda c: instr(lit(ALPHABET), c)), to_flat_indices
    )
