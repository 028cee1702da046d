"""Drop lines whose template recurs across documents, using a fixed-depth parse tree.

As in log parsing (He, Zhu, Zheng and Lyu 2017), obviously variable tokens are masked, and each line
is routed by its token count and leading tokens. A log parser then compares the line with every
template in that leaf, but in a corpus one leaf may hold a third of all lines. To handle this skew,
the tree has one more level: the remaining tokens are split into sections, each routed to its own
branch. Lines with fewer variable tokens than sections are guaranteed to share a branch.

At each position, a branch's template has the majority token among its distinct lines, or a wildcard
if there is no majority. Templates are built from counts alone, so they are independent of row order
and no task has to hold an entire leaf in memory.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from gamegraph.llm.batches import Batches, apply_in_chunks, iter_chunks, map_batches
from gamegraph.llm.corpus import (
    KEY,
    select_keyed_text,
    without_broadcast,
    stored,
    join_document_features,
)
from gamegraph.llm.expressions import index_range, let
from gamegraph.operators.joins import lookup

WILDCARD = "<*>"

# Matches tokens that are variable fields: numbers, dates, ids, email addresses and URLs.
_VARIABLE_PATTERN = re.compile(rb"[0-9@]|://")
_VARIABLE_MARKER_BYTES = b"0123456789@:"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree parameters and thresholds for detecting recurring templates.

    Lines are routed by their first ``depth`` tokens and then by each of ``sections`` sections. A
    line matches its branch's template if at least a ``similarity`` fraction of their tokens agree.
    A template is recurring if it matches lines in at least ``min_docs`` documents.
    """

    depth: int = 2
    sections: int = 4
    similarity: float = 0.7
    min_docs: int = 10

    def __post_init__(self) -> None:
        if (
            self.depth < 0
            or self.sections < 1
            or self.min_docs < 2
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                f"{self} needs a section, two documents and a similarity up to 1"
            )

    def branches(self, tokens: list[bytes]) -> list[int]:
        """Return the sorted hashes of the branches that a line is routed to."""
        leaf_hash = xxh64_intdigest(b" ".join(tokens[: self.depth]), len(tokens))
        suffix = tokens[self.depth :]
        boundaries = [
            len(suffix) * i // self.sections for i in range(self.sections + 1)
        ]
        branch_hashes = {
            xxh64_intdigest(b" ".join(suffix[a:b]), leaf_hash ^ a)
            for a, b in pairwise(boundaries)
        }
        return sorted(branch_hashes)


def find_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per match between a line and a recurring template.

    Each row has the document key, the zero-based ``line_no``, the ``template`` text, its document
    count ``n_docs``, and ``is_first``, which flags the template's earliest document. Texts are
    split on line feeds, and blank lines match no template.
    """
    corpus = select_keyed_text(docs, id_col, text_col)
    lines = stored(_route_lines(corpus, tree))
    shape_matches = stored(
        _match_templates(stored(_branch_members(corpus, lines, tree)), tree)
    )
    occurrences = stored(
        lookup(lines.drop("branches"), shape_matches.drop("template"), "shape").drop(
            "shape"
        )
    )
    doc_key = struct(*KEY)
    docs_by_template = (
        occurrences.select("template_id", *KEY).distinct().groupBy("template_id")
    )
    template_stats = docs_by_template.agg(
        count("*").alias("n_docs"), F.min(doc_key).alias("first")
    )
    templates = shape_matches.select("template_id", "template").distinct()
    recurring = template_stats.filter(col("n_docs") >= tree.min_docs).join(
        templates, "template_id"
    )
    return lookup(occurrences, recurring, "template_id").select(
        *KEY,
        "line_no",
        "template",
        "n_docs",
        (doc_key == col("first")).alias("is_first"),
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the lines found by `find_recurring_lines` and add their numbers as ``dropped_lines``.

    With ``keep_first``, a template's earliest document keeps its lines, so that a heavily
    duplicated text is not lost entirely. A text with no dropped lines is unchanged, even if null,
    and a text with all lines dropped becomes empty. Repeats within a document and duplicate rows
    count once.
    """
    matches = find_recurring_lines(docs, tree, id_col, text_col)
    matches = matches.filter("NOT is_first") if keep_first else matches
    dropped_by_doc = matches.groupBy(*KEY).agg(
        sort_array(collect_set("line_no")).alias("dropped")
    )

    def build_output_columns(features: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = array_except(
                index_range(size(lines)), features["dropped"]
            )
            return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

        text = when(features.isNull(), col(text_col)).otherwise(
            let(split(text_col, "\n"), join_remaining_lines)
        )
        return {text_col: text, "dropped_lines": coalesce(features["dropped"], array())}

    return join_document_features(
        docs, stored(dropped_by_doc), id_col, text_col, build_output_columns
    )


def _masked_tokens(line: bytes) -> list[bytes]:
    """Tokenize a line and mask variable fields, unless no letters would remain to identify it."""
    tokens = line.split()
    if len(line.translate(None, _VARIABLE_MARKER_BYTES)) == len(line):
        return tokens
    masked = [
        WILDCARD.encode() if _VARIABLE_PATTERN.search(token) else token
        for token in tokens
    ]
    return masked if any(map(str.isalpha, b"".join(masked).decode())) else tokens


def _tokenize_lines(lines: pa.Array) -> pa.Array:
    return pa.array(map(_masked_tokens, lines.to_pylist()), pa.list_(pa.string()))


def _route_batches(tree: TemplateTree, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        row_indices, line_numbers, branches = [], [], []
        for row_index, text in enumerate(
            chunk["text"].cast(pa.large_binary()).to_pylist()
        ):
            for line_no, line in enumerate(text.split(b"\n")):
                if tokens := _masked_tokens(line):
                    row_indices.append(row_index)
                    line_numbers.append(line_no)
                    branches.append(tree.branches(tokens))
        keys = chunk.select(KEY).take(pa.array(row_indices, pa.int64())).columns
        branch_array = pa.array(branches, pa.list_(pa.uint64())).view(
            pa.list_(pa.int64())
        )
        columns = [*keys, pa.array(line_numbers, pa.int32()), branch_array]
        yield pa.record_batch(columns, [*KEY, "line_no", "branches"])


def _route_lines(corpus: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each line's location, ``branches`` and ``shape`` (a hash of all its masked tokens)."""
    schema = "doc long, variant int, line_no int, branches array<long>"
    routed = map_batches(corpus, partial(_route_batches, tree), schema)
    return routed.withColumn("shape", xxhash64("branches"))


def _branch_members(
    corpus: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the ``tokens`` of each shape in each frequent branch, and its ``shapes`` count.

    A frequent shape also gets its own branch, so identical lines always share a template. Only one
    line per shape is fetched from the corpus; all earlier steps operate on hashes.
    """
    shapes = lines.groupBy("shape").agg(
        count("*").alias("uses"),
        F.min(struct(*KEY, "line_no", "branches")).alias("example"),
    )
    branches = col("example.branches")
    with_shape_branch = when(
        col("uses") >= tree.min_docs, array_append(branches, col("shape"))
    )
    branch = explode(with_shape_branch.otherwise(branches)).alias("branch")
    location_cols = [f"example.{name}" for name in [*KEY, "line_no"]]
    members = stored(shapes).select("shape", "uses", *location_cols, branch)
    branch_sizes = members.groupBy("branch").agg(
        count("*").alias("shapes"), F.sum("uses").alias("all")
    )
    frequent_branches = branch_sizes.filter(col("all") >= tree.min_docs).drop("all")
    candidates = lookup(members.drop("uses"), frequent_branches, "branch").filter(
        "shapes > 1 OR branch = shape"
    )
    requests = collect_list(struct("line_no", "shape", "branch", "shapes")).alias(
        "requests"
    )

    def attach_line_text(doc_lines: Column) -> Column:
        return transform(
            "requests", lambda r: r.withField("line", doc_lines[r["line_no"]])
        )

    requests_by_doc = without_broadcast(stored(candidates.groupBy(*KEY).agg(requests)))
    requested_docs = corpus.join(requests_by_doc, KEY).dropDuplicates(KEY)
    example_lines = requested_docs.select(
        inline(let(split("text", "\n"), attach_line_text))
    )
    tokens = apply_in_chunks(
        _tokenize_lines, "array<string>", col("line").cast("binary")
    )
    return example_lines.select("branch", "shapes", "shape", tokens.alias("tokens"))


def _match_templates(members: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each ``shape`` with the ``template`` and ``template_id`` of its matching branches."""
    branch_tokens = members.select(
        "branch", "shapes", posexplode("tokens").alias("position", "token")
    )
    token_counts = branch_tokens.groupBy(*branch_tokens.columns).count()
    majority_token = F.max(when(2 * col("count") > col("shapes"), col("token")))
    template_tokens = token_counts.groupBy("branch", "position").agg(
        majority_token.alias("token")
    )
    ordered_tokens = sort_array(collect_list(struct("position", "token")))["token"]
    templates = template_tokens.groupBy("branch").agg(ordered_tokens.alias("constants"))

    token_matches = F.filter(
        zip_with("tokens", "constants", lambda a, b: a == b), lambda is_equal: is_equal
    )
    is_similar = size(token_matches) / size("tokens") >= tree.similarity
    template_text = array_join("constants", " ", WILDCARD)
    matches = lookup(members, templates, "branch").filter(is_similar)
    template_cols = template_text.alias("template"), xxhash64(template_text).alias(
        "template_id"
    )
    return matches.select("shape", *template_cols).distinct()
