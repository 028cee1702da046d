"""Build document keys, materialize intermediate tables, and join results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from gamegraph.plans.scratch import scratch_path
from gamegraph.plans.shaping import with_pushdown_barrier
from gamegraph.sources.files import remove_folder
from gamegraph.sources.tables import table_path, write_table

# Composite key of a document in intermediate tables; it also defines the corpus sort order.
KEY = ["doc", "variant"]
NULL_ID = 2**63 - 1

DeriveFn = Callable[[Column], dict[str, Column]]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def document_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return the `KEY` expressions: the id, and a hash to distinguish texts that share an id."""
    return coalesce(col(id_col).cast("long"), lit(NULL_ID)), F.hash(
        text_or_empty(text_col)
    )


def select_keyed_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the `KEY` columns and ``text``, all non-null."""
    return docs.select(*document_key(id_col, text_col), text_or_empty(text_col)).toDF(
        *KEY, "text"
    )


def with_derived(docs: DataFrame, value: Column, derive: DeriveFn) -> DataFrame:
    """Add the columns from ``derive(value)``, evaluating the expensive ``value`` only once."""
    temp_col = _unused_column_name(docs)
    return (
        with_pushdown_barrier(docs, **{temp_col: value})
        .withColumns(derive(col(temp_col)))
        .drop(temp_col)
    )


def without_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that a table that grows with the corpus is never broadcast.

    Its array columns compress so well that on-disk size is a poor estimate of in-memory size.
    """
    return rows.hint("merge")


def join_document_features(
    docs: DataFrame, features: DataFrame, id_col: str, text_col: str, derive: DeriveFn
) -> DataFrame:
    """Left join ``features`` to the documents and add the columns returned by ``derive``.

    ``features`` must have at most one row per `KEY`. ``derive`` receives that row as a struct,
    which is null for unmatched documents.
    """
    temp_col = _unused_column_name(docs)
    join_condition = [
        expr == col(temp_col)[field]
        for expr, field in zip(document_key(id_col, text_col), KEY)
    ]
    joined = docs.join(
        without_broadcast(features.select(struct("*").alias(temp_col))),
        join_condition,
        "left",
    )
    return joined.withColumns(derive(col(temp_col))).drop(temp_col)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize rows to a shared scratch table and clean up the upstream shuffle files.

    Spark would otherwise keep those files until garbage collection, and each shuffle may be as
    large as the corpus. The table replaces them as the checkpoint for recomputing lost work.
    """
    return _write(rows, scratch_path(rows.sparkSession))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table like `stored`, and delete it when the context exits.

    Anything derived from the table must be materialized before then.
    """
    path = scratch_path(rows.sparkSession)
    try:
        yield _write(rows, path)
    finally:
        remove_folder(rows.sparkSession, path)


def _write(rows: DataFrame, path: str) -> DataFrame:
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_table(rows, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _unused_column_name(docs: DataFrame) -> str:
    name = "_result"
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name
