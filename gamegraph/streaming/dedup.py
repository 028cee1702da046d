"""Stateful stream deduplication that tolerates heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where it first appears. State holds only distinct keys.

    Streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to
    one task. Each Arrow record batch is therefore deduplicated first, which requires no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates([key])


def emit_new_keys(stream: DataFrame, key: str) -> DataFrame:
    """Emit only the key, in the batch where it first appears. Requires ``update`` output mode.

    This outperforms `deduplicate_stream` for frequent keys, because an aggregation combines whole
    partitions on the map side. A key is new if all its rows have the same batch timestamp.
    """
    timestamped = stream.select(key, current_timestamp().alias("batch"))
    seen_keys = timestamped.groupBy(key).agg(
        (F.min("batch") == F.max("batch")).alias("new")
    )
    return seen_keys.filter("new").select(key)
