"""Output and checkpoint locations for a streaming job, and its micro-batch commit logic."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gamegraph.plans.scratch import cached
from gamegraph.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """An output directory and its associated checkpoint directory.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Without one, it
    processes the available data and exits, and the next run resumes from the checkpoint.

    An output is bound to the checkpoint that first wrote to it. Any other checkpoint is rejected,
    because its batch ids would restart at 0 and be treated as already committed.
    """

    output: str
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
        unit: str = "rows",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and a label that is stable across replays.

        Each batch is fully computed once and cached, so its state is saved even if ``write_batch``
        skips an already committed label, and multiple outputs can reuse the result.
        """
        spark = stream.sparkSession
        self._check_owner(spark)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not self._check_owner(spark):
                files.write_text_file(spark, self._owner_note, self._identity(spark))
            with cached(batch):
                row_count = batch.count()
                write_batch(batch, f"batch-{batch_id}")
            log.info(
                "batch %s: handled %s %s for %s", batch_id, row_count, unit, self.output
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    @property
    def _owner_note(self) -> str:
        return f"{self.output}/_STREAM"

    def _identity(self, spark: SparkSession) -> str | None:
        """Read the checkpoint metadata file, where Spark records the query id on first start."""
        return files.read_text_file(spark, f"{self.checkpoint}/metadata")

    def _check_owner(self, spark: SparkSession) -> bool:
        """Return whether this stream already owns the output; raise if another stream does."""
        owner = files.read_text_file(spark, self._owner_note)
        if owner and owner != self._identity(spark):
            raise ValueError(
                f"{self.output} was written with another checkpoint than {self.checkpoint};"
                " go on with that one, or choose a new output"
            )
        return bool(owner)
