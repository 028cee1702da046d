"""Run ingestion, reports and charts in sequence, each stage reading the previous one's output."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gamegraph.crawl.ingest import ingest
from gamegraph.reports.charts import read_series
from gamegraph.reports.folders import report_on_files
from gamegraph.sources import files
from gamegraph.sources.tables import read_table

log = logging.getLogger(__name__)


def crawl_to_charts(
    spark: SparkSession, payloads_path: str, output: str, max_games: int | None = None
) -> DataFrame:
    """Write games, profiles and the seven reports under ``output``, and return the chart points.

    A checkpoint file records the completed stages and their input. A rerun with the same input
    resumes from the first incomplete stage; a different input restarts the pipeline.
    """
    games_path = f"{output}/matches.json"
    profiles_path = f"{output}/players.json"
    reports_path = f"{output}/reports"
    checkpoint_path = f"{output}/_PROGRESS"
    payloads = read_table(spark, payloads_path, "payloads")
    stages = {
        "ingest": partial(
            ingest, payloads, games_path, profiles_path, max_games, f"{output}/rejects"
        ),
        "reports": partial(
            report_on_files, spark, games_path, profiles_path, reports_path
        ),
    }
    saved_progress = files.read_text_file(spark, checkpoint_path) or ""
    progress = f"{payloads_path} ({files.compute_metadata_checksum(spark, payloads_path)}), bound {max_games}\n"
    for stage, run in stages.items():
        next_progress = f"{progress}{stage} finished\n"
        if saved_progress.startswith(next_progress):
            log.info("skipping the finished stage %s", stage)
        else:
            files.write_text_file(spark, checkpoint_path, progress)
            run()
            files.write_text_file(spark, checkpoint_path, next_progress)
        progress = next_progress
    return read_series(spark, reports_path)
