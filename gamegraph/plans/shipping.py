"""Make this package importable on executors that don't have it installed."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from gamegraph.plans.scratch import scratch_path
from gamegraph.sources import files

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()
_shipped_app_ids_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to all executors, once per application.

    A package imported from an archive is skipped, as ``--py-files`` has already distributed it.
    """
    with _shipped_app_ids_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not _PACKAGE_DIR.is_dir()
        ):
            return
        buffer = io.BytesIO()
        zip_path = scratch_path(spark, _PACKAGE_DIR.name) + ".zip"
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        files.write_text_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(spark.sparkContext.applicationId)
