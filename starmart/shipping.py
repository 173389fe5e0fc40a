"""Distribute the library's source to executors so that it does not have to be installed on them."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starmart import files
from starmart.scratch import run_folder

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it with ``addPyFile``, once per application.

    Call this before any task runs library code.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # A package imported from an archive was already distributed with the application.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.write(source_file, source_file.relative_to(package_dir.parent))
        # Store the zip outside the run directory: executors that start after it is deleted still need the zip.
        zip_path = f"{run_folder(spark)}-{uuid.uuid4().hex[:8]}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)
