"""Distribute this library to executors for jobs that run Python workers."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gleanery.storage import files
from gleanery.storage.scratch import new_scratch_path

_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library once per SparkContext, so executors need not install it.

    Skipped if the library was loaded from an archive, as ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = files.qualify_path(
            spark, f"{new_scratch_path(spark, 'library')}.zip"
        )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
