"""Distribute this package to Python workers on clusters where it isn't installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tunemart.sinks.folders import Folder
from tunemart.sinks.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package sources to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` already
    distributed it.
    """
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                entry_name = source_path.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, source_path.read_bytes())
        folder = Folder(spark, create_scratch_folder(spark))
        folder.write_bytes("tunemart-sources.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.location}/tunemart-sources.zip")
        _shipped_contexts.add(spark.sparkContext)
