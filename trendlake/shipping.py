"""Distribute this package to the executors so their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from trendlake.sources.scratch import process_scratch_folder
from trendlake.sources.storage import Location

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, unless it was submitted as an archive."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_location = Location(
            spark, f"{process_scratch_folder(spark)}/{_PACKAGE_DIR.name}-source.zip"
        )
        zip_location.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri)
        _shipped_contexts.add(spark.sparkContext)
