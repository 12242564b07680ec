"""Distribute the library to Python workers that do not have it installed."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from candlewright.sources.files import Folder
from candlewright.sources.workspace import new_workspace_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "candlewright-library.zip"

_lock = Lock()
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to all current and future executors via the shared folder."""
    with _lock:
        # If the library was imported from an archive, ``spark-submit`` has already shipped it.
        if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_workspace_path(spark, "library"))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(folder / _ARCHIVE_NAME)
        _contexts_with_library.add(spark.sparkContext)
