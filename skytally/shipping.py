"""Distribute this package to the executors' Python workers, regardless of how the session was created."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from skytally.sources.storage import scratch_path, write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, once per application. No-op when it is loaded from `--py-files`."""
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{scratch_path(spark, 'package')}.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_contexts.add(sc)
