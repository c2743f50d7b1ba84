"""Distribute the library to executors so that Python workers can import it."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from filinglake.files import write_bytes
from filinglake.scratch import new_scratch_path

ARCHIVE_NAME = "filinglake-tasks.zip"

_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to executors via the shared directory, once per application."""
    with _shipping_lock:
        if not any(
            path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            path = f"{new_scratch_path(spark, 'code')}/{ARCHIVE_NAME}"
            write_bytes(spark, path, _zip_library())
            spark.sparkContext.addPyFile(path)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, source in _iter_source_files(files(__package__), __package__):
            zip_file.writestr(name, source)
    return buffer.getvalue()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
