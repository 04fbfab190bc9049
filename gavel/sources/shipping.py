"""Makes this package importable in the executors' Python workers."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gavel.sources.files import qualify_path, write_bytes
from gavel.sources.scratch import Scratch

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package's source files to the executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{Scratch(spark, 'sources', lasting=True).folder}/gavel-sources.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(qualify_path(spark, zip_path))
    _shipped_contexts.add(sc)
