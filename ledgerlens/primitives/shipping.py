"""Distribute this package to the executors so their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from ledgerlens.primitives import storage

PACKAGE_DIR = Path(__file__).resolve().parent.parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors via the shared folder, once per application.

    Does nothing if the package was imported from a ``--py-files`` archive, since the executors already have it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(PACKAGE_DIR.parent))
    path = f"{storage.scratch_path(spark, PACKAGE_DIR.name)}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    fs, hadoop_path = storage.resolve_hadoop_path(spark, path)
    sc.addPyFile(fs.makeQualified(hadoop_path).toString())
    _shipped_contexts.add(sc)
