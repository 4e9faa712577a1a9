"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the library's source to the executors, once per application.

    Spark's own file distribution carries the archive, so a lost executor's
    replacement receives it too. A library that was itself deployed as an
    archive (``--py-files``) is already there and is left alone.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped or not os.path.isdir(PACKAGE_DIR):
        return
    path = os.path.join(tempfile.mkdtemp(prefix="tickloom-src-"), "tickloom_src.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(PACKAGE_DIR):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(PACKAGE_DIR)))
    spark.sparkContext.addPyFile(path)
    _shipped.add(app)
