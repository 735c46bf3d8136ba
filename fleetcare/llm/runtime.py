"""What the operators here need from a session before they run."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import fleetcare
from fleetcare.sources.storage import ensure_checkpoint_dir

ARCHIVE = "fleetcare-python.zip"


def prepare(spark: SparkSession) -> None:
    """Set a checkpoint folder if there is none, and let Python workers import this package.

    Spark hands the package's source files to every executor once for each application, so
    the package need not be installed on the cluster.
    """
    ensure_checkpoint_dir(spark)
    context = spark.sparkContext
    if any(path.endswith(ARCHIVE) for path in context._python_includes):
        return
    root = os.path.dirname(os.path.abspath(fleetcare.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="fleetcare-python-"), ARCHIVE)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, files in os.walk(root):
            for file in sorted(files):
                if file.endswith(".py"):
                    full = os.path.join(folder, file)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    context.addPyFile(path)
