"""Distribute this library to the Python workers on executors."""

import io
import zipfile
from functools import cache
from importlib.resources import files
from uuid import uuid4

from pyspark.sql import SparkSession

from seasonlake.storage.paths import SharedPath
from seasonlake.storage.scratch import ScratchFolder


@cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        directories = [("seasonlake", files("seasonlake"))]
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    # Use a unique name: threads may run this concurrently, and Spark rejects duplicate file names.
    path = SharedPath(spark, ScratchFolder(spark).path(f"seasonlake-{uuid4().hex}.zip"))
    path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path.absolute())
