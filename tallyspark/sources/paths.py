"""Names of the folders that hold data files."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def folder_name(path_col: str = "_metadata.file_path") -> Column:
    """Name of the folder holding each file, without a ``key=`` prefix.

    Paths are decoded twice: they come as URIs, and Spark's writers escape
    some characters of a name themselves, such as an equals sign.
    """
    folder = F.substring_index(F.substring_index(path_col, "/", -2), "/", 1)
    return _decoded(_decoded(F.regexp_replace(folder, r"^[^=]*=", "")))


def _decoded(text: Column) -> Column:
    # url_decode reads a plus sign as a space, which it is not in a path.
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def drop_folder_prefix(spark: SparkSession, root: str, column: str) -> None:
    """Rename the ``<column>=<name>`` folders that a writer made in ``root`` to ``<name>``."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(path(root)):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            fs.rename(status.getPath(), path(status.getPath().getParent(), name.removeprefix(f"{column}=")))
