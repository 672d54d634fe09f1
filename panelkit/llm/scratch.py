"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import atexit
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import checkpoint_dir, unique_name


class Scratch:
    """A folder of this run's own under the session's checkpoint folder.

    ``store`` cuts lineage: a lost executor costs only the tasks it ran since
    the last stored table. ``drop`` removes a table once nothing reads it;
    what is left goes when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{checkpoint_dir(spark)}/{unique_name('llm')}"
        self._paths: dict[int, str] = {}
        self._names = count()
        # Held on to, so that the folder can go after the session has stopped.
        self._jvm_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._jvm_path(self._root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        atexit.register(self.clear)

    def folder(self, name: str) -> str:
        """A path inside this folder for files that a job writes by itself."""
        return f"{self._root}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it read back."""
        path = f"{self._root}/{next(self._names)}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Remove tables that ``store`` returned."""
        for df in stored:
            self._delete(self._paths.pop(id(df)))

    def clear(self) -> None:
        """Remove the whole folder."""
        self._delete(self._root)

    def _delete(self, path: str) -> None:
        self._files.delete(self._jvm_path(path), True)
