"""Files in shared storage that Spark's writers have no mode for."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with ``text`` unless it exists; false if it does.

    Of several writers that try the same path at once, one gets true.
    """
    files, where = _file_system(spark, path)
    if files.getUri().getScheme() == "file":
        # The local file system of Hadoop checks first and creates later.
        local = where.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x", encoding="utf-8") as new:
                new.write(text)
        except FileExistsError:
            return False
        return True
    try:
        out = files.create(where, False)
    except Py4JJavaError:
        if files.exists(where):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


@dataclass
class OwnFolders:
    """Folders that one writer made, of which it keeps the newest ``keep``.

    Only folders that were added here are ever removed.
    """

    spark: SparkSession
    keep: int
    made: list[str] = field(default_factory=list)

    def add(self, path: str) -> None:
        if path not in self.made:
            self.made.append(path)
        while len(self.made) > self.keep:
            files, where = _file_system(self.spark, self.made.pop(0))
            files.delete(where, True)
