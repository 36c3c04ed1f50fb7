"""Files that tasks write and read at byte ranges, in any folder that all executors share."""

from __future__ import annotations

import re

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme that Spark finds it by: without one, it lies on the cluster's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def known_scheme(uri: str) -> str:
    """Hadoop's names of a scheme as Arrow knows it."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", uri))


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder or file given as a URI (file, s3, s3a, gs, hdfs, ...)."""
    return pafs.FileSystem.from_uri(known_scheme(uri))


class RangeReader:
    """Reads byte ranges and keeps the last files open."""

    def __init__(self, most_open: int = 32):
        self.most_open = most_open
        self.open = {}

    def read(self, uri: str, offset: int, length: int) -> bytes:
        if uri not in self.open:
            if len(self.open) >= self.most_open:
                self.open.pop(next(iter(self.open))).close()
            files, path = locate(uri)
            self.open[uri] = files.open_input_file(path)
        return self.open[uri].read_at(length, offset)

    def close(self) -> None:
        for file in self.open.values():
            file.close()
        self.open.clear()
