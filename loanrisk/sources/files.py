"""Lightweight file utilities for any Hadoop-compatible file system."""

import re
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Expressions for the ``FileInfo`` fields. The binaryFile source provides them without opening files.
FILE_FIELDS = ("path", "_metadata.file_path", "length", "unix_micros(modificationTime)")


class FileInfo(NamedTuple):
    """A file's path, URI as reported by scans, size in bytes and modification time."""

    path: str
    uri: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        """The base name of the file."""
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that it matches only this file."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)


def list_files(spark: SparkSession, path: str | list[str]) -> list[FileInfo]:
    """Return a sorted list of the non-empty files Spark would read at the given paths or globs."""
    return collect_file_info(
        spark.read.load(path, "binaryFile").selectExpr(*FILE_FIELDS)
    )


def collect_file_info(rows: DataFrame) -> list[FileInfo]:
    """Collect a DataFrame of ``FILE_FIELDS`` into a sorted list, skipping empty files.

    Collecting is safe because Spark keeps a similar listing on the driver for every scan.
    """
    return sorted(FileInfo(*row) for row in rows.filter("length > 0").collect())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as it appears in file listings."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file via a temporary file, so readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, temp_path, hadoop_path, overwrite)


def hand_over(spark: SparkSession, source: str, target: str) -> None:
    """Move data files between directories, one at a time. Safe to rerun if interrupted."""
    (fs, source_dir), (_, target_dir) = _locate(spark, source), _locate(spark, target)
    fs.mkdirs(target_dir)
    for path in (status.getPath() for status in fs.listStatus(source_dir)):
        name = path.getName()
        if name[0] not in "_." and not fs.rename(path, target_dir.suffix(f"/{name}")):
            raise OSError(f"Could not move {name} from {source} to {target}")


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
