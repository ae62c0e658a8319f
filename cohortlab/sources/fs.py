"""File-system listing through Hadoop's FileSystem, so the same code works on
local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``path``; empty when
    the path does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(hpath)]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one non-hidden file."""
    return any(not is_dir and not name.startswith(("_", "."))
               for name, is_dir in list_children(spark, path))


def file_marks(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file under ``path``, sorted."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    marks, folders = [], [hpath]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                name = status.getPath()
                marks.append(f"{name.getParent().getName()}/{name.getName()}:{status.getLen()}:"
                             f"{status.getModificationTime()}")
    return sorted(marks)
