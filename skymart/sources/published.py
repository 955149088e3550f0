"""Versions of a table folder, each made visible by one empty file.

A new version is written beside the old ones and then published: a file whose
name carries the next number and the version's name is created.  Readers take
the highest number.  A run that stops at any point leaves the old version or
the new one, never a part of either.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, folder: str) -> bool:
    system, path = _folder(spark, folder)
    return system.exists(path)


def _markers(spark: SparkSession, folder: str) -> list[str]:
    system, path = _folder(spark, folder)
    return sorted(str(f.getPath().getName()) for f in system.listStatus(path)) if system.exists(path) else []


def newest(spark: SparkSession, folder: str) -> str | None:
    """The version published last, if there is one."""
    names = [m for m in _markers(spark, folder) if m[:1].isdigit()]
    return names[-1].partition("-")[2] if names else None


def publish(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version`` the one that readers take."""
    names = [m for m in _markers(spark, folder) if m[:1].isdigit()]
    number = int(names[-1].partition("-")[0]) + 1 if names else 1
    system, path = _folder(spark, f"{folder}/{number:09d}-{version}")
    system.create(path, False).close()
