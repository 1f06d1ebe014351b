"""File system helpers that use the session's Hadoop configuration to support any storage Spark can read."""

import re

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a location. Only remote locations need session-level config."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    is_remote = re.match(r"(?!file:)\w+://", location)
    hadoop_conf = (
        spark._jsparkSession.sessionState().newHadoopConf()
        if is_remote
        else spark._jsc.hadoopConfiguration()
    )
    return path.getFileSystem(hadoop_conf), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in Spark's file listings."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern, or an empty list if the folder is missing."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def find_first_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the first path under a folder that matches a glob pattern, or ``None`` if nothing matches."""
    matches = _glob(spark, folder, pattern)
    return matches[0].getPath().toString() if matches else None


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, path = hadoop_path(spark, f"{literal(folder)}/{pattern}")
    return file_system.globStatus(path) or []


def make_dirs(spark: SparkSession, location: str) -> None:
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    file_system, path = hadoop_path(spark, location)
    if not file_system.rename(path, hadoop_path(spark, new_location)[1]):
        raise OSError(f"could not rename {location} to {new_location}")


def literal(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)
