"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file listed by `DataFrame.inputFiles`."""
    fs, hadoop_path = locate(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the entries directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def check_replaceable(spark: SparkSession, directory: str) -> None:
    """Raise if `directory` contains anything but Spark output, so that a mistyped path cannot overwrite other files."""
    fs, hadoop_path = locate(spark, directory)
    if fs.exists(hadoop_path):
        spark_output_files = fs.globStatus(
            locate(spark, f"{directory}/{{part-*,_*,.*}}")[1]
        )
        if len(spark_output_files) < len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{directory} holds files that are not an earlier output"
            )
