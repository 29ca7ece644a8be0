"""Distribute driver-local files, such as model artifacts, to all executors."""

from __future__ import annotations

import tarfile
from collections.abc import Iterable
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession

from tieout.scratch import new_application_path
from tieout.sources.files import locate

_WRITE_CHUNK_BYTES = 2**20


def distribute_files(spark: SparkSession, files: Iterable[Path]) -> str:
    """Distribute local files and directories, and return the `SparkFiles.get` name of the directory containing them.

    The files are bundled into one archive in the shared directory. Spark extracts it once per executor, including
    replacements for lost executors. The archive name is unique, so file names from different models cannot collide.
    """
    fs, archive_path = locate(spark, f"{new_application_path(spark, 'files')}.tar")
    with (
        closing(fs.create(archive_path, False)) as stream,
        tarfile.open("", "w|", stream, _WRITE_CHUNK_BYTES, dereference=True) as archive,
    ):
        for file in files:
            archive.add(file, file.name)
    spark.sparkContext.addArchive(fs.makeQualified(archive_path).toUri().toString())
    return archive_path.getName()
