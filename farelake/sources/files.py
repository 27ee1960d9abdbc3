"""Utilities for listing files and opening them from Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Hadoop and Arrow use different URI schemes for S3.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_files(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """Return the sorted file paths matching any glob pattern, ignoring patterns with no match."""
    paths = set()
    for pattern in patterns:
        try:
            paths.update(spark.read.text(pattern).inputFiles())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return sorted(map(unquote, paths))


def base_name(path: str) -> str:
    """Return the file name without its directory."""
    return path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(rest, '/:@')}"
    )


def open_text(path: str) -> pa.NativeFile:
    """Open a file as an input stream, decompressing it based on its extension."""
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_stream(fs_path, compression="detect")
