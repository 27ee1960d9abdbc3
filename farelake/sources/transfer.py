"""Copy files byte for byte, in parallel across executors."""

from __future__ import annotations

import logging
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.session import (
    literal_frame,
    materialized,
    qualify_path,
    create_scratch_dir,
)
from farelake.sources.files import base_name, resolve_filesystem, open_text

COPIED = "copied"
MISSING = "missing"
FAILED = "failed"
CHUNK_BYTES = 8 << 20
TIMEOUT_SECONDS = 60

_COPY_RESULT_SCHEMA = (
    "file_name string, copy_status string, text_bytes bigint, attempts int"
)


def is_url(path: str) -> bool:
    """Return whether the path is an HTTP(S) URL."""
    return path.startswith(("http://", "https://"))


def reachable(spark: SparkSession, path: str) -> str:
    """Qualify a path so executors do not resolve it against local disk. URLs are unchanged."""
    return path if is_url(path) else qualify_path(spark, path)


def read_chunks(path: str) -> Iterator[bytes]:
    """Yield the raw bytes of a file or URL in chunks. Raise `FileNotFoundError` if missing."""
    if not is_url(path):
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_input_stream(fs_path, compression=None) as stream:
            yield from iter(lambda: stream.read(CHUNK_BYTES), b"")
        return
    try:
        with urlopen(path, timeout=TIMEOUT_SECONDS) as response:
            yield from iter(lambda: response.read(CHUNK_BYTES), b"")
            if response.length:
                raise ConnectionError(f"{path} ended {response.length} bytes early")
    except HTTPError as error:
        if error.code == HTTPStatus.NOT_FOUND:
            raise FileNotFoundError(path) from error
        raise


@dataclass(frozen=True)
class FileCopier:
    """Copies files, verifies each copy and retries failures.

    Each copy is written to a hidden temporary file and renamed once complete, so readers
    never see a partial file and an interrupted or retried task can safely copy it again.
    """

    max_attempts: int = 3
    pause_seconds: float = 5
    read: Callable[[str], Iterator[bytes]] = read_chunks

    def copy_all(self, manifest: DataFrame) -> DataFrame:
        """Copy one file per row of `manifest`, and return each row with its result.

        `sources` lists the candidate source paths, and `folder` is the destination directory.
        The result columns are `file_name`, `copy_status`, `attempts` and `text_bytes` (the
        uncompressed size). A missing or failed file does not stop the others.
        """
        passthrough_schema = manifest.drop("sources", "folder").schema
        schema = StructType(
            passthrough_schema.fields + StructType.fromDDL(_COPY_RESULT_SCHEMA).fields
        )
        arrow_schema = to_arrow_schema(schema)

        def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    row | self.copy(row["sources"], row["folder"])
                    for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        num_partitions = manifest.sparkSession.sparkContext.defaultParallelism
        return materialized(
            manifest.repartition(num_partitions).mapInArrow(copy_batches, schema)
        )

    def download(self, spark: SparkSession, urls: Sequence[str]) -> list[str]:
        """Download files to shared scratch storage and return their paths. Raise if any fail."""
        scratch_dir = create_scratch_dir(spark)
        manifest = [
            (index, [url], f"{scratch_dir}/{index}") for index, url in enumerate(urls)
        ]
        schema = "number int, sources array<string>, folder string"
        results = self.copy_all(literal_frame(spark, manifest, schema)).collect()
        if failed := [
            _file_name(urls[row.number]) for row in results if row.copy_status != COPIED
        ]:
            raise FileNotFoundError(f"could not download {failed}")
        return [f"{scratch_dir}/{row.number}/{row.file_name}" for row in results]

    def copy(self, sources: Sequence[str], target_dir: str) -> dict:
        """Copy the first existing path in `sources` into `target_dir` and return the result."""
        for source in sources:
            result = {"file_name": _file_name(source)}
            for attempt in range(1, self.max_attempts + 1):
                try:
                    size = self._copy_once(source, f"{target_dir}/{_file_name(source)}")
                except (OSError, HTTPException, pa.ArrowException) as error:
                    logging.getLogger(__name__).warning(
                        "copy of %s failed: %s", source, error
                    )
                    time.sleep(self.pause_seconds if attempt < self.max_attempts else 0)
                    continue
                if size is None:
                    break
                return result | {
                    "copy_status": COPIED,
                    "text_bytes": size,
                    "attempts": attempt,
                }
            else:
                return result | {"copy_status": FAILED, "attempts": self.max_attempts}
        return {"copy_status": MISSING, "attempts": 0}

    def _copy_once(self, source: str, target: str) -> int | None:
        """Copy and verify a file; return its uncompressed size, or None if it is missing."""
        try:
            chunks = self.read(source)
            first_chunk = next(chunks, b"")
        except FileNotFoundError:
            return None

        filesystem, path = resolve_filesystem(target)
        target_dir, file_name = posixpath.split(path)
        temp_path = f"{target_dir}/.{uuid.uuid4().hex}-{file_name}"
        filesystem.create_dir(target_dir)
        try:
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                bytes_written = stream.write(first_chunk) + sum(
                    map(stream.write, chunks)
                )
            with open_text(
                f"{posixpath.dirname(target)}/{base_name(temp_path)}"
            ) as text_stream:
                text_bytes = sum(
                    map(len, iter(lambda: text_stream.read(CHUNK_BYTES), b""))
                )
            filesystem.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise
        if filesystem.get_file_info(path).size != bytes_written:
            raise OSError(
                f"{target} is absent or does not hold the {bytes_written} bytes that were sent"
            )
        return text_bytes


def _file_name(source: str) -> str:
    return base_name(urlsplit(source).path if is_url(source) else source)
