"""Download, decompress and read files in parallel, with all transfers running on the executors."""

from __future__ import annotations

import bz2
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, xxhash64
from pyspark.sql.types import StructType

from skyframe import storage
from skyframe.operators.relational import (
    adaptive_lookup_join,
    map_batches,
    null_safe_anti_join,
    iter_batch_rows,
    spread,
)
from skyframe.presets import FETCH_ATTEMPTS
from skyframe.session import parallelism
from skyframe.sources.transports import BrokenTransfer, Transport
from skyframe.workspace import materialize

_FLUSH_BYTES = 4 << 20
# Each Python row has about 1 KB of memory overhead, regardless of its payload size.
_FLUSH_ROWS = 4096
_RESULT_SCHEMA = (
    "outcome string, attempt int, n_bytes bigint, location string, error string"
)


class StorageReadError(RuntimeError):
    """Raised when a file cannot be read from storage. This does not imply that its content is invalid."""


def per_file(
    files: DataFrame,
    keep_columns: Sequence[str],
    added_schema: str,
    func: Callable[[dict], Iterable[dict]],
) -> DataFrame:
    """Apply ``func`` to each row. It yields rows matching ``added_schema``, with omitted columns set to null.

    Results are flushed to Spark every few megabytes or few thousand rows, so a task need not buffer a whole file.
    """
    added_columns = StructType.fromDDL(added_schema).names

    def process_batch(batch: pa.RecordBatch):
        row_indices, results, buffered_bytes = [], [], 0
        for index, row in enumerate(iter_batch_rows(batch)):
            for result in func(row):
                row_indices.append(index)
                results.append(result)
                buffered_bytes += sum(map(_estimate_size_bytes, result.values()))
                if buffered_bytes > _FLUSH_BYTES or len(results) == _FLUSH_ROWS:
                    yield row_indices, {
                        name: [result.get(name) for result in results]
                        for name in added_columns
                    }
                    row_indices, results, buffered_bytes = [], [], 0
        yield row_indices, {
            name: [result.get(name) for result in results] for name in added_columns
        }

    return map_batches(files, keep_columns, added_schema, process_batch)


def _estimate_size_bytes(value: object) -> int:
    """Estimate a value's size in bytes. Each list element counts as a Python number object plus a pointer."""
    if isinstance(value, (bytes, str)):
        return len(value)
    return (
        32 * len(value)
        if isinstance(value, (list, tuple))
        else getattr(value, "nbytes", 8)
    )


def for_each_file(files: DataFrame, action: Callable[[dict], None]) -> None:
    """Eagerly run ``action`` on every row, distributed across the executors. The action must be idempotent."""

    def apply_action(file: dict) -> list[dict]:
        action(file)
        return []

    per_file(spread(files), [], "unused boolean", apply_action).write.format(
        "noop"
    ).mode("append").save()


def decompress_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress one or more complete bzip2 streams. Unlike ``bz2.open``, this rejects any other input."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = (
                bz2.BZ2Decompressor()
                if decompressor is None or decompressor.eof
                else decompressor
            )
            try:
                yield decompressor.decompress(chunk, storage.CHUNK_BYTES)
                while not (decompressor.eof or decompressor.needs_input):
                    yield decompressor.decompress(b"", storage.CHUNK_BYTES)
            except OSError as error:
                raise ValueError("not a bzip2 stream") from error
            chunk = decompressor.unused_data
    if decompressor is None or not decompressor.eof:
        raise ValueError("bzip2 stream is cut short" if decompressor else "no content")


def _write_chunks(location: str | None, chunks: Iterable[bytes]) -> int:
    """Write chunks to ``location``, if given, and return the byte count. An invalid name fails only this file."""
    try:
        return (
            storage.write_chunks(location, chunks)
            if location
            else sum(map(len, chunks))
        )
    except OSError as error:
        if storage.is_invalid_name_error(error):
            raise ValueError("the store refuses a name this long") from error
        raise


def fetch_files(
    requested_files: DataFrame,
    transport: Transport,
    root: str | None = None,
    *,
    name: str | None = None,
    expand: bool = False,
    attempts: int = FETCH_ATTEMPTS,
    again: DataFrame | None = None,
    new_root: str | None = None,
) -> DataFrame:
    """Fetch each distinct file once, and return a log of ``outcome``, ``attempt``, ``n_bytes`` and ``error``.

    Each file is streamed to its ``location`` under ``root`` and becomes visible atomically. The path comes from the
    column given by ``name``, or is otherwise derived from the ``url`` alone. Existing files are ``skipped``, unless
    their URL is in ``again`` and the provider still serves it. Without a root, nothing is stored. With ``expand``,
    ``.bz2`` files are stored decompressed, and those that cannot be decompressed are marked ``failed``. Provider
    failures and invalid file names are recorded in the log, while storage failures raise. With ``new_root``,
    downloads are written there and ``root`` is only read. The log is lazily evaluated, so write it exactly once.
    """
    spark = requested_files.sparkSession
    send_request = transport.get
    key = ["url", name] if name else ["url"]
    folder = storage.HadoopPath(spark, root) if root else None
    root = folder.qualified() if folder else None
    target_root = storage.HadoopPath(spark, new_root).qualified() if new_root else root
    # A provider's concurrency limit caps the download tasks, so decompress afterwards using the whole cluster.
    defer_decompression = bool(expand and root and transport.concurrency)
    refetch_enabled = bool(root) and again is not None

    def should_decompress(file: dict) -> bool:
        return expand and file["url"].endswith(".bz2")

    def get_location(file: dict, base: str | None = target_root) -> str | None:
        if not (base and name):
            return base and storage.url_to_location(base, file["url"])
        return storage.below(
            base,
            file[name].removesuffix(".bz2") if should_decompress(file) else file[name],
        )

    def find_existing(file: dict) -> list[dict]:
        size = storage.file_size(location := get_location(file, root))
        return (
            []
            if size is None
            else [{"outcome": "skipped", "n_bytes": size, "location": location}]
        )

    def download(file: dict) -> dict:
        location = (
            f"{get_location(file)}.bz2"
            if should_decompress(file) and defer_decompression
            else get_location(file)
        )
        for attempt in range(1, attempts + 1):
            response = send_request(file["url"], attempt, file["call"])
            if response.status == 200 and response.content is not None:
                chunks = (
                    [response.content]
                    if isinstance(response.content, bytes)
                    else response.content
                )
                with suppress(BrokenTransfer):
                    n_bytes = _write_chunks(
                        location,
                        (
                            decompress_chunks(chunks)
                            if should_decompress(file) and not defer_decompression
                            else chunks
                        ),
                    )
                    return {
                        "outcome": "fetched",
                        "attempt": attempt,
                        "n_bytes": n_bytes,
                        "location": location,
                    }
            if response.final:
                break
        raise ValueError(f"no content by try {attempt}; last status {response.status}")

    def fetch(file: dict) -> list[dict]:
        try:
            return [download(file)]
        except ValueError as error:
            return (refetch_enabled and find_existing(file)) or [
                {"outcome": "failed", "error": str(error)}
            ]

    def decompress_download(file: dict) -> list[dict]:
        if file["outcome"] != "fetched" or not should_decompress(file):
            return [file]
        try:
            n_bytes = _write_chunks(
                get_location(file),
                decompress_chunks(storage.read_chunks(file["location"])),
            )
        except ValueError as error:
            return [{"outcome": "failed", "error": str(error)}]
        return [file | {"n_bytes": n_bytes, "location": get_location(file)}]

    def fetch_all(files: DataFrame) -> DataFrame:
        requests = transport.prepare(files, attempts).select(*key, "call")
        # A task makes one request at a time, so the number of tasks bounds the requests in flight.
        n_tasks = transport.concurrency or parallelism(spark)
        fetch_log = per_file(
            requests.repartition(n_tasks, xxhash64(*key)), key, _RESULT_SCHEMA, fetch
        )
        return (
            per_file(spread(fetch_log), key, _RESULT_SCHEMA, decompress_download)
            if defer_decompression
            else fetch_log
        )

    files = requested_files.dropDuplicates(key)
    if not folder or not folder.exists():
        return fetch_all(files)
    # Materialize the list of existing files before fetching, so that a retried task reports the same outcome.
    skip_candidates = (
        null_safe_anti_join(files, again, ["url"]) if refetch_enabled else files
    )
    existing_files = materialize(
        per_file(skip_candidates.select(*key), key, _RESULT_SCHEMA, find_existing)
    )
    return fetch_all(files.join(existing_files, key, "left_anti")).unionByName(
        existing_files
    )


def list_files_by_size(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list each matching file's ``location`` without opening it. Partitions are balanced by file size."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(str(folder))
    )
    return files.select(col("path").alias("location"))


def select_successful_attempts(
    attempts: DataFrame, key: str, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Return, per ``key``, the ``content`` of the successful ``attempt`` selected by ``agg_func``, such as ``min``.

    Keys with no successful attempt are marked ``absent``. Only attempt numbers are aggregated, to avoid shuffling
    file contents.
    """
    succeeded = expr("status = 200 AND content IS NOT NULL")
    attempt_summary = attempts.groupBy(key).agg(
        agg_func(when(succeeded, col("attempt"))).alias("chosen"), count_if(succeeded)
    )
    attempt_summary = materialize(
        attempt_summary.toDF(key, "chosen", "n").filter("n != 1")
    )
    successful = adaptive_lookup_join(
        attempts.filter(succeeded), attempt_summary.filter("n > 1"), [key], "left"
    )
    successful = successful.filter("chosen IS NULL OR attempt = chosen").select(
        key, "content", lit(False).alias("absent")
    )
    return successful.union(
        attempt_summary.filter("n = 0").select(key, lit(None), lit(True))
    )


def iter_file_chunks(file: dict) -> Iterator[bytes]:
    """Iterate over a row's inline ``content``, or over the file at its ``location`` in chunks of a few MB.

    Runs inside a task. Chunks are decompressed on the fly if the row is marked ``compressed``.
    """
    chunks = (
        iter([file["content"] or b""])
        if "content" in file
        else storage.read_chunks(file["location"])
    )
    return decompress_chunks(chunks) if file.get("compressed") else chunks


def read_file_content(file: dict) -> bytes:
    """Read a whole file into memory using ``iter_file_chunks``."""
    return b"".join(iter_file_chunks(file))


def open_file(file: dict) -> BinaryIO:
    """Wrap ``iter_file_chunks`` in a file-like object for sequential reads."""
    return io.BufferedReader(_ChunkReader(iter_file_chunks(file)))


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            self._rest = self._rest or memoryview(next(self._pieces, b""))
        except OSError as error:
            raise StorageReadError(str(error)) from error
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def get_metadata_columns(files: DataFrame) -> list[str]:
    """Return all column names except those read by ``iter_file_chunks``."""
    return [
        name
        for name in files.columns
        if name not in ("content", "location", "compressed")
    ]


def extract_files(files: DataFrame, root: str, name: Column) -> DataFrame:
    """Decompress each row's ``content``, or the file at its ``location``, to ``name`` under ``root``.

    Data is streamed and hashed in chunks, and nothing is stored for a corrupt file. The returned log has ``ok``,
    ``n_bytes``, ``sha256``, ``location`` and ``error``. It is lazily evaluated, so write it exactly once.
    """
    root = storage.HadoopPath(files.sparkSession, root).qualified()

    def extract(file: dict) -> list[dict]:
        location = storage.below(root, file["_name"])
        digest = hashlib.sha256()

        def update_digest(chunk: bytes) -> bytes:
            digest.update(chunk)
            return chunk

        try:
            n_bytes = _write_chunks(
                location,
                map(update_digest, iter_file_chunks(file | {"compressed": True})),
            )
        except ValueError as error:
            return [{"ok": False, "error": str(error)}]
        return [
            {
                "ok": True,
                "n_bytes": n_bytes,
                "sha256": digest.hexdigest(),
                "location": location,
            }
        ]

    added_schema = (
        "ok boolean, n_bytes bigint, sha256 string, location string, error string"
    )
    return per_file(
        files.withColumn("_name", name),
        get_metadata_columns(files),
        added_schema,
        extract,
    )


def bad_files(
    fetch_log: DataFrame, decoded: DataFrame, *keep_columns: str
) -> DataFrame:
    """Report ``url``, ``problem`` and ``error`` for fetch (``absent``) and decode (``unreadable``) failures."""

    def select_errors(df: DataFrame, problem: str) -> DataFrame:
        return df.filter("error IS NOT NULL").select(
            *keep_columns, "url", lit(problem).alias("problem"), "error"
        )

    decode_errors = (
        decoded.filter("error IS NOT NULL")
        .groupBy(*keep_columns, "url")
        .agg(F.min("error").alias("error"))
    )
    return select_errors(fetch_log, "absent").unionByName(
        select_errors(decode_errors, "unreadable")
    )


def unreadable(report: DataFrame | None) -> DataFrame | None:
    """Select unreadable files to refetch from an earlier ``bad_files`` report, such as error pages served as data."""
    return None if report is None else report.filter("problem = 'unreadable'")
