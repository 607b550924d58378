"""Path and file utilities for any storage system that Spark can access.

Driver code uses Hadoop file systems through the session, so it shares Spark's credentials.
Task code has no JVM access and uses Arrow file systems with the same fully qualified locations.
"""

from __future__ import annotations

import errno
import functools
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
CHUNK_BYTES = 4 << 20
# Suffix for in-progress writes. These files are left behind if the executor is lost.
PARTIAL_FILE_SUFFIX = ".part"

_LOCATION_PATTERN = re.compile(
    r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def join(root: str, *parts: str) -> str:
    """Join the path segments ``parts`` onto ``root``."""
    return "/".join([str(root).rstrip("/"), *parts])


def below(root: str, untrusted_path: str) -> str:
    """Join an untrusted path onto ``root``, escaping NULs and dot segments to prevent path traversal."""
    parts = untrusted_path.replace("://", "/", 1).replace("\0", "%00").split("/")
    return join(
        root,
        *(
            part.replace(".", "%2E") if part in (".", "..") else part
            for part in parts
            if part
        ),
    )


def url_to_location(root: str, url: str) -> str:
    """Map a URL to a location under ``root``, hashing it so that similar URLs do not collide."""
    digest = hashlib.sha256(url.encode()).hexdigest()
    return join(root, digest[:2], digest[2:])


def is_invalid_name_error(error: OSError) -> bool:
    """Return whether the error was caused by an overlong file name rather than a storage failure."""
    return error.errno == errno.ENAMETOOLONG or "KeyTooLong" in str(error)


class HadoopPath:
    """A path accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches in sorted order."""
        statuses = self._fs.globStatus(self._path)
        if not statuses:
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")

    def create(self, content: bytes = b"") -> None:
        """Create a small file, raising an error if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it on exit."""
        temp_dir = self._jvm.org.apache.hadoop.fs.Path(
            self._path, f"scratch-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)


def resolve(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified location to an Arrow file system and a path within it."""
    match = _LOCATION_PATTERN.fullmatch(location)
    if not match:
        raise ValueError(f"not an absolute location: {location!r}")
    scheme, authority, path = match.groups()
    filesystem, base = _get_filesystem(scheme or "file", authority or "")
    return filesystem, base.rstrip("/") + path


@functools.cache
def _get_filesystem(scheme: str, authority: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def file_size(location: str) -> int | None:
    """Return the file size in bytes, or ``None`` if the file does not exist."""
    filesystem, path = resolve(location)
    try:
        info = filesystem.get_file_info(path)
    except OSError as error:
        if is_invalid_name_error(error):
            return None
        raise
    return info.size if info.is_file else None


def list_folder(location: str, recursive: bool = False) -> dict[str, int | None]:
    """List a directory as a mapping of relative path to file size. A missing directory is treated as empty."""
    filesystem, path = resolve(location)
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return {posixpath.relpath(info.path, path): info.size for info in entries}


def read_bytes(location: str, offset: int = 0, length: int | None = None) -> bytes:
    """Read ``length`` raw bytes starting at ``offset``, or the whole file by default."""
    filesystem, path = resolve(location)
    with filesystem.open_input_file(path) as file:
        file.seek(offset)
        return file.read(length)


@contextmanager
def appearing_whole(location: str) -> Iterator[pa.NativeFile]:
    """Write atomically through a hidden temporary file that is renamed on success."""
    filesystem, path = resolve(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{PARTIAL_FILE_SUFFIX}"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            yield file
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


@contextmanager
def temporary_file(folder: str) -> Iterator[str]:
    """Yield a unique location in ``folder`` and delete any file written there on exit."""
    location = join(folder, uuid.uuid4().hex)
    try:
        yield location
    finally:
        filesystem, path = resolve(location)
        with suppress(OSError):
            filesystem.delete_file(path)


def write_bytes(location: str, content: bytes) -> None:
    """Write a file atomically. Safe to repeat when a task is retried."""
    with appearing_whole(location) as file:
        file.write(content)


def read_chunks(location: str) -> Iterator[bytes]:
    """Yield a file's raw bytes in chunks of up to ``CHUNK_BYTES``."""
    filesystem, path = resolve(location)
    with filesystem.open_input_stream(path, compression=None) as file:
        while chunk := file.read(CHUNK_BYTES):
            yield chunk


def write_chunks(location: str, chunks: Iterable[bytes]) -> int:
    """Write ``chunks`` to a file atomically and return the number of bytes written."""
    with appearing_whole(location) as file:
        return sum(map(file.write, chunks))


def copy_file(source: str, target: str) -> None:
    """Stream a file between any two storage systems, writing the target atomically."""
    write_chunks(target, read_chunks(source))
