"""Basic file operations for any Hadoop-compatible file system."""

import re
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

HEADER_BYTES = 4096


class DataFile(NamedTuple):
    """A non-empty data file; ``scan_name`` is its URI-encoded name in Spark's file metadata."""

    path: str
    scan_name: str
    size: int
    first_line: str


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._location = self._path(location)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        entries = self._files.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def scan_path(self) -> str:
        """Return the folder's fully qualified URI as it appears in Spark's file metadata."""
        return (
            self._path(self._files.makeQualified(self._location).toString())
            .toUri()
            .toString()
        )

    def data_files(self) -> list[DataFile]:
        """List the data files Spark would read at this location, which may be a single file.

        Files are returned in natural sort order by name, so embedded numbers compare numerically.
        """
        files = []
        for entry in self._files.listStatus(self._location):
            path = entry.getPath()
            if (
                entry.isFile()
                and entry.getLen()
                and not path.getName().startswith((".", "_"))
            ):
                name = path.toUri().getRawPath().rpartition("/")[2]
                files.append(
                    DataFile(
                        path.toString(), name, entry.getLen(), self._first_line(path)
                    )
                )
        return sorted(files, key=lambda file: _natural_sort_key(file.path))

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry within this folder, failing if the destination already exists."""
        src = self._path(self._location, name)
        dst = self._path(self._location, new_name)
        self._files.mkdirs(dst.getParent())
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise FileExistsError(dst.toString())

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        matches = self._files.globStatus(self._path(self._location, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Return the content of a small file."""
        stream = self._files.open(self._path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(self._location, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _first_line(self, path: JavaObject) -> str:
        codec_factory = self._hadoop.io.compress.CompressionCodecFactory(
            self._files.getConf()
        )
        codec = codec_factory.getCodec(path)
        stream = self._files.open(path)
        line = self._hadoop.io.Text()
        try:
            decompressed = codec.createInputStream(stream) if codec else stream
            self._hadoop.util.LineReader(decompressed).readLine(
                line, HEADER_BYTES, HEADER_BYTES
            )
        finally:
            stream.close()
        return line.toString().removeprefix("\ufeff")


def _natural_sort_key(name: str) -> list[str | int]:
    parts = re.split("([0-9]+)", name)
    return [int(part) if index % 2 else part for index, part in enumerate(parts)]
