"""Small-file I/O and directory listings on any file system that the session is configured for."""

import json
import re
from collections.abc import Iterable
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

# Chunk size, in characters, for sending text to the JVM.
WRITE_CHARACTERS = 2**21

# Exceptions that Hadoop raises when reading a partially written file.
PARTIAL_FILE_ERRORS = ("org.apache.hadoop.fs.ChecksumException", "java.io.EOFException")

# Maps Hadoop URI schemes to their Arrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the entry names in the folder or a subfolder, in ascending order."""
        if not self.exists(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(subfolder))
        )

    def size(self, name: str) -> int:
        return self._system.getFileStatus(self._at(name)).getLen()

    def total_size(self, subfolder: str) -> int:
        return self._system.getContentSummary(self._at(subfolder)).getLength()

    def read_bytes(self, name: str) -> bytes:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str):
        """Parse a JSON file, or return None if it is missing, malformed or partially written."""
        try:
            return json.loads(self.read_bytes(name)) if self.exists(name) else None
        except ValueError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() in PARTIAL_FILE_ERRORS:
                return None
            raise

    def write_bytes(self, name: str, chunks: Iterable[bytes]) -> None:
        stream = self._system.create(self._at(name), True)
        try:
            for chunk in chunks:
                stream.write(chunk)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        offsets = range(0, len(text), WRITE_CHARACTERS)
        self.write_bytes(
            name,
            (text[offset : offset + WRITE_CHARACTERS].encode() for offset in offsets),
        )

    def remove_file(self, name: str) -> None:
        self._system.delete(self._at(name), False)

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch space created by the current run."""
        self._system.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._at(""))


def normalise_folder_path(spark: SparkSession, folder: str) -> str:
    """Normalise a folder to its ``file_path`` prefix. Local paths drop the scheme; other file systems keep theirs."""
    return re.sub("^file:/+", "/", HadoopFolder(spark, folder).qualified()).rstrip("/")


def resolve_arrow_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``normalise_folder_path`` result, for use inside a task."""
    if folder.startswith("/"):
        return fs.LocalFileSystem(), folder
    scheme, _, location = folder.partition("://")
    return fs.FileSystem.from_uri(
        f"{SCHEME_ALIASES.get(scheme, scheme)}://{quote(location, safe='/:@')}"
    )
