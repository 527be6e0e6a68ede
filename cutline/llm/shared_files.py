"""Direct binary file I/O from Spark tasks, on storage shared by all executors."""

import hashlib
import uuid
from dataclasses import dataclass
from typing import Any, Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from cutline.files import CommitLog, absolute_uri


@dataclass(frozen=True)
class SharedFolder:
    """A folder of immutable files, with a manifest listing the committed ones.

    Each file is written under a temporary name and renamed once complete. The final name includes
    a content digest, so task retries are idempotent and a file's content never changes. The
    manifest is published last; until then readers see the previous version.
    """

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Return the folder at ``path``, resolved the same way as by Spark's writers."""
        return cls(absolute_uri(spark, path).rstrip("/"))

    def locate(self) -> tuple[FileSystem, str]:
        """Return the file system and the folder's path within it."""
        return FileSystem.from_uri(quote(self.uri, safe="/:@"))

    def open(self, name: str) -> pa.NativeFile:
        """Open a completed file for random-access reads."""
        file_system, root = self.locate()
        return file_system.open_input_file(f"{root}/{name}")

    def publish(self, spark: SparkSession, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as the latest version."""
        CommitLog(spark, f"{self.uri}/manifest").append(manifest)

    def manifest(self, spark: SparkSession) -> dict[str, Any]:
        """Return the latest published manifest."""
        manifest = CommitLog(spark, f"{self.uri}/manifest").latest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been published in {self.uri}")
        return manifest


class PendingFile:
    """An in-progress file in a ``SharedFolder``, written under a temporary name."""

    def __init__(self, folder: SharedFolder) -> None:
        self._file_system, self._root = folder.locate()
        self._file_system.create_dir(self._root)
        self._path = f"{self._root}/.draft-{uuid.uuid4().hex}"
        self._stream = self._file_system.open_output_stream(
            self._path, buffer_size=1 << 20
        )
        self._digest = hashlib.sha1()
        self.size = 0

    def write(self, data: bytes) -> None:
        """Append ``data`` to the file."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def finish(self, stem: str, extension: str) -> str:
        """Close the file, move it to its content-addressed name and return that name."""
        self._stream.close()
        name = f"{stem}-{self._digest.hexdigest()[:16]}.{extension}"
        self._file_system.move(self._path, f"{self._root}/{name}")
        return name
