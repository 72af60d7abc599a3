"""Small-file operations built on the Hadoop FileSystem API, so they work with any path that Spark supports."""

import os
import re
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def working_folder(self) -> str:
        """Return the URI of the working directory that relative paths resolve against."""
        return self._files.getWorkingDirectory().toString()

    def child_names(self, folders_only: bool = False) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        children = self._files.listStatus(self._path) if self.exists() else []
        return [
            child.getPath().getName()
            for child in children
            if not folders_only or child.isDirectory()
        ]

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def children(self) -> Iterator[tuple[str, int | None, datetime]]:
        """Yield each entry's name, size (None for directories) and modification time, using a paginated listing."""
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            modified_at = datetime.fromtimestamp(
                entry.getModificationTime() / 1000, UTC
            )
            yield entry.getPath().getName(), (
                entry.getLen() if entry.isFile() else None
            ), modified_at

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Raise an error if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> bool:
        """Rename a file written by this application without overwriting `target`, and return whether it succeeded.

        Only one of two concurrent writers succeeds on HDFS and on local or mounted file systems with hard links,
        because HDFS renames and hard links both fail if the target exists. Elsewhere, such as on S3, a conflict is
        detected only if the other writer has already finished.
        """
        if self._files.getUri().getScheme() == "file":
            try:
                os.link(
                    *(
                        self._files.makeQualified(location._path).toUri().getPath()
                        for location in (self, target)
                    )
                )
                self.remove()
                return True
            except FileExistsError:
                return False
            except OSError:
                pass
        return not target.exists() and self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete recursively. Like `remove_on_exit`, use this only on temporary paths created by this application."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
