"""Directory and small-file operations on any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wrapper for the Hadoop FileSystem operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``directory``."""
        fs, hadoop_path = self._locate(f"{directory}/{pattern}")
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def touch(self, path: str) -> bool:
        """Create an empty file. Return False if it already exists."""
        fs, hadoop_path = self._locate(path)
        return fs.createNewFile(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, path: str, new_path: str) -> None:
        """Move a file or directory to ``new_path``, which must not exist."""
        fs, destination = self._locate(new_path)
        if fs.exists(destination):
            raise FileExistsError(new_path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(self._path(path), destination):
            raise OSError(f"could not move {path} to {new_path}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")


class ManagedDirectory:
    """A new, uniquely named directory. This is the only kind of path the library deletes."""

    def __init__(self, storage: Storage, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._target = storage._locate(self.path)
        self._system.mkdirs(self._target)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._target)
