"""Driver-side access to folders and small files on the shared file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def location(self) -> str:
        """Return the fully qualified path, with scheme, which resolves the same on every node."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def create_scratch(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._root).getModificationTime()

    def entries(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        return sorted(entry.getPath().getName() for entry in self._listed())

    def subfolders(self) -> list[str]:
        """Return the sorted names of direct subfolders."""
        return sorted(
            entry.getPath().getName() for entry in self._listed() if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        if self.contains(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def _listed(self):
        return self._fs.listStatus(self._root) if self._fs.exists(self._root) else ()

    def _child(self, name: str):
        return self._as_path(self._root, name)
