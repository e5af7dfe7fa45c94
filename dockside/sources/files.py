"""Basic file operations for any Hadoop-compatible file system."""

from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def file_names(self) -> list[str]:
        """Return the sorted names of the regular files in this folder."""
        return sorted(
            entry.getPath().getName() for entry in self._entries() if entry.isFile()
        )

    def has_folders(self) -> bool:
        """Return whether this folder contains any subfolders."""
        return self.exists() and any(
            e.isDirectory() for e in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the entire file as UTF-8. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file with UTF-8 text. Intended for small files."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder; fail if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entries(self) -> list[JavaObject]:
        return list(self._fs.listStatus(self._path)) if self.exists() else []


class ManagedFolder(Location):
    """A new folder created and owned by this application. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def outlive_the_application(self) -> None:
        """Cancel deletion on application exit, keeping the folder until `remove` is called."""
        self._fs.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def input_bytes(rows: DataFrame) -> int:
    """Return a DataFrame's input size in bytes from Spark's file listing, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
