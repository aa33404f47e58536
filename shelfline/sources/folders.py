"""Folder operations on any Hadoop-compatible file system."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations that tables need."""

    spark: SparkSession
    path: str

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        stream = self._files.create(self._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def rename(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(
                f"cannot publish {target.path}: is another job writing the same table?"
            )

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._location, epoch_millis, -1)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._location)
