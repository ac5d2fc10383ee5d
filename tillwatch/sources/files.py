"""File system utilities built on the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, including the file system scheme."""
        return self._qualified().toUri().toASCIIString()

    def is_same(self, other: "Location") -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        return self._qualified().equals(other._qualified())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """List the names of this folder's direct children; empty if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def contents(self) -> dict[str, bool]:
        """Map each of the :meth:`names` visible to Spark's readers to whether it is a folder."""
        is_folder_by_name = {
            entry.getPath().getName(): entry.isDirectory() for entry in self._entries()
        }
        return {
            name: is_folder_by_name[name]
            for name in sorted(is_folder_by_name)
            if not name.startswith((".", "_"))
        }

    def usage(self) -> tuple[int, int]:
        """Return this folder's recursive file count and total size in bytes."""
        summary = self.file_system.getContentSummary(self.hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the entire contents of a small text file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _entries(self):
        return self.file_system.listStatus(self.hadoop_path) if self.exists() else []

    def _qualified(self):
        return self.file_system.makeQualified(self.hadoop_path)
