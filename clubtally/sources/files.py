"""Basic file operations built on the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return sorted file and subfolder names, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def move_to(self, name: str, destination: "Folder") -> None:
        """Move a file to another folder on the same file system."""
        if not self._files.rename(self._child(name), destination._child(name)):
            raise OSError(f"could not move {self.path}/{name} to {destination.path}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted on `release` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/scratch-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._root)

    def release(self) -> None:
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
