"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by the same URI that Spark's readers and writers use."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._open()
        return fs.isFile(path)

    def stamp(self) -> tuple[int, int] | None:
        """Return (modification time, size); None for a missing path or object store directory."""
        fs, path = self._open()
        if not fs.exists(path):
            return None
        status = fs.getFileStatus(path)
        mtime_and_size = status.getModificationTime(), status.getLen()
        return mtime_and_size if any(mtime_and_size) else None

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it is not a directory."""
        fs, path = self._open()
        if not fs.isDirectory(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        fs, path = self._open()
        fs.createNewFile(path)

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically. If it already exists, leave it unchanged and return False."""
        fs, path = self._open()
        _, temp_path = Location(self.spark, f"{self.uri}.{uuid4().hex}.partial")._open()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        created = not fs.exists(path) and fs.rename(temp_path, path)
        if not created:
            fs.delete(temp_path, False)
        return created


class UniqueFolder(Location):
    """A directory whose name is unique across runs. The library deletes no other directories."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)
