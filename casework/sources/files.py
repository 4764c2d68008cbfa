"""Small-file operations on any file system that the session can access (HDFS, S3, local, ...)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through Hadoop's FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """List the entry names in the folder, or return an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def uri(self) -> str:
        """Return the resolved URI, for readers that lack Hadoop's defaults and mount tables."""
        return self._system.resolvePath(self._path).toUri().toASCIIString()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._make_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._make_path(self._path, name)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A new, uniquely named folder in ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
