"""Small-file I/O on any file system available through the session's Hadoop configuration."""

import uuid
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from feedloom.shipping import register_module_by_value

register_module_by_value(__name__)

_ARROW_SCHEMES = {"s3a": "s3"}


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, for use on executors, which have no SparkSession."""
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + quote(uri.removeprefix(scheme), safe=":/@")
    )


class Folder:
    """A local, HDFS or object-store directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def location(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def _child(self, name: str):
        return self._path_class(self._root, name)
