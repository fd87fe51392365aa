"""Helpers for small control files on any file system in the session's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


def file_stream_options(files_per_trigger: int | None) -> dict:
    """Build file stream options that effectively disable the file age limit.

    By default, Spark skips files more than a week older than the newest file.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    return {"maxFileAge": f"{2**62}ms", **rate_limit}


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` exists and is a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, so it resolves identically on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, or None if nothing matches."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(
    spark: SparkSession, location: str, text: str, staging_dir: str
) -> None:
    """Create a file atomically by writing a staging file and renaming it.

    Raises `FileExistsError` instead of overwriting an existing file.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    _, staging_path = _resolve_hadoop_path(spark, f"{staging_dir}/{uuid4().hex}")
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(staging_path, path):
        raise FileExistsError(location)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by `remove` or on application exit.

    A nested directory is created lazily on first write and deleted with its parent.
    """

    def __init__(self, spark: SparkSession, parent: "str | TemporaryFolder"):
        is_root = isinstance(parent, str)
        parent_location = parent.rstrip("/") if is_root else parent.location
        self.location = f"{parent_location}/ledgerscope-{uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        if is_root:
            self._file_system.mkdirs(self._path)
            self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
