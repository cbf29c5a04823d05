"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a locally mounted file system."""
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def latest_modification_time(spark: SparkSession, folder: str) -> int:
    """Return the latest modification time in ``folder`` in milliseconds, or 0 if it is empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return max(
        (status.getModificationTime() for status in fs.listStatus(hadoop_path)),
        default=0,
    )


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set the modification time of ``path``. Not all file systems support this."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, millis, -1)
    if fs.getFileStatus(hadoop_path).getModificationTime() != millis:
        raise OSError(f"could not set the modification time of {path}")


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Publish a staged file or directory by renaming it to ``target``, which must not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)
