"""File and directory helpers that use the Hadoop FileSystem API, so they work on any cluster storage."""

from contextlib import AbstractContextManager, closing

from pyspark.sql import SparkSession

from filinglake.session import session_settings


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as file sources report it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not paths:
        return []
    # Join the paths in the JVM as "{parent/a,parent/b}" to fetch them in one Py4J call instead of several per path.
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    parent = paths[0].getParent().toString().rstrip("/")
    return sorted(f",{joined_paths[1:-1]}".split(f",{parent}/")[1:])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    write_bytes(spark, path, b"")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
