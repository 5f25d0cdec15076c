"""Path utilities backed by the same Hadoop file systems that Spark reads from."""

from pyspark.sql import SparkSession


def join_path(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def contains(spark: SparkSession, directory: str, location: str) -> bool:
    """Return whether `location` is at or under `directory`, comparing fully qualified paths."""
    parent, child = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (directory, location)
    )
    return child.startswith(parent)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.isDirectory(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or [] if it does not exist."""
    fs, path = resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]
