"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import json
from contextlib import closing
from functools import lru_cache
from hashlib import blake2b

from py4j.java_gateway import JVMView
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# The Parquet footer metadata key under which Spark stores the schema.
_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


@lru_cache(maxsize=32)
def _get_java_member(jvm: JVMView, name: str, member: str = ""):
    """Return a Java class or static method. Cached because a Py4J lookup costs as much as a call."""
    return (
        getattr(_get_java_member(jvm, name), member) if member else getattr(jvm, name)
    )


def _open(spark: SparkSession, path: str):
    hadoop_path = _get_java_member(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_visible_entries(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names in `directory` that Spark would read, or an empty list if it doesn't exist."""
    file_system, path = _open(spark, directory)
    if not file_system.exists(path):
        return []
    paths = _get_java_member(spark._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths")(
        file_system.listStatus(path)
    )
    # Fetching one string from the JVM is much faster than a Py4J round trip per entry.
    listing = _get_java_member(spark._jvm, "scala.Predef", "genericWrapArray")(
        paths
    ).mkString("\n")
    names = (line.rpartition("/")[2] for line in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find_first_file(spark: SparkSession, path: str) -> str | None:
    """Return `path` if it is a file, otherwise the first visible file under it, or None if there is none."""
    file_system, hadoop_path = _open(spark, path)
    if file_system.isFile(hadoop_path):
        return path
    return next(
        filter(
            None,
            (
                find_first_file(spark, f"{path}/{name}")
                for name in list_visible_entries(spark, path)
            ),
        ),
        None,
    )


def read_parquet_schema(spark: SparkSession, file_path: str) -> StructType:
    """Return a file's schema, read from the footer if Spark wrote it to avoid a schema inference job."""
    input_file_from_path = _get_java_member(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile", "fromPath"
    )
    open_reader = _get_java_member(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader", "open"
    )
    with closing(
        open_reader(
            input_file_from_path(
                _open(spark, file_path)[1], spark._jsc.hadoopConfiguration()
            )
        )
    ) as reader:
        schema_json = reader.getFileMetaData().getKeyValueMetaData().get(_SCHEMA_KEY)
    return (
        StructType.fromJson(json.loads(schema_json)).toNullable()
        if schema_json
        else spark.read.parquet(file_path).schema
    )


def listing_digest(spark: SparkSession, directory: str) -> str:
    """Hash the file names in `directory`. Any write changes the digest, since Spark never reuses a file name."""
    return digest(
        [directory.rpartition("/")[2], *list_visible_entries(spark, directory)]
    )


def digest(parts: list) -> str:
    return blake2b(repr(parts).encode(), digest_size=12).hexdigest()


def make_folder(spark: SparkSession, directory: str) -> None:
    file_system, path = _open(spark, directory)
    if not file_system.mkdirs(path):
        raise OSError(f"Could not create {directory}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _open(spark, source)
    if not file_system.rename(path, _open(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")
