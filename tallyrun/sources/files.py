"""File utilities built on the Hadoop FileSystem API."""

import hashlib
import re
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Names that are valid on every file system and that Spark does not treat as hidden or as a glob.
_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]{0,99}"
_DIGEST_PREFIX = "sha256~"


def safe_file_name(text: str) -> str:
    """Return ``text`` if it is a safe file name, otherwise its prefixed SHA-256 digest.

    This prevents path traversal and collisions between the files of different labels.
    """
    if re.fullmatch(_SAFE_NAME_PATTERN, text):
        return text
    return _DIGEST_PREFIX + hashlib.sha256(text.encode()).hexdigest()


def safe_file_name_column(text: Column) -> Column:
    """Return the column expression equivalent of ``safe_file_name``."""
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(text, 256))
    return F.when(text.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), text).otherwise(digest)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, so readers never see partial content."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        hadoop_path.toUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, options)
