"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any file system Spark can read.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def child(directory: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with a scheme and authority, defaulting to the session's file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_input_files(scan_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the URIs of a scan's input files in a ``value`` column, and the file count."""
    uris = scan_df._jdf.inputFiles()
    return _java_strings_to_df(scan_df.sparkSession, uris), len(uris)


def find_files_by_glob(
    spark: SparkSession, directory: str, pattern: str
) -> tuple[DataFrame, int]:
    """Recursively match names against a glob; return the paths as ``value``, and their count.

    Unlike a Spark scan, this matches names that start with ``_`` or ``.``. Like a scan, it does
    not descend into directories with such names.
    """
    jvm = spark._jvm
    file_system, level_glob = _resolve_hadoop_path(spark, directory)
    paths_by_depth = []
    while file_system.globStatus(level_glob):
        if matches := file_system.globStatus(level_glob.suffix(f"/{pattern}")):
            paths_by_depth.append(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches))
        level_glob = level_glob.suffix("/[!_.]*")
    offsets = list(accumulate(map(len, paths_by_depth), initial=0))
    all_paths = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, offsets[-1])
    for paths, offset in zip(paths_by_depth, offsets):
        jvm.java.lang.System.arraycopy(paths, 0, all_paths, offset, len(paths))
    path_strings = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(all_paths)
    return _java_strings_to_df(spark, path_strings), offsets[-1]


def _java_strings_to_df(spark: SparkSession, java_strings) -> DataFrame:
    """Convert a Java string array to a DataFrame without copying it into Python."""
    scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        java_strings
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(scala_seq, encoder).toDF(), spark
    )


class ManagedDirectory:
    """A directory created by this process. The library moves or deletes files only in these."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the directory."""
        target = self._location.suffix(f"/{new_name}")
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._location.suffix(f"/{name}"), target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._file_system.create(self._location.suffix(f"/{name}"), False).close()

    def remove_entry(self, name: str) -> None:
        """Delete one entry from the directory."""
        self._file_system.delete(self._location.suffix(f"/{name}"), True)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
