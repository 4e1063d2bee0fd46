"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


class SharedPath:
    """A path on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path.getFileSystem(self._conf)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def children(self) -> list[str]:
        """List the entry names in a small directory."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a temporary file and rename it so that readers never see a partial write. Never overwrites."""
        temp_file = SharedPath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self._location} was written by someone else")

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], object]:
        """Create a new directory that is deleted on application exit, and return a callback to delete it earlier."""
        if self.exists():
            raise FileExistsError(f"{self._location} is not new")
        self.make_folder()
        self._fs.deleteOnExit(self._path)
        return lambda: self._fs.delete(self._path, True)

    def parquet_columns(self) -> set[str]:
        """Read the column names from a Parquet footer. Unlike schema inference, this does not trigger a Spark job."""
        input_file_cls = _get_jvm_class(
            self._spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = _get_jvm_class(
            self._spark, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        options = (
            _get_jvm_class(self._spark, "org.apache.parquet.HadoopReadOptions")
            .builder(self._conf)
            .build()
        )
        reader = reader_cls.open(
            input_file_cls.fromPath(self._path, self._conf), options
        )
        try:
            schema = reader.getFileMetaData().getSchema()
            return {
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            }
        finally:
            reader.close()


def get_first_input_file(df: DataFrame) -> SharedPath | None:
    """Return the DataFrame's first input file, if any, without copying the full file listing into Python."""
    input_files = df._jdf.inputFiles()
    return (
        SharedPath(df.sparkSession, unquote(input_files[0]))
        if len(input_files)
        else None
    )
