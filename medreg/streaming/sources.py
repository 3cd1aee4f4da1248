"""Streaming sources over landed feed lines and the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from medreg.sources.store import hadoop_path


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a parquet folder, or over one parquet file (then its
    folder is watched with a file-name filter). Files are picked up once each;
    progress lives in the query's checkpoint."""
    fs, hpath = hadoop_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return (reader.option("pathGlobFilter", hpath.getName())
                .parquet(hpath.getParent().toString()))
    return reader.parquet(path)
