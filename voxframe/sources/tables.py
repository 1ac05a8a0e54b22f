"""Reading the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Tables a data folder holds, one Parquet file or folder each.
TABLES = (
    "gateway_frames",
    "stt_replies",
    "audio_files",
    "recording_files",
    "blob_feed",
    "capacity_limits",
    "watch_terms",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def stored_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table that earlier runs wrote to ``path``, or None before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
