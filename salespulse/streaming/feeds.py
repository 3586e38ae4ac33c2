"""Deal feeds as streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_feed_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing at `path`.

    `path` is the feed's landing folder or a single Parquet file. Spark
    streams from folders or patterns only, so the path is given as a pattern
    that fits nothing but itself. The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    whole = path.rstrip("/")
    return reader.parquet(f"{whole[:-1]}[{whole[-1]}]")
