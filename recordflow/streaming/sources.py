"""Stream sources shared by the streaming jobs.

Logs arrive as files in a landing folder; each micro-batch reads a bounded
number of new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                     files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """A stream of the files landing in ``folder``, read with a declared schema."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(folder))
