"""Feed files: JSON lines with a given or inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_posts_json(spark: SparkSession, path: str,
                    schema: StructType | str | None = None) -> DataFrame:
    """A folder of JSON-line feed files; fields absent from a line are null.
    Without ``schema`` it is inferred, which reads the files once more, and
    timestamps stay text."""
    reader = spark.read.option("multiLine", "false")
    return (reader.schema(schema) if schema else reader).json(path)
