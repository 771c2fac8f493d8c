"""Country indicator CSV files (header ``State,Unemployment``) read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDICATOR_SCHEMA = "State string, Unemployment double"


def read_indicator_csv(spark: SparkSession, path: str) -> DataFrame:
    """(state, unemployment): empty fields are null, 'NaN' is NaN, the header is not a row."""
    df = (spark.read.schema(INDICATOR_SCHEMA).option("header", "true")
          .option("mode", "PERMISSIVE").csv(path))
    return df.select(F.col("State").alias("state"), F.col("Unemployment").alias("unemployment"))
