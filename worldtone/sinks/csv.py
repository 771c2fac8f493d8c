"""Per band and bucket CSV files with header ``CODE_COUNTRY,VAL``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bucket_csv(rows: DataFrame, path: str, code_col: str = "country",
                     value_col: str = "value", sep: str = ",") -> None:
    """``<path>/band=<b>/bucket=<i>/part-*.csv``; buckets without rows get no file."""
    (rows.select("band", "bucket", F.col(code_col).alias("CODE_COUNTRY"),
                 F.col(value_col).alias("VAL"))
     .repartition("band", "bucket")
     .write.mode("overwrite").partitionBy("band", "bucket")
     .option("header", "true").option("sep", sep)
     .option("positiveInf", "Infinity").option("negativeInf", "-Infinity")
     .csv(path))


def read_bucket_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """(band, bucket, code_country, val) of every data line written by ``write_bucket_csv``."""
    return (spark.read.schema("CODE_COUNTRY string, VAL double, band string, bucket int")
            .option("header", "true").option("sep", sep)
            .option("positiveInf", "Infinity").option("negativeInf", "-Infinity")
            .csv(path)
            .select("band", "bucket", F.col("CODE_COUNTRY").alias("code_country"),
                    F.col("VAL").alias("val")))
