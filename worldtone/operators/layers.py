"""Map layers: alpha-2 to alpha-3 codes, country shapes and layer rows.

Country codes and shapes are dimension tables (one row per country), joined with
a size-checked broadcast. Shapes are kept as raw GeoJSON geometry text.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..functions import labels
from ..sources.shapes import plain_numbers
from .joins import join_checked

FEATURE_SCHEMA = "id string, properties map<string,string>, geometry string"


def parse_features(shapes: DataFrame, feature_col: str = "feature", required: tuple[str, ...] = ("id", "geometry")) -> DataFrame:
    """One row per GeoJSON Feature with the ``required`` members, typed numbers repaired: id (as text), name, iso_a3, geometry JSON text."""
    keys = [c for c in shapes.columns if c != feature_col]
    parsed = shapes.select(*keys, F.from_json(plain_numbers(feature_col), FEATURE_SCHEMA).alias("f"))
    for name in required:
        parsed = parsed.filter(F.col(f"f.{name}").isNotNull())
    return (parsed
            .select(*keys, F.col("f.id").alias("id"),
                    F.col("f.properties").getItem("name").alias("name"),
                    F.col("f.properties").getItem("ISO_A3").alias("iso_a3"),
                    F.col("f.geometry").alias("geometry")))


@F.pandas_udf(BooleanType())
def is_json_object(texts: pd.Series) -> pd.Series:
    """True for texts that are exactly one JSON object; NaN and infinities are no JSON."""
    def reject(constant: str):
        raise ValueError(constant)

    def valid(text: str | None) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=reject), dict)
        except (TypeError, ValueError, RecursionError):
            return False

    return texts.map(valid).astype(bool)


def unparsable_features(shapes: DataFrame, feature_col: str = "feature") -> DataFrame:
    """Features that are not valid JSON as stored; ``repairable`` if plain numbers make them valid."""
    return (shapes.filter(~is_json_object(feature_col))
            .withColumn("repairable", is_json_object(plain_numbers(feature_col))))


def iso_alpha3(summary: DataFrame, codes: DataFrame, key: str = "country") -> DataFrame:
    """Summary rows (country '' dropped) with ``alpha3``, null where the code has none."""
    iso = codes.select(F.col("alpha2").alias(key), "alpha3")
    return join_checked(summary.filter(F.col(key) != ""), iso, [key], "left")


def mapped_summary(summary: DataFrame, codes: DataFrame, key: str = "country") -> DataFrame:
    """Summary rows whose code has an alpha-3 (the rows that can be mapped)."""
    return iso_alpha3(summary, codes, key).filter(F.col("alpha3").isNotNull())


def unmapped_codes(summary: DataFrame, codes: DataFrame, key: str = "country") -> DataFrame:
    """The report of codes without an alpha-3, per band."""
    return iso_alpha3(summary, codes, key).filter(F.col("alpha3").isNull()).select("band", key)


def feature_semi_join(features: DataFrame, ids: DataFrame, id_col: str = "alpha3") -> DataFrame:
    """Features whose id occurs among ``ids``."""
    wanted = ids.select(F.col(id_col).alias("id")).distinct()
    return features.join(wanted, "id", "left_semi")


def bind_shapes(rows: DataFrame, features: DataFrame, key: str = "alpha3") -> DataFrame:
    """Inner join of layer rows to their shapes (name and geometry)."""
    shapes = features.select(F.col("id").alias(key), "name", "geometry")
    return join_checked(rows, shapes, [key])


def with_legend(rows: DataFrame) -> DataFrame:
    """Add the legend text and colour palette of each row's bucket."""
    return (rows.withColumn("legend", labels.legend("band", "bucket"))
            .withColumn("palette", labels.bucket_palette("bucket")))
