"""End to end in one run: manifest and archives -> enriched events -> band summary -> map layers.

Every stage writes its result under the output folder and the next stage reads
the written table, so each stage's work happens once and a failed run can be
inspected stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .country_mood import run_country_mood
from .ingest import run_ingest
from .maps import run_map_layers


def run_world_mood_maps(spark: SparkSession, manifest_path: str, archives_path: str,
                        places_path: str, codes_path: str, shapes_path: str, output_path: str,
                        shapes_format: str = "table") -> DataFrame:
    """Run all stages; returns the map layer rows (kind, band, bucket, alpha3, value, geometry)."""
    out = output_path.rstrip("/")
    ingested = run_ingest(spark, manifest_path, archives_path, places_path, f"{out}/ingest")
    run_country_mood(spark, ingested["records"], f"{out}/mood")
    written = run_map_layers(spark, f"{out}/mood/summary", codes_path, shapes_path, f"{out}/maps",
                             shapes_format=shapes_format)
    return spark.read.parquet(written["layer_rows"])
