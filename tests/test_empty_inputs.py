"""Every job over tables that have their schemas but no rows returns an empty result."""

import os
import tempfile

import pytest

from worldtone import warehouse as W

TABLES = ("event_lines", "event_archives", "feed_manifest", "places", "country_codes",
          "country_shapes", "indicator_rows")
QUERIES = ("country_mood", "tone_range_window", "validation_report", "event_quarantine", "ingest_events",
           "nearest_country", "enrich_countries", "geocode_audit", "enriched_events_merge", "geojson_sink",
           "absolute_layers", "relative_layers", "color_stops", "bucket_csv_sink", "summary_text_scan",
           "url_list_sink", "manifest_checksum_check", "member_cap", "world_mood_maps")


@pytest.fixture(scope="module")
def empty(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="worldtone-empty-")
    for t in TABLES:
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{t}.parquet")).limit(0) \
            .write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty, name):
    assert getattr(W, name)(spark, empty).count() == 0
