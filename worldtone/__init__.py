"""Per-country tone and impact of geolocated news events, built on Spark DataFrames.

The package turns a news-event feed into a picture of "the state of the world":

* ``sources`` read the raw inputs (feed manifest, zipped archives, event text,
  summaries, indicator CSV files, GeoJSON shapes);
* ``operators`` are DataFrame -> DataFrame steps (validation, scoring, fan-out to
  countries, tone bands, buckets, nearest-place geocoding, map-layer joins);
* ``plans`` chain them into the batch jobs (ingest, country mood, map layers);
* ``sinks`` write tables and the text, CSV and GeoJSON outputs;
* ``streaming`` keeps the same results current while input arrives;
* ``warehouse`` runs every job over a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming", "warehouse"]
