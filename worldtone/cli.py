"""Command-line entry points of the batch jobs (``python -m worldtone.cli <job> ...``).

Each job takes input and output locations; run it with ``spark-submit`` on a
cluster (set ``spark.checkpoint.dir`` to a shared folder) or locally.
"""

from __future__ import annotations

import argparse

from .session import build_session, work_dirs_removed


def main(argv: list[str] | None = None, stop: bool = True) -> None:
    """Run one job; ``stop=False`` leaves the session running for the caller."""
    p = argparse.ArgumentParser(prog="worldtone")
    p.add_argument("--master", default=None, help="Spark master (defaults to spark-submit's)")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("ingest", help="manifest + ZIP archives -> enriched event records")
    s.add_argument("--manifest", required=True)
    s.add_argument("--archives", required=True)
    s.add_argument("--places", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--skip-lines", type=int, default=1)
    s.add_argument("--max-archives", type=int, default=None, help="take only the first so many listed archives")

    s = sub.add_parser("country-mood", help="event lines -> band summary table and tuple text")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "text"])

    s = sub.add_parser("map-layers", help="band summary -> bucket CSVs and GeoJSON layers")
    s.add_argument("--summary", required=True)
    s.add_argument("--codes", required=True)
    s.add_argument("--shapes", required=True)
    s.add_argument("--shapes-format", default="geojson", choices=["geojson", "table"])
    s.add_argument("--output", required=True)

    s = sub.add_parser("indicator-layers", help="indicator CSV -> two GeoJSON layers around a threshold")
    s.add_argument("--csv", required=True)
    s.add_argument("--shapes", required=True)
    s.add_argument("--shapes-format", default="geojson", choices=["geojson", "table"])
    s.add_argument("--threshold", type=float, default=1.0)
    s.add_argument("--output", required=True)

    s = sub.add_parser("quarantine", help="event lines -> clean and quarantine tables")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("merge-store", help="upsert event lines into the event store")
    s.add_argument("--input", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("refresh-mood", help="newly arrived event lines -> band summary after each day")
    s.add_argument("--input", required=True)
    s.add_argument("--store", required=True)

    s = sub.add_parser("world-mood-maps", help="all stages in one run")
    for name in ("manifest", "archives", "places", "codes", "shapes", "output"):
        s.add_argument(f"--{name}", required=True)
    s.add_argument("--shapes-format", default="geojson", choices=["geojson", "table"])

    a = p.parse_args(argv)
    spark = build_session(f"worldtone-{a.job}", master=a.master)
    with work_dirs_removed(spark):
        if a.job == "ingest":
            from .plans.ingest import run_ingest
            print(run_ingest(spark, a.manifest, a.archives, a.places, a.output, a.skip_lines, a.max_archives))
        elif a.job == "country-mood":
            from .plans.country_mood import run_country_mood
            run_country_mood(spark, a.input, a.output, fmt=a.format)
        elif a.job == "map-layers":
            from .plans.maps import run_map_layers
            print(run_map_layers(spark, a.summary, a.codes, a.shapes, a.output, a.shapes_format))
        elif a.job == "indicator-layers":
            from .plans.maps import run_indicator_layers
            print(run_indicator_layers(spark, a.csv, a.shapes, a.output, a.threshold, a.shapes_format))
        elif a.job == "quarantine":
            from .plans.quality import run_quarantine
            print(run_quarantine(spark, a.input, a.output))
        elif a.job == "merge-store":
            from .plans.event_store import merge_into_store
            lines = spark.read.parquet(a.input)
            merge_into_store(spark, lines, a.store, a.quarantine)
        elif a.job == "refresh-mood":
            from .plans.mood_refresh import refresh_mood
            refresh_mood(spark, spark.read.parquet(a.input), a.store)
        elif a.job == "world-mood-maps":
            from .plans.world_mood_maps import run_world_mood_maps
            run_world_mood_maps(spark, a.manifest, a.archives, a.places, a.codes, a.shapes, a.output,
                                shapes_format=a.shapes_format)
    if stop:
        spark.stop()


if __name__ == "__main__":
    main()
