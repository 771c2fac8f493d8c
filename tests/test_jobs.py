"""Job entry points: end-to-end consistency and the command line."""

import os
import tempfile

from worldtone import warehouse as W
from worldtone.cli import main
from worldtone.plans import country_mood as mood
from tests.compare import same_rows


def test_command_line_country_mood_and_maps(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="worldtone-cli-")
    main(["country-mood", "--input", f"{folder}/event_lines.parquet", "--output", f"{out}/mood"], stop=False)
    assert sorted(os.listdir(f"{out}/mood/text")) == ["avg", "best5", "worst5"]
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    main(["country-mood", "--input", f"{folder}/event_lines.parquet", "--output", f"{out}/again"], stop=False)
    assert set(os.listdir(root)) == before  # a finished job leaves only its outputs
    written = spark.read.parquet(f"{out}/mood/summary")
    assert written.count() == W.country_mood(spark, folder).count()
    main(["map-layers", "--summary", f"{out}/mood/summary", "--codes", f"{folder}/country_codes.parquet",
          "--shapes", f"{folder}/country_shapes.parquet", "--shapes-format", "table", "--output", f"{out}/maps"], stop=False)
    assert os.path.isdir(f"{out}/maps/layers") and os.path.isdir(f"{out}/maps/buckets_csv")


def test_indicator_layers_job(spark, data_dir):
    import json
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="worldtone-ind-")
    # made-up indicator values for the test
    with open(f"{out}/ind.csv", "w") as fh:
        fh.write("State,Unemployment\nUSA,0.5\nFRA,1.5\nusa,2.0\nIND,\nIND,1.0\nXXX,3.0\nFRA,1.5\n")
    main(["indicator-layers", "--csv", f"{out}/ind.csv", "--shapes", f"{folder}/country_shapes.parquet",
          "--shapes-format", "table", "--output", f"{out}/ind"], stop=False)
    docs = {}
    for dp, _, files in os.walk(f"{out}/ind/layers"):
        for f in files:
            if f.startswith("part-") and os.path.getsize(os.path.join(dp, f)):
                docs[os.path.basename(dp)] = json.loads(open(os.path.join(dp, f)).read())
    ids = {k: sorted(x["id"] for x in v["features"]) for k, v in docs.items()}
    assert ids == {"layer=1": ["FRA", "FRA"], "layer=2": ["IND", "USA"]}


def test_ingest_job_outputs_and_report(spark, sf001):
    from worldtone.plans.ingest import run_ingest
    out = tempfile.mkdtemp(prefix="worldtone-ingest-")
    paths = run_ingest(spark, f"{sf001}/feed_manifest.parquet", f"{sf001}/event_archives.parquet",
                       f"{sf001}/places.parquet", f"{out}/ingest")
    records = spark.read.parquet(paths["records"])
    assert sorted(records.collect()) == sorted(W.ingest_events(spark, sf001).collect())
    tsv = sorted(r.value for r in spark.read.text(paths["tsv"]).collect())
    assert tsv == sorted(r.line for r in records.collect())
    report = {(r.archive, r.error.split(":")[0]) for r in spark.read.parquet(paths["report"]).collect()}
    reasons = {reason for _, reason in report}
    assert reasons == {"unreadable archive", "listed but missing"}


def test_ingest_job_takes_the_first_archives(spark, sf001):
    from worldtone.plans.ingest import first_archives, run_ingest
    out = tempfile.mkdtemp(prefix="worldtone-ingest-")
    paths = run_ingest(spark, f"{sf001}/feed_manifest.parquet", f"{sf001}/event_archives.parquet", f"{sf001}/places.parquet", f"{out}/ingest", max_archives=4)
    names = {r.url.rsplit("/", 1)[-1] for r in W.manifest_filter(spark, sf001).orderBy("line_no").limit(4).collect()}
    want = sorted(r for r in W.ingest_events(spark, sf001).collect() if r.archive in names)
    assert want and sorted(spark.read.parquet(paths["records"]).collect()) == want
    assert first_archives(W.feed_manifest(spark, sf001), 0).count() == 0


def test_ingest_job_from_text_manifest_and_zip_folder(spark, sf001):
    import duckdb
    from worldtone.plans.ingest import run_ingest
    work = tempfile.mkdtemp(prefix="worldtone-feed-")
    con = duckdb.connect()
    with open(f"{work}/manifest.txt", "w", newline="") as fh:
        for (line,) in con.execute(f"select line from '{sf001}/feed_manifest.parquet' order by line_no").fetchall():
            fh.write(line + "\n")
    os.makedirs(f"{work}/zips")
    for path, content in con.execute(f"select path, content from '{sf001}/event_archives.parquet'").fetchall():
        with open(f"{work}/zips/{path.rsplit('/', 1)[-1]}", "wb") as fh:
            fh.write(content)
    paths = run_ingest(spark, f"{work}/manifest.txt", f"{work}/zips", f"{sf001}/places.parquet", f"{work}/out")
    got = sorted(spark.read.parquet(paths["records"]).collect())
    assert got == sorted(W.ingest_events(spark, sf001).collect())


def test_country_mood_from_gzip_text(spark, sf001):
    import gzip

    import duckdb
    from tests.compare import same_rows
    work = tempfile.mkdtemp(prefix="worldtone-tsv-")
    con = duckdb.connect()
    rows = con.execute(f"select file, line from '{sf001}/event_lines.parquet' order by file, line_no").fetchall()
    by_file = {}
    for file, line in rows:
        by_file.setdefault(file.rsplit("/", 1)[-1], []).append(line)
    for name, lines in by_file.items():
        with gzip.open(f"{work}/{name}", "wt", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    main(["country-mood", "--input", work, "--format", "text", "--output", f"{work}/out"], stop=False)
    got = spark.read.parquet(f"{work}/out/summary").collect()
    ok, extra, missing = same_rows(got, W.country_mood(spark, sf001).collect())
    assert ok, (extra, missing)


def test_merge_store_command_is_idempotent(spark, sf001):
    from worldtone.plans.event_store import read_store
    work = tempfile.mkdtemp(prefix="worldtone-store-")
    args = ["merge-store", "--input", f"{sf001}/event_lines.parquet", "--store", f"{work}/store",
            "--quarantine", f"{work}/rejects"]
    main(args, stop=False)
    v1 = sorted(read_store(spark, f"{work}/store").collect())
    main(args, stop=False)
    v2 = sorted(read_store(spark, f"{work}/store").collect())
    assert v1 == v2 and len(v1) == W.enriched_events_merge(spark, sf001).count()
