import os
import tempfile
from worldtone.plans.event_store import latest_parts, merge_into_store
from tests.records import lines_df, record


def _lines(spark):
    return lines_df(spark, [
        record(event_id="5", date_added="20260301000000", mentions="1"),
        record(event_id="5", date_added="20260302000000", mentions="2"),
        record(event_id="5", date_added="20260302000000", mentions="3"),
        record(event_id="6", date_added="20260301000000"),
        record(event_id="6", date_added="20260301000000"),
        record(event_id="x7", date_added="20260301000000"),
        record(event_id="8", date_added="2026030100"),
        record(event_id="99999999999999999999", date_added="20260301000000"),
    ])


def test_store_versions(spark):
    root = tempfile.mkdtemp(prefix="worldtone-store-")
    s1 = merge_into_store(spark, _lines(spark), os.path.join(root, "store"), os.path.join(root, "q"))
    s2 = merge_into_store(spark, _lines(spark), os.path.join(root, "store"), os.path.join(root, "q"))
    assert sorted(s1.collect()) == sorted(s2.collect())


def test_interrupted_and_repeated_merges_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="worldtone-store-")
    store, rejects = os.path.join(root, "store"), os.path.join(root, "q")
    whole = sorted(merge_into_store(spark, _lines(spark), store, rejects).collect())
    bad = spark.read.parquet(rejects).count()
    # what a merge leaves behind that was stopped before its version was listed
    half = spark.createDataFrame([(5, 99990101000000, "half", 0)], "event_id long, date_added long, line string, part int")
    half.write.partitionBy("part").parquet(os.path.join(store, "merge-stopped"))
    again = merge_into_store(spark, _lines(spark), store, rejects)
    assert sorted(again.collect()) == whole
    assert spark.read.parquet(rejects).count() == bad


def test_merge_rewrites_only_touched_parts(spark, tmp_path):
    store, rejects = str(tmp_path / "store"), str(tmp_path / "q")
    ids = [5, -3, 1 << 20, 2**63 - 1]
    first = lines_df(spark, [record(event_id=str(i), date_added="20260301000000") for i in ids])
    merge_into_store(spark, first, store, rejects)
    before, version = latest_parts(spark, store)
    assert version == 1 and sorted(before) == [0, 8, 1023]
    newer = lines_df(spark, [record(event_id="6", date_added="20260302000000"), record(event_id="5", date_added="20260302000000")])
    got = {r.event_id: r.date_added for r in merge_into_store(spark, newer, store, rejects).collect()}
    after, version = latest_parts(spark, store)
    assert version == 2 and {part for part in after if after[part] != before[part]} == {0}
    assert got == dict.fromkeys(ids, 20260301000000) | {5: 20260302000000, 6: 20260302000000}


def test_merge_reads_its_lines_once(spark, tmp_path):
    """Also on a store that holds events already; null lines and copies of rejected lines are all kept."""
    rejected = record(event_id="x7", date_added="20260301000000")
    for day in ("20260301000000", "20260302000000"):
        lines = [record(event_id="5", date_added=day), record(event_id="5", date_added=day), rejected + day, rejected + day, None]
        read = spark.sparkContext.accumulator(0)

        def counted(row, read=read):
            read.add(1)
            return row

        source = spark.createDataFrame(lines_df(spark, lines).rdd.map(counted), "file string, line_no long, line string")
        store = merge_into_store(spark, source, str(tmp_path / "store"), str(tmp_path / "q"))
        assert read.value == len(lines)
        assert [(r.event_id, r.date_added) for r in store.collect()] == [(5, int(day))]
    kept = [(r.version, r.line and r.line[-14:]) for r in spark.read.parquet(str(tmp_path / "q")).collect()]
    assert sorted(kept, key=str) == [(1, "20260301000000")] * 2 + [(1, None)] + [(2, "20260302000000")] * 2


def test_merge_without_eligible_lines(spark, tmp_path):
    store, rejects = str(tmp_path / "store"), str(tmp_path / "q")
    none = lines_df(spark, [record(event_id="x7")])
    assert merge_into_store(spark, none, store, rejects).count() == 0
    merge_into_store(spark, lines_df(spark, [record(event_id="5", date_added="20260301000000")]), store, rejects)
    assert merge_into_store(spark, none.limit(0), store, rejects).count() == 1
    assert spark.read.parquet(rejects).count() == 1
