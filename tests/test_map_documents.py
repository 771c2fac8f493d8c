"""The map job's files and the indicator map hold all that is needed to draw them."""

import json

from worldtone import warehouse as W


def test_reconciliation_accounts_for_every_line(spark, sf001):
    rows = {r.archive: r for r in W.ingest_reconciliation(spark, sf001).collect()}
    kept = {r.archive: r["count"] for r in W.ingest_events(spark, sf001).groupBy("archive").count().collect()}
    assert {a: r.n_kept for a, r in rows.items() if r.n_kept} == kept
    lines = {r.archive: r["count"] for r in W.archive_scan(spark, sf001).groupBy("archive").count().collect()}
    assert all(r.n_lines == (lines.get(a, 0) if r.status == "ok" else 0) for a, r in rows.items())
    assert {r.status for r in rows.values()} == {"ok", "missing", "unreadable"}
    broken = {r.archive for r in W.archive_errors(spark, sf001).collect()}
    assert {a for a, r in rows.items() if r.status == "unreadable"} == broken & rows.keys()
