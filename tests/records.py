"""Builders of synthetic enriched event lines for tests (made-up values, not feed data), and a plain reading of stored ones."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

TAB = "\t"


def record(is_root="1", gold="2", mentions="1", sources="1", articles="1", tone="1.5",
           cc=("US", "FR", "DE"), coords=(("1", "1"), ("2", "2"), ("3", "3")), n_feed=61,
           extra=None, event_id="1", date_added="20260301000000") -> str:
    f = [""] * n_feed
    f[0] = event_id
    f[25], f[30], f[31], f[32], f[33], f[34] = is_root, gold, mentions, sources, articles, tone
    for (la, lo), (i, j) in zip(coords, ((40, 41), (48, 49), (56, 57))):
        if j < n_feed:
            f[i], f[j] = la, lo
    if n_feed > 59:
        f[59] = date_added
    fields = f + list(cc) if cc is not None else f
    line = TAB.join(fields)
    if extra:
        line += extra
    return line


def lines_df(spark, lines):
    rows = [("t.tsv", i + 1, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def number(text):
    try:
        return float(text)
    except ValueError:
        return math.nan


def latest_valid(folder):
    """The fields of every event in its latest publication, if that may be scored."""
    best: dict[int, tuple] = {}
    for line in pq.read_table(f"{folder}/event_lines.parquet")["line"].to_pylist():
        line = line.removesuffix("\r")
        f = line.split("\t")
        if f[0].isdigit() and len(f) > 59 and len(f[59]) == 14 and f[59].isdigit():
            best[int(f[0])] = max(best.get(int(f[0]), (0, "")), (int(f[59]), line))
    for event_id, (_, line) in best.items():
        f = line.split("\t")
        while f and not f[-1]:
            f.pop()
        if len(f) == 64 and all(f[i] for i in (25, 30, 31, 32, 33, 34)) and math.isfinite(number(f[34])):
            yield event_id, f
