"""Ingest equals a straightforward single-machine restatement on the small tables."""

import io
import zipfile

import duckdb
import numpy as np

from worldtone import warehouse as W


def _expected(folder):
    con = duckdb.connect()
    manifest = con.execute(f"select line from '{folder}/feed_manifest.parquet' order by line_no").fetchall()
    names = set()
    for (line,) in manifest:
        line = line[:-1] if line.endswith("\r") else line
        toks = line.split(" ")
        if "export" in line and len(toks) >= 3:
            names.add(toks[2].rsplit("/", 1)[-1])
    places = con.execute(f"select place_id, lat, lon, country_code from '{folder}/places.parquet'").fetchall()
    pid = np.array([p[0] for p in places]); la = np.array([p[1] for p in places]); lo = np.array([p[2] for p in places])

    def code(a, b):
        try:
            x, y = float(a), float(b)
        except ValueError:
            return ""
        d = np.sqrt((la - x) ** 2 + (lo - y) ** 2)
        cands = np.flatnonzero(d == d.min())
        i = cands[np.argmin(pid[cands])]
        return places[i][3]

    out = set()
    for path, content in con.execute(f"select path, content from '{folder}/event_archives.parquet'").fetchall():
        archive = path.rsplit("/", 1)[-1]
        if archive not in names:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            infos = zf.infolist()
        except zipfile.BadZipFile:
            continue
        for info in infos:
            data = zf.read(info)
            pieces = data.split(b"\n")
            if data.endswith(b"\n"):
                pieces.pop()
            for n, p in enumerate(pieces, start=1):
                if n == 1:
                    continue
                p = p[:-1] if p.endswith(b"\r") else p
                f = p.decode("utf-8", "ignore").split("\t")
                if len(f) < 61:
                    continue
                f = f[:61]
                codes = [code(f[i], f[j]) for i, j in ((40, 41), (48, 49), (56, 57))]
                out.add((archive, info.filename, n, "\t".join(f + codes)))
    return out


def test_ingest_matches_restatement(spark, sf001):
    got = [tuple(r) for r in W.ingest_events(spark, sf001).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(sf001)
