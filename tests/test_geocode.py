import numpy as np
import pytest

from worldtone.operators import geocode
from worldtone.operators.geocode import geocode_records, nearest_places


def _places(spark, rows):
    return spark.createDataFrame(rows, "place_id bigint, lat double, lon double, country_code string")


def _points(spark, pts):
    return spark.createDataFrame(pts, "lat double, lon double")


def test_ties_wrap_and_no_cutoff(spark):
    places = _places(spark, [(1, 0.0, 0.0, "AA"), (2, 0.0, 10.0, "BB"), (3, 0.0, 179.0, "CC"),
                             (4, 0.0, -170.0, "DD")])
    pts = _points(spark, [(1.0, 1.0), (0.0, 5.0), (0.0, -179.0), (80.0, 170.0)])
    got = {(r.lat, r.lon): r.country_code for r in nearest_places(pts, places).collect()}
    assert got == {(1.0, 1.0): "AA", (0.0, 5.0): "AA", (0.0, -179.0): "DD", (80.0, 170.0): "CC"}


def test_shared_coordinates_go_to_lowest_id(spark):
    places = _places(spark, [(9, 5.0, 5.0, "ZZ"), (3, 5.0, 5.0, "YY"), (20, 50.0, 50.0, "XX")])
    got = nearest_places(_points(spark, [(4.0, 4.0)]), places).first()
    assert (got.place_id, got.country_code) == (3, "YY")


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    # a dense cluster, a sparse spread and a far outlier, so several grid levels are used
    cluster = rng.normal([10, 20], 0.05, size=(300, 2))
    spread = rng.uniform([-90, -180], [90, 180], size=(60, 2))
    plc = np.vstack([cluster, spread, [[89.0, 179.0]]]).round(3)
    rows = [(int(i), float(a), float(b), f"C{i % 7}") for i, (a, b) in enumerate(plc)]
    pts = np.vstack([rng.normal([10, 20], 0.2, size=(200, 2)),
                     rng.uniform([-90, -180], [90, 180], size=(300, 2)), [[-89.0, -179.0]]]).round(2)
    got = {(r.lat, r.lon): r.place_id for r in
           nearest_places(_points(spark, [tuple(map(float, p)) for p in pts]), _places(spark, rows)).collect()}
    for a, b in {tuple(map(float, p)) for p in pts}:
        d = np.sqrt((plc[:, 0] - a) ** 2 + (plc[:, 1] - b) ** 2)
        assert got[(a, b)] == int(np.flatnonzero(d == d.min())[0]), (a, b)


def test_odd_coordinates_and_dense_clusters_stay_exact(spark):
    rng = np.random.default_rng(7)
    cluster = rng.normal([40, 100], 0.001, size=(3000, 2)).round(7)
    plc = np.vstack([cluster, rng.uniform([-60, -180], [60, 180], size=(100, 2)).round(3), [[5e12, 0.0]]])
    pts = np.vstack([rng.normal([40, 100], 0.002, size=(200, 2)).round(6), rng.uniform([-90, -180], [90, 180], size=(100, 2)).round(2),
                     # a date and huge numbers in place of a latitude, made up for the test
                     [[20260301120000.0, 3.0], [3.0, -20260301120000.0], [1e17, 1.0], [1e200, 1.0], [-1e17, -1e17]]])
    rows = [(int(i), float(a), float(b), f"C{i % 7}") for i, (a, b) in enumerate(plc)]
    for limit in (2_000_000, 0):
        got = {(r.lat, r.lon): r.place_id for r in nearest_places(
            _points(spark, [tuple(map(float, p)) for p in pts]), _places(spark, rows), limit).collect()}
        with np.errstate(over="ignore"):
            for a, b in {tuple(map(float, p)) for p in pts}:
                d = np.sqrt((plc[:, 0] - a) ** 2 + (plc[:, 1] - b) ** 2)
                assert got[(a, b)] == int(np.flatnonzero(d == d.min())[0]), (a, b)


def test_warehouse_nearest_country_matches_brute_force(spark, sf001):
    import duckdb
    from worldtone import warehouse as W
    got = {(r.lat, r.lon): (r.place_id, r.country_code) for r in W.nearest_country(spark, sf001).collect()}
    con = duckdb.connect()
    pl = con.execute(f"select place_id, lat, lon, country_code from '{sf001}/places.parquet' order by place_id").fetchall()
    ids = np.array([p[0] for p in pl]); la = np.array([p[1] for p in pl]); lo = np.array([p[2] for p in pl])
    for (a, b), (pid, cc) in list(got.items())[::7]:
        d = np.sqrt((la - a) ** 2 + (lo - b) ** 2)
        i = np.flatnonzero(d == d.min())[0]
        assert (pid, cc) == (int(ids[i]), pl[i][3])


def test_points_of_sparse_areas_are_found_in_wider_cells(spark, monkeypatch):
    monkeypatch.setattr(geocode, "_descend", lambda *args: pytest.fail("no point needs the tree"))
    grid = [(30 * i + j, float(i), float(j), "AA") for i in range(30) for j in range(30)]
    places = _places(spark, grid + [(900, 60.0, 60.0, "BB"), (901, 60.0, 63.0, "CC")])
    points = _points(spark, [(3.2, 4.1), (62.5, 60.0), (60.0, 61.5), (50.0, 60.0)])
    got = {(r.lat, r.lon): (r.place_id, r.dist) for r in nearest_places(points, places).collect()}
    assert got == {(3.2, 4.1): (94, pytest.approx(0.05 ** 0.5)), (62.5, 60.0): (900, 2.5), (60.0, 61.5): (900, 1.5), (50.0, 60.0): (900, 10.0)}


def _records(spark, pts):
    """One record per three points."""
    rows = [(i, *pts[i], *pts[i + 1], *pts[i + 2]) for i in range(0, len(pts) - 2, 3)]
    return spark.createDataFrame(rows, "id int, " + ", ".join(
        f"{role}_{x} double" for role in ("actor1", "actor2", "action") for x in ("lat", "lon")))


def test_records_near_places_find_their_codes_without_a_lookup_of_points(spark, monkeypatch):
    for step in ("nearest_places", "attach_codes", "_descend"):
        monkeypatch.setattr(geocode, step, lambda *args, **kwargs: pytest.fail("points were collected"))
    places = _places(spark, [(30 * i + j, float(i), float(j), f"C{j % 3}") for i in range(30) for j in range(30)])
    pts = [(1 + 0.7 * i, 20.33 - 0.4 * i) for i in range(30)]
    got = {r.id: (r.actor1_cc, r.actor2_cc, r.action_cc) for r in geocode_records(_records(spark, pts), places).collect()}
    codes = [f"C{round(lon) % 3}" for _, lon in pts]
    assert got == {i: tuple(codes[i:i + 3]) for i in range(0, 30, 3)}


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_record_codes_match_brute_force(spark, limit):
    rng = np.random.default_rng(11)
    plc = np.vstack([rng.normal([40, 100], 0.001, size=(400, 2)).round(5), rng.normal([10, 20], 2, size=(500, 2)).round(1),
                     rng.uniform([-60, -180], [60, 180], size=(60, 2)).round(3)])
    rows = [(int(i), float(a), float(b), f"C{i % 7}") for i, (a, b) in enumerate(plc)]
    near = np.vstack([rng.normal([40, 100], 0.002, size=(60, 2)).round(5), rng.normal([10, 20], 2, size=(300, 2)).round(1) + 0.05,
                      rng.uniform([-90, -180], [90, 180], size=(60, 2)).round(2)])
    pts = [tuple(map(float, p)) for p in rng.permutation(near)]
    # made up for the test: missing and odd coordinates
    pts += [(None, 3.0), (3.0, float("nan")), (float("inf"), 1.0), (20260301120000.0, 3.0), (1e200, 1.0), (-0.0, 0.0)]

    def code(a, b):
        if a is None or not np.isfinite(a) or not np.isfinite(b):
            return ""
        with np.errstate(over="ignore"):
            d = np.sqrt((plc[:, 0] - a) ** 2 + (plc[:, 1] - b) ** 2)
        return rows[int(np.flatnonzero(d == d.min())[0])][3]

    found = geocode_records(_records(spark, pts), _places(spark, rows), limit).collect()
    assert len(found) == len(pts) // 3
    for r in found:
        assert (r.actor1_cc, r.actor2_cc, r.action_cc) == tuple(code(*p) for p in pts[r.id:r.id + 3]), r
