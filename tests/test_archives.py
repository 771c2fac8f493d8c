import hashlib
import io
import zipfile

from worldtone.operators import manifest as M
from worldtone.operators.members import member_cap, min_arity_filter, skip_first_lines


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark, items):
    return spark.createDataFrame([(f"file:/feed/{n}", c) for n, c in items], "path string, content binary")


def test_manifest_selection_and_checksum(spark):
    content = _zip({"20260101.export.CSV": b"h\n"})
    md5 = hashlib.md5(content).hexdigest()
    lines = [
        f"{len(content)} {md5} http://x/v2/20260101.export.CSV.zip",
        f"{len(content)} {md5.upper()} http://x/v2/20260101.export.CSV.zip\r",
        "10 abc http://x/v2/20260101.mentions.CSV.zip",
        "10 abc http://x/v2/20260102.EXPORT.CSV.zip",
        "10 abc",
        "",
        f"{len(content) + 1} {md5} http://x/v2/20260103.export.CSV.zip",
        f"{len(content)} 0000 http://x/v2/20260104.export.CSV.zip",
        f"{len(content)} {md5} http://x/v2/20260105.export.CSV.zip",
    ]
    man = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    urls = M.manifest_filter(man)
    assert [r.line_no for r in urls.orderBy("line_no").collect()] == [1, 2, 7, 8, 9]
    assert M.manifest_count(urls, 3).first() == (5, 3)
    arcs = spark.createDataFrame([(f"file:/d/{n}", len(content), content) for n in
                                  ["20260101.export.CSV.zip", "20260103.export.CSV.zip", "20260104.export.CSV.zip"]],
                                 "path string, length bigint, content binary")
    status = {r.line_no: r.status for r in M.checksum_check(man, arcs).collect()}
    assert status == {1: "ok", 2: "ok", 7: "size_mismatch", 8: "checksum_mismatch", 9: "missing"}
    names = {r.line_no: r.name for r in M.url_names(urls).collect()}
    assert names[1] == "20260101.export.CSV.zip"
