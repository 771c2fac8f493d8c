"""Each operator against a brute-force version, a round trip or held-out accuracy, over real and odd tables."""

import base64
import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from worldtone.llm import decontamination, fingerprints, language, lines, mixing, near_duplicates, queries, sharding, substrings, url_filter, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WHITE = " \t\n\x0b\x0c\r"
#: Odd rows, made up for the tests: nulls, no letters, short and long texts, repeated rows.
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "\n \n12", "en", "a", 5), (4, "one two", "en", None, 7),
       (5, "word " * 30000, "en", "b", 150000), (6, "x" * 1_500_000, "en", "b", 1500000), (7, "one two", "en", "a", 7),
       (8, "Ünï " * 60, "de", "a", 240), (8, "Ünï " * 60, "de", "a", 240), (None, "no id here at all", "en", "a", 17)]


@pytest.fixture(scope="module", params=["sf", "odd table", "odd rows", "empty"])
def docs(request, spark, sf001, odd):
    if request.param in ("sf", "odd table"):
        return spark.read.parquet(f"{sf001 if request.param == 'sf' else odd}/documents.parquet")
    return spark.createDataFrame(ODD if request.param == "odd rows" else [], DOCS)


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is not None, x) for x in r))


def test_repeated_substrings(docs):
    texts = [(i, t.encode()) for i, t in rows_of(docs)]
    seen = Counter(t[p:p + 200] for _, t in texts if len(t) < 1_000_000 for p in range(len(t) - 199))
    want = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, np.int64)
        if len(t) >= 1_000_000:
            gone[0], gone[-1] = 1, -1  # one letter all through
        else:
            for p in (p for p in range(len(t) - 199) if seen[t[p:p + 200]] > 1):
                gone[p] += 1
                gone[p + 200] -= 1
        mask = np.cumsum(gone)[:-1] > 0
        want.append((i, len(t), int(mask.sum()), int((np.diff(mask.astype(int), prepend=0) == 1).sum()), np.frombuffer(t, np.uint8)[~mask].tobytes()))
    got = substrings.remove_repeats(docs).collect()
    assert ordered(got) == ordered(want)


def test_frequent_lines(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip(WHITE).translate(lower)

    count = Counter(k for _, t in set(rows_of(docs)) for k in {key(x) for x in t.split("\n")})
    want = []
    for i, t in rows_of(docs):
        kept = [x for x in t.split("\n") if not key(x) or count[key(x)] < 10]
        want.append((i, t.count("\n") + 1, t.count("\n") + 1 - len(kept), "\n".join(kept)))
    assert ordered(lines.drop_frequent_lines(docs).collect()) == ordered(want)


def test_first_line_stays(spark):
    docs = spark.createDataFrame([(2, "b\na"), (1, "A \nc\na"), (3, "a")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in lines.drop_frequent_lines(docs, 2, 1, keep_first=True).collect()}
    assert got == {1: "A \nc", 2: "b", 3: ""}


def test_texts_are_read_once_for_line_keys(spark):
    """And once more for the bitmaps. Short lines stay, however much white space surrounds them."""
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    texts = ["ABC\n x \nÉa", "\tabc\r\nX\néa", None, "", "Abc"]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 2).map(counted), "doc long, text string")
    got = {r.doc: (r.n_lines, r.n_dropped, lines.kept_text(texts[r.doc], r.keep)) for r in lines.keep_bitmaps(docs, 2, 2, keep_first=False).collect()}
    assert got == {0: (3, 1, " x \nÉa"), 1: (3, 1, "X\néa"), 2: (1, 0, ""), 3: (1, 0, ""), 4: (1, 1, "")}
    assert read.value == 2 * len(texts)


def test_archives_round_trip(spark, odd, tmp_path):
    made = [(None, None, "same"), (1, "http://a/\r\nb", "same"), (1, "http://a", "other"), (2, None, "same"), (3, "x", None), (4, "x", ""),
            (5, "big", "ä\n\r\n" * 700_000), (6, "trap", "WARC/1.1\r\n\r\nWARC-Type: x\r\n\r\n")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").union(spark.read.parquet(f"{odd}/pages.parquet"))
    warc.write_archives(pages, str(tmp_path / "w"))
    chunks = warc.read_chunks(spark, str(tmp_path / "w")).collect()
    bodies, first = defaultdict(bytes), {}
    for c in sorted(chunks, key=lambda c: c.chunk_no):
        assert len(c.data) <= warc.CHUNK
        bodies[c.record_id, c.stated_digest, c.record_type] += c.data
    for p in pages.collect():
        body = (p.html or "").encode()
        if p.page_id is not None:
            first[body] = min(first.get(body, p.page_id), p.page_id)
    ends = Counter((c.record_id, c.record_type, c.refers_to, c.stated_bytes, c.stated_digest) for c in chunks if c.last)
    want = Counter()
    for p in pages.collect():
        body = (p.html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        new = first[body] == p.page_id
        name = f"<urn:page:{'' if p.page_id is None else p.page_id}>"
        want[name, "response" if new else "revisit", None if new else f"<urn:page:{first[body]}>", len(body), digest] += 1
        if new and want[name, "response", None, len(body), digest] == 1 and ends[name, "response", None, len(body), digest] == 1:
            assert bodies[name, digest, "response"] == body
    assert ends == want
    assert all(c.digest_so_far == c.stated_digest for c in chunks if c.last and c.record_type == "response")


def test_leaks(spark, sf001):
    docs, items = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet")
    runs = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((r.item_id, r.text.split()) for r in items.collect())}
    want = set()
    for i, t in rows_of(docs):
        w = t.split()
        here = {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
        want |= {(i, item) for item, own in runs.items() if own and len(own & here) > len(own) / 2}
    assert want and {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == want
    odd = spark.createDataFrame(ODD, DOCS)
    assert decontamination.find_leaks(odd, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leak_behind_its_own_words_in_another_order(spark):
    item = "seven old wizards drink hot tea"
    text = " ".join(["tea old hot seven drink wizards", *(f"w{k}" for k in range(400)), item, "and leave"])
    found = decontamination.find_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.question_overlap) for r in found] == [(1, 5, 1.0)] and 406 - 128 < found[0].first_word <= 406


def test_edited_copies_join_their_original(spark):
    """Copies are 0.84 similar to the original but only about 0.7 to each other."""
    rng, words = np.random.default_rng(1), [f"w{k}" for k in range(300)]
    texts = [" ".join(words)]
    for copy in range(1000):
        edits = set(rng.choice(np.arange(5, 295, 6), 5, replace=False))
        texts.append(" ".join(f"x{copy}x{k}" if k in edits else w for k, w in enumerate(words)))
    texts += [f"other text {k}" for k in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {k: 0 if k <= 1000 else k for k in range(len(texts))}


@pytest.mark.parametrize("copies", [12, 60])
def test_all_similar_texts_are_linked(spark, monkeypatch, copies):
    """Copies with 1 to 6 edits: many are similar to some of the others only, whichever shares their bands."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    rng, texts = np.random.default_rng(5), []
    for copy in range(copies):
        edits = set(rng.choice(np.arange(5, 295, 6), 1 + copy % 6, replace=False))
        texts.append([f"x{copy}x{k}" if k in edits else f"w{k}" for k in range(300)])
    sets = [{tuple(t[k:k + 5]) for k in range(296)} for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert min(links) < copies - 1
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(links))


def test_near_duplicates(docs):
    def shingles(t):
        words = "".join(c if c.isascii() and c.isalnum() or not c.isascii() else " " for c in t).translate(
            str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
        return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()

    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == docs.count()
    of = {r.doc_id: r.class_id for r in got}
    texts = {i: shingles(t) for i, t in rows_of(docs) if i is not None}
    where = defaultdict(set)
    for i, s in texts.items():
        for x in s:
            where[x].add(i)
    pairs = {(a, b) for ids in where.values() if len(ids) < 100 for a in ids for b in ids if a < b}
    for a, b in pairs:
        alike = len(texts[a] & texts[b]) / len(texts[a] | texts[b])
        if alike >= 0.82:  # repeated shingles move the weighted similarity a little
            assert of[a] == of[b]
    for i, c in ((i, c) for i, c in of.items() if i is not None):
        assert c <= i and (c == i or texts[i] & texts[c])
        assert texts[i] or c == i


def test_fingerprints(docs):
    rows = sorted(rows_of(docs), key=lambda r: (r[0] is not None, r[0]))
    if len({i for i, _ in rows}) < len(rows):
        rows = []  # the order of equal ids is only fixed by their texts' hashes
    got = fingerprints.fingerprint_edits(docs).collect()
    assert len(got) == docs.count()
    by_id = {r.doc_id: r for r in got}
    for (i, t), (j, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(t) // 2
        assert by_id[i].edited_sha256 == hashlib.sha256((t[:len(t) - half] + after[:half]).encode()).hexdigest()
        assert by_id[i].n_chars == len(t) and 0 <= by_id[i].near_next <= 1
        assert (by_id[i].near_next == 1) == (by_id[i].fingerprint == by_id[j].fingerprint)
    if len(rows) > 100:
        assert np.mean([r.near_edited > r.near_next for r in got]) > 0.8


def test_mixing(docs):
    mix = mixing.mix_sources(docs, [3, 1, 2], 1.5, 2).collect()
    assert len(mix) == 2 * docs.count()
    taken, size, target = Counter(), Counter(), {}
    for r in mix:
        taken[r.source] += r.taken
        size[r.source] = r.source_size
        target[r.source] = r.target
        assert 0 <= r.taken <= r.size
    left, weight = 1.5 * sum(size.values()), {s: [3, 1, 2][k % 3] for k, s in enumerate(sorted(size, key=lambda s: (s is None, s)))}
    full = set()
    while True:
        level = (left - sum(2 * size[s] for s in full)) / max(1, sum(w for s, w in weight.items() if s not in full))
        more = {s for s, w in weight.items() if s not in full and level * w > 2 * size[s]}
        if not more:
            break
        full |= more
    for s in size:
        assert math.isclose(target[s], 2 * size[s] if s in full else level * weight[s], abs_tol=1e-6)
        assert target[s] - 1 <= taken[s] <= target[s] + 1e-6
    offsets = sorted((r.mix_offset, r.taken) for r in mix if r.taken)
    assert all(a + n == b for (a, n), (b, _) in zip(offsets, offsets[1:]))


def test_sharding(docs):
    got = sharding.shard_records(docs, [1.0] * 24).collect()
    assert len(got) == docs.count()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_fill_by_weight(spark):
    n = dict(spark.range(30000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 2.0, 3.0]).alias("s")).groupBy("s").count().collect())
    assert all(abs(n[k] / 5000 - (k + 1)) < 0.15 for k in range(3))


def test_languages(spark, sf001):
    got = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = [r.lang == r.lang_pred for r in got.where("held_out").collect()]
    assert np.mean(held_out) > 0.97
    model = language.fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    odd = {r.doc_id: r.lang_pred for r in language.identify(spark.createDataFrame(ODD, DOCS), model).collect()}
    assert [odd[k] for k in (1, 2, 3)] == ["und"] * 3 and odd[5] != "und"
    assert {r.lang_pred for r in language.identify(spark.createDataFrame(ODD, DOCS), language.fit_languages(spark.createDataFrame([], DOCS))).collect()} == {"und"}


def test_url_filter(spark, sf001):
    rows = [(1, "http://A.Example.NET/en/x?q#f"), (2, "https://example.net/de/"), (3, "http://net"), (4, "x://badnet/"), (5, None), (6, "none"),
            (7, "http://a.org/fr/"), (7, "http://a.org/fr/"), (8, "http://example.com?/de/")]
    got = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string"), queries.URL_RULES).collect()
    assert {(r.page_id, r.host, r.path, r.rule) for r in got} == {
        (1, "a.example.net", "/en/x", "example.net/en/"), (2, "example.net", "/de/", "net/"), (3, "net", "", None), (4, "badnet", "/", None),
        (5, "", "", None), (6, "", "", None), (7, "a.org", "/fr/", "org/fr/"), (8, "example.com", "", None)}
    assert len(got) == len(rows)
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string"), queries.URL_RULES).count() == 0
    # Trees learn a plain lexical rule: long digit runs are blocked.
    urls = spark.range(2000).select(F.concat(F.lit("http://h.example/"), F.when(F.col("id") % 2 == 0, F.rpad(F.col("id").cast("string"), 12, "7")).otherwise(F.concat(F.lit("about-"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")))).alias("url"),
                                    F.lit("h.example").alias("host"), F.lit("/p").alias("path"), (1 - F.col("id") % 2).alias("blocked"))
    scored = url_filter.block_probability(urls, urls.where("crc32(cast(url as binary)) % 2 = 0"))
    assert scored.where((F.col("block_probability") >= 0.5) != (F.col("blocked") == 1)).count() == 0


def test_many_and_long_items_take_several_indexes(spark, monkeypatch):
    def words(k, n):
        return " ".join(f"w{k}x{j}" for j in range(n))

    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 3)
    monkeypatch.setattr(decontamination, "INDEX_WORDS", 100)
    monkeypatch.setattr(decontamination, "SCAN_INDEXES", 2)
    items = [(k, words(k, 150 if k % 4 == 0 else 20)) for k in range(20)]
    docs = spark.createDataFrame([(k, f"so {text} it ends") for k, text in items] + [(99, "nothing of these")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(20)]


def test_leaks_do_not_depend_on_the_order_of_the_items(spark, sf001, monkeypatch):
    docs, items = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet")
    columns = ["doc_id", "item_id", "first_word", "question_overlap", "answer_overlap"]
    whole = {tuple(r[:-1]): r.score for r in decontamination.find_leaks(docs, items).select(*columns, "score").collect()}
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 70)
    mixed = {tuple(r[:-1]): r.score for r in decontamination.find_leaks(docs, items.orderBy(F.xxhash64("text"))).select(*columns, "score").collect()}
    assert whole and mixed == pytest.approx(whole, rel=1e-5)


def test_long_payloads_are_cut_into_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT", 100)
    html = "".join(chr(97 + k % 26) for k in range(1050))
    pages = spark.createDataFrame([(1, "http://a.example/", html), (2, None, "x" * 100), (3, "http://b.example/", None)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    chunks = warc.read_chunks(spark, f"{tmp_path}/archives").collect()
    assert {(c.bytes_so_far, c.stated_bytes) for c in chunks if c.last} == {(1050, 1050), (100, 100), (0, 0)}
    assert all(c.digest_so_far == c.stated_digest for c in chunks if c.last)


def test_rows_under_one_id_are_dealt_to_many_slices(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 1000 + 1).cast("int")).alias("text"), F.lit("s").alias("source"))
    slots = sharding.shard_records(docs, [1.0, 1.0]).collect()
    assert len({r.shard for r in slots}) == 1 and sorted(r.slot for r in slots) == list(range(4000))
    mix = mixing.mix_sources(docs, [1.0], 1.5, 2).collect()
    assert len(mix) == 8000 and sum(r.taken for r in mix) == pytest.approx(1.5 * 4 * 500500, abs=1)
