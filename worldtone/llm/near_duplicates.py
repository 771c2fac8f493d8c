"""Near-duplicate documents by consistent weighted sampling.

A text is its set of five-word shingles, weighted by TF-IDF. Improved consistent weighted
sampling draws samples of this set such that two texts draw the same one with a probability
equal to their weighted Jaccard similarity. Texts that share a band of samples are compared
exactly, and groups are the connected components of the pairs that are similar enough.

Every pair of different texts that share a band is compared. Where only few texts share one, their pairs are
rows. The texts of a crowded band are dealt to blocks; a task compares two blocks by a matrix product and
returns a spanning forest of their links and the number of links of each text, so rows don't grow with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import join_ids, sized, staged
from .text_arrays import distinct, mix, portions, row_numbers, shingle_hashes, word_hashes

SHINGLE = 5
#: Texts with a similarity of 0.8 share one of 12 bands of 3 samples with a probability of 0.9998.
BANDS, BAND_SAMPLES = 12, 3
SAMPLES = BANDS * BAND_SAMPLES
#: Document frequencies are counted in this many hashed buckets.
FREQUENCY_BUCKETS = 1 << 17
#: Shingles found in up to this share of all documents weigh 1, more common ones less. The smoothing
#: documents hold nothing, so that few documents don't make their own words look common.
COMMON, SMOOTHING = 0.25, 1000
#: Up to so many texts of a band are compared in pairs of rows, more in blocks of about so many texts and bytes.
FEW, BLOCK_TEXTS, BLOCK_BYTES = 16, 1024, 32 << 20
#: Columns of a block's matrix that are multiplied at once.
BLOCK_COLUMNS = 2048
#: Rows of the table of random numbers; a shingle takes the row of its hash.
DRAWS = 1 << 15


def shingle_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(48-bit hashes, ascending in each row; term frequencies; row offsets) of the distinct shingles."""
    hashes, at = shingle_hashes(*word_hashes(column), SHINGLE)
    keys = (row_numbers(at).astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    keys, tf = np.unique(keys, return_counts=True)
    rows = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), tf, rows


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(16)) % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per bucket of shingles, once per task; bucket -1 counts all documents."""
    counts, total = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
    for batch in portions(batches):
        hashes, _, at = shingle_counts(batch["text"])
        counts += np.bincount(distinct(row_numbers(at) * FREQUENCY_BUCKETS + bucket_of(hashes)) % FREQUENCY_BUCKETS, minlength=FREQUENCY_BUCKETS)
        total += len(batch)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": np.append(used, -1), "n": np.append(counts[used], total)})


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each bucket, scaled to 1 for all but common shingles."""
    counts = docs.select("text").mapInArrow(count_documents, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    rows = dict(counts.agg(F.max(F.when(F.col("bucket") < 0, F.col("n"))).alias("n")).select(F.lit(-1), F.coalesce("n", F.lit(0))).collect())
    total = rows[-1] + SMOOTHING
    weights = np.ones(FREQUENCY_BUCKETS, np.float32)
    for bucket, n in counts.where((F.col("bucket") >= 0) & (F.col("n") > COMMON * total)).collect():
        weights[bucket] = np.log(total / n) / np.log(1 / COMMON)
    return weights


@lru_cache(maxsize=1)
def random_numbers() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """r, log(c) and beta of consistent weighted sampling, and log(a) for weight 1, by draw and sample."""
    rng = np.random.default_rng(2010)
    r, c, beta = rng.gamma(2, 1, (DRAWS, SAMPLES)), rng.gamma(2, 1, (DRAWS, SAMPLES)), rng.random((DRAWS, SAMPLES))
    r, c, beta = (x.astype(np.float32) for x in (r, np.log(c), beta))
    return r, c, beta, c + r * beta - r


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """(rows, SAMPLES) consistent samples of the weighted sets; every row must have an element."""
    r, log_c, beta, log_a = random_numbers()
    draw = (hashes & np.uint64(DRAWS - 1)).astype(np.int64)
    value = log_a[draw]
    other = np.flatnonzero(weights != 1)
    if len(other):
        k = draw[other]
        steps = np.floor(np.log(weights[other])[:, None] / r[k] + beta[k])
        value[other] = log_c[k] - r[k] * (steps - beta[k]) - r[k]
    lowest = np.minimum.reduceat(value, at[:-1], axis=0)
    row = row_numbers(at)
    element, sample = np.nonzero(value == lowest[row])
    chosen = np.zeros(lowest.shape, np.uint64)
    chosen[row[element[::-1]], sample[::-1]] = hashes[element[::-1]]  # of elements that share a draw, the first stays
    return mix(chosen ^ (lowest.view(np.uint32).astype(np.uint64) << np.uint64(32)))


def sign(weights: np.ndarray):
    """Texts to (doc_id, node, bands); ``node`` is equal for equal weighted sets, null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, tf, at = shingle_counts(batch["text"])
            weight = tf * weights[bucket_of(hashes)]
            node = np.zeros(len(batch), np.uint64)
            full = np.flatnonzero(np.diff(at))
            if len(full):
                node[full] = np.add.reduceat(mix(hashes + np.uint64(1)) * tf.astype(np.uint64), at[full])
            bands = np.zeros((len(batch), BANDS), np.uint64)
            lo = 0
            while lo < len(full):  # about 100,000 shingles at once
                hi = max(lo + 1, int(np.searchsorted(at[full], at[full[lo]] + 100_000)))
                rows = full[lo:hi]
                span = slice(at[rows[0]], at[rows[-1] + 1])
                samples = weighted_samples(hashes[span], weight[span], np.append(at[rows], at[rows[-1] + 1]) - at[rows[0]])
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
                for k in range(BAND_SAMPLES):
                    key = mix(key * np.uint64(31) + samples[:, k::BAND_SAMPLES])
                bands[rows] = key
                lo = hi
            empty = np.diff(at) == 0
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(mix(node).view(np.int64), mask=empty), lists], names=["doc_id", "node", "bands"])
    return run


def weighted_sets(weights: np.ndarray):
    """Texts to (doc_id, set, total): 32-bit shingle hashes in ascending order, then their weights; and the weights' sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hashes, tf, at = shingle_counts(batch["text"])
            short, weight = (hashes >> np.uint64(16)).astype(np.uint32), (tf * weights[bucket_of(hashes)]).astype(np.float32)
            packed = [short[a:b].tobytes() + weight[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            totals = [float(weight[a:b].sum(dtype=float)) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary()), pa.array(totals, pa.float64())], names=["doc_id", "set", "total"])
    return run


def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, set) to one row (hash, node, weight) per element."""
    for batch in portions(batches, "set"):
        packed = [s.as_py() for s in batch["set"]]
        size = [len(s) // 8 for s in packed]
        hashes = np.frombuffer(b"".join(s[:len(s) // 2] for s in packed), np.int32)
        weight = np.frombuffer(b"".join(s[len(s) // 2:] for s in packed), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.repeat(batch["node"].to_numpy(), size)), pa.array(weight)], names=["hash", "node", "weight"])


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed sets."""
    (x, wx), (y, wy) = (((np.frombuffer(s, np.uint32, len(s) // 8)), np.frombuffer(s, np.float32, -1, len(s) // 2)) for s in (a, b))
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    both = y[at] == x
    shared = np.minimum(wx[both], wy[at[both]]).sum(dtype=float)
    return shared / (wx.sum(dtype=float) + wy.sum(dtype=float) - shared)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [similarity(a.as_py(), b.as_py()) for a, b in zip(batch["set_a"], batch["set_b"])]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(values, pa.float64())], names=["a", "b", "similarity"])


def set_elements(sets: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, weight) of all elements of packed sets."""
    size = [len(s) // 8 for s in sets]
    hashes = np.frombuffer(b"".join(s[:len(s) // 2] for s in sets), np.uint32)
    return np.repeat(np.arange(len(sets)), size), hashes, np.frombuffer(b"".join(s[len(s) // 2:] for s in sets), np.float32)


def shared_weights(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """(left, right) sums of the lesser weights of the elements that two sets share.

    An element's weight is cut into steps at the weights it has in any set. Each step is a column, so that
    a lesser weight is the sum of the steps that both sets have, and the sums are one matrix product.
    """
    row, hashes, weight = (np.concatenate(x) for x in zip(set_elements(left), set_elements(right)))
    is_left = np.arange(len(row)) < sum(len(s) // 8 for s in left)
    shared = np.intersect1d(hashes[is_left], hashes[~is_left])
    kept = np.isin(hashes, shared)
    row, hashes, weight, is_left = row[kept], hashes[kept], weight[kept], is_left[kept]
    steps, step = np.unique((hashes.astype(np.uint64) << np.uint64(32)) | weight.view(np.uint32), return_inverse=True)
    heights = (steps & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.float32).astype(float)
    owner = steps >> np.uint64(32)
    first = np.searchsorted(owner, owner)
    rise = heights - np.where(first == np.arange(len(steps)), 0.0, np.roll(heights, 1))
    out = np.zeros((len(left), len(right)))
    order = np.argsort(step, kind="stable")
    row, step, is_left, lowest = row[order], step[order], is_left[order], first[step[order]]
    for lo in range(0, len(steps), BLOCK_COLUMNS):
        hi = min(lo + BLOCK_COLUMNS, len(steps))
        x, y = np.zeros((len(left), hi - lo)), np.zeros((len(right), hi - lo))
        for matrix, side in ((x, is_left), (y, ~is_left)):
            at = np.flatnonzero(side & (step >= lo) & (lowest < hi))
            start = np.maximum(lowest[at], lo)
            n = np.minimum(step[at] + 1, hi) - start
            column = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)
            matrix[np.repeat(row[at], n), column - lo] = 1
        out += (x * rise[lo:hi]) @ y.T
    return out


def share_earlier(left: list[np.ndarray], right: list[np.ndarray], key: int) -> np.ndarray:
    """(left, right) whether two texts share a crowded band whose key is below ``key``: their pair belongs there."""
    earlier = [[k[k < key] for k in side] for side in (left, right)]
    known = np.intersect1d(*[np.concatenate(side) for side in earlier])
    x, y = (np.zeros((len(side), len(known)), np.float32) for side in earlier)
    for matrix, side in zip((x, y), earlier):
        for i, keys in enumerate(side):
            matrix[i, np.searchsorted(known, keys[np.isin(keys, known)])] = 1
    return x @ y.T > 0


def spanning_forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what the symmetric matrix ``linked`` connects."""
    new, edges = linked.any(axis=1), []
    for start in np.flatnonzero(new):
        todo = [start] if new[start] else []
        new[start] = False
        while todo:
            node = todo.pop()
            found = np.flatnonzero(linked[node] & new)
            new[found] = False
            edges += [(node, other) for other in found]
            todo += found.tolist()
    return edges


def compare_blocks(least: float):
    """The texts of one or two blocks of a band to links (``a``, ``b``, 0) that connect the similar ones, and (``a``, ``a``, number of links)."""
    def run(rows: pa.Table) -> pa.Table:
        part, node, total = (rows[c].to_numpy() for c in ("part", "node", "total"))
        sets, bands = rows["set"].to_pylist(), [np.array(k, np.int64) for k in rows["crowded"].to_pylist()]
        one = rows["i"][0].as_py() == rows["j"][0].as_py()
        left = np.flatnonzero(part == rows["i"][0].as_py())
        right = left if one else np.flatnonzero(part == rows["j"][0].as_py())
        shared = shared_weights(*[[sets[k] for k in side] for side in (left, right)])
        similar = shared / (total[left][:, None] + total[right] - shared) >= least
        similar &= ~share_earlier(*[[bands[k] for k in side] for side in (left, right)], rows["key"][0].as_py())
        linked = np.zeros((len(node), len(node)), bool)
        linked[np.ix_(left, right)] = similar
        linked |= linked.T
        np.fill_diagonal(linked, False)
        edges, n = np.array(spanning_forest(linked), np.int64).reshape(-1, 2), linked.sum(axis=1)
        some = np.flatnonzero(n)
        return pa.table({"a": np.append(node[edges[:, 0]], node[some]), "b": np.append(node[edges[:, 1]], node[some]),
                         "n": np.append(np.zeros(len(edges), np.int64), n[some])})
    return run


def text_sets(docs: DataFrame, signed: DataFrame, nodes: DataFrame, weights: np.ndarray) -> DataFrame:
    """(``node``, ``set``, ``total``, ``crowded``) of ``nodes``: the weighted set of one of the texts of each."""
    holders = staged(signed.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(nodes, "node"), "holders")
    sets = (join_ids(docs.select("doc_id", "text"), holders, "left_semi").mapInArrow(weighted_sets(weights), "doc_id long, set binary, total double")
            .join(holders, "doc_id").select("node", "set", "total", "crowded"))
    return staged(sets.dropDuplicates(["node"]), "sets")


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose exact weighted Jaccard similarity is at least ``least``; those that share a crowded band are left to it."""
    both = pairs
    for x in ("a", "b"):
        both = both.join(sets.select(F.col("node").alias(x), F.col("set").alias(f"set_{x}"), F.col("crowded").alias(f"crowded_{x}")), x)
    both = both.where(~F.arrays_overlap("crowded_a", "crowded_b")).select("a", "b", "set_a", "set_b")
    return both.mapInArrow(compare, "a long, b long, similarity double").where(F.col("similarity") >= least).select("a", "b")


def crowd_links(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links and numbers of links, as ``compare_blocks`` returns them, of the texts (``key``, ``node``) of crowded bands."""
    crowds = staged(members.join(sets, "node"), "crowds")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("set")) / BLOCK_BYTES))
    parts = staged(crowds.groupBy("key").agg(parts.cast("int").alias("parts")), "parts")
    dealt = crowds.join(sized(parts), "key").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = dealt.select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node", "set", "total", "crowded")
    return staged(blocks.groupBy("key", "i", "j").applyInArrow(compare_blocks(least), "a long, b long, n long"), "crowd_links")


def link_texts(docs: DataFrame, signed: DataFrame, weights: np.ndarray, least: float) -> tuple[DataFrame, DataFrame]:
    """(links ``a``, ``b`` that connect all similar texts that share a band, number of all such links ``n_links`` of each ``node``)."""
    nodes = signed.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    bands = staged(nodes.select("node", F.explode("bands").alias("key")), "bands")
    sizes = staged(bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "band_sizes")
    members = staged(bands.join(sized(sizes), "key"), "shared_bands")
    crowded = F.col("n") > FEW
    sets = text_sets(docs, signed, members.groupBy("node").agg(F.collect_list(F.when(crowded, F.col("key"))).alias("crowded")), weights)
    few = members.where(~crowded)
    pairs = few.select("key", F.col("node").alias("a")).join(few.select("key", F.col("node").alias("b")), "key").where("a < b")
    links = staged(similar_pairs(staged(pairs.select("a", "b").distinct(), "pairs"), sets, least), "similar")
    counts = links.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).alias("n"))
    if not sizes.where(crowded).isEmpty():
        found = crowd_links(members.where(crowded).select("key", "node"), sets, least)
        links = links.union(found.where("a != b").select("a", "b"))
        counts = counts.union(found.where("a = b").select("a", "n"))
    return links, counts.groupBy("node").agg(F.sum("n").alias("n_links"))


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of all nodes of the undirected ``links`` (``a``, ``b``): the smallest node of each component.

    Each round takes the smallest root among a node's neighbours and then that root's own root,
    so the rounds needed grow with the logarithm of the longest path.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")), "links")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = staged(step.join(above, "root").select("node", "old", F.least("root", "above").alias("root")), "roots")
        roots = new.select("node", "root")
        if new.where("old != root").isEmpty():
            return roots


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest doc_id of its class) and ``n_links``.

    ``n_links`` counts the different texts that its text is similar to. Copies share a class without links. Texts without words (null, empty, only signs) are classes of their own;
    texts of fewer than five words are one shingle. Rows with a null id follow their text's class.
    """
    weights = shingle_weights(docs)
    signed = staged(docs.select("doc_id", "text").mapInArrow(sign(weights), "doc_id long, node long, bands array<long>"), "signed")
    links, degree = link_texts(docs, signed, weights, least)
    roots = components(links)
    linked = staged(roots.join(degree, "node"), "linked")
    rooted = staged(signed.select("doc_id", "node").join(linked, "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "rooted")
    classes = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")).where("n > 1")
    classes = staged(classes, "classes")  # so that the join can split the rows of a large class
    return rooted.join(classes, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")
