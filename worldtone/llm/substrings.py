"""Exact duplicate substrings by a distributed, sparse suffix array.

All suffixes of a corpus are far too many to sort. Each string of ``LENGTH`` bytes picks one of
its positions, the one where a gram of ``GRAM`` bytes has the smallest hash, so equal strings
pick the same one. Only the suffixes at picked positions are sorted: sampled splitters
range-partition them by leading tokens (the gram, then all text of the strings that picked
it), buckets sort locally by multikey quicksort, and neighbours are compared, also across
bucket boundaries. Where grams match but the longer texts don't, a repeat begins or ends;
there every single string is compared in a second sort of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import document_key, join_ids, staged, with_notes
from .text_arrays import BLOCK, SpanHashes, portions, row_numbers, utf8

LENGTH, GRAM = 200, 100
#: Grams that a string of LENGTH bytes holds, which is also the most strings that one position can serve.
GRAMS = LENGTH - GRAM + 1
#: ``at`` holds the first start of a run of strings times this, plus the number of further starts.
RUN = 256

ROWS = "lead long, full long, key long, at long"


def text_parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """(first row, bytes, offsets, bytes of the row before) of up to a block; parts of a longer row overlap by what a run needs."""
    size, row, rows = BLOCK - 2 * LENGTH - RUN, 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        lo, hi = int(offsets[row]), int(offsets[end])
        if hi - lo <= size:
            yield row, data[lo:hi], offsets[row:end + 1] - lo, 0
        else:
            for start in range(lo, hi, size):
                part = data[start:min(start + size + LENGTH - 1, hi)]
                yield row, part, np.array([0, len(part)]), start - lo
        row = end


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to a row per picked position: hashes of its gram and of all strings that picked it, and their run."""
    for batch in portions(batches):
        keys = batch["key"].to_numpy()
        for row, part, at, skipped in text_parts(*utf8(batch["text"])):
            if len(part) < LENGTH:
                continue
            starts = np.arange(len(part) - LENGTH + 1)
            owner = np.searchsorted(at, starts, "right") - 1
            grams = SpanHashes(part, seed=1)
            value = grams.of(np.arange(len(part) - GRAM + 1), np.arange(GRAM, len(part) + 1))
            # The position in the low bits, reversed: of equal grams the last one is picked.
            least = (value & ~np.uint64(BLOCK - 1)) | (np.uint64(BLOCK - 1) - np.arange(len(value), dtype=np.uint64))
            width = 1
            while 2 * width <= GRAMS:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            least = np.minimum(least[:len(starts)], least[GRAMS - width:][:len(starts)])
            picked = BLOCK - 1 - (least & np.uint64(BLOCK - 1)).astype(np.int64)
            whole = np.flatnonzero(starts + LENGTH <= at[owner + 1])
            if not len(whole):
                continue
            new = np.append(True, (np.diff(picked[whole]) != 0) | (np.diff(whole) != 1))
            first = whole[new]
            last = whole[np.append(np.flatnonzero(new)[1:] - 1, len(whole) - 1)]
            full = SpanHashes(part, seed=2).of(first, last + LENGTH)
            yield pa.RecordBatch.from_arrays([
                pa.array(value[picked[first]].view(np.int64)), pa.array(full.view(np.int64)), pa.array(keys[row + owner[first]]),
                pa.array((first - at[owner[first]] + skipped) * RUN + last - first)], names=["lead", "full", "key", "at"])


def multikey_quicksort(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by ``keys[0]``, then ``keys[1]``, and so on.

    Rows are parted into less than, equal to and greater than a pivot; only the equal ones go on
    to the next key. Short parts are sorted by NumPy.
    """
    order, parts = np.arange(len(keys[0])), [(0, len(keys[0]), 0)]
    while parts:
        lo, hi, depth = parts.pop()
        if hi - lo < 2 or depth == len(keys):
            continue
        rows = order[lo:hi]
        if hi - lo <= 1 << 14:
            order[lo:hi] = rows[np.lexsort([key[rows] for key in keys[:depth:-1]] + [keys[depth][rows]])]
            continue
        values = keys[depth][rows]
        some = np.sort(values[::max(1, len(values) // 99)])
        pivot = some[len(some) // 2]
        less, more = values < pivot, values > pivot
        order[lo:hi] = np.concatenate([rows[less], rows[~(less | more)], rows[more]])
        a, b = lo + int(less.sum()), hi - int(more.sum())
        parts += [(lo, a, depth), (a, b, depth + 1), (b, hi, depth)]
    return order


def compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and compare neighbours; its first and last row come once more, for the comparison across buckets."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    keys = [np.concatenate([b[name].to_numpy() for b in held]) for name in ("lead", "full", "key", "at")]
    del held
    order = multikey_quicksort(keys)
    lead, full, key, at = (k[order] for k in keys)
    lead_same, full_same = lead[1:] == lead[:-1], full[1:] == full[:-1]

    def either(pairs: np.ndarray) -> np.ndarray:
        return np.append(pairs, False) | np.append(False, pairs)

    same, edge = either(lead_same & full_same), either(lead_same & ~full_same)
    rows = np.append(np.flatnonzero(same | edge), [0, len(order) - 1])
    outer = np.arange(len(rows)) >= len(rows) - 2
    for lo in range(0, len(rows), 1 << 16):
        k = rows[lo:lo + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (lead[k], full[k], key[k], at[k], same[k], edge[k], outer[lo:lo + (1 << 16)])],
                                         names=["lead", "full", "key", "at", "same", "edge", "outer"])


def matches(rows: DataFrame) -> DataFrame:
    """(key, at, same, edge) of the rows with an equal row (``same``) or a neighbour that is equal only in ``lead`` (``edge``)."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = staged(rows.repartitionByRange(buckets, "lead", "full", "key", "at")
                      .mapInArrow(compare_bucket, f"{ROWS}, same boolean, edge boolean, outer boolean"), "matches")
    order = Window.orderBy("lead", "full", "key", "at")  # two rows per bucket

    def beside(same_full: bool):
        near = [(F.col("lead") == f("lead").over(order)) & ((F.col("full") == f("full").over(order)) == F.lit(same_full)) for f in (F.lag, F.lead)]
        return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

    # The first and last row of one bucket may be compared with each other here, which is true as well or costs a second look.
    outer = compared.where("outer").dropDuplicates(["lead", "full", "key", "at"]).withColumns({"same": beside(True), "edge": beside(False)})
    return compared.where("not outer").union(outer).where("same or edge").select("key", "at", "same", "edge")


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, runs) to a row per string of the runs, with two hashes of the string."""
    for batch in portions(batches):
        keys, runs = batch["key"].to_numpy(), batch["runs"]
        run_at = np.append(0, np.cumsum(runs.value_lengths().to_numpy()))
        values, of_row = runs.flatten().to_numpy(), row_numbers(run_at)
        lo, more = np.divmod(values, RUN)
        starts = np.repeat(lo - np.cumsum(more + 1) + more + 1, more + 1) + np.arange((more + 1).sum())
        of_row = np.repeat(of_row, more + 1)
        for row, part, at, skipped in text_parts(*utf8(batch["text"])):
            mine = (of_row >= row) & (of_row < row + len(at) - 1)
            if len(at) == 2:
                mine &= (starts >= skipped) & (starts < skipped + BLOCK - 2 * LENGTH - RUN)
            begin, owner = starts[mine] - skipped, of_row[mine]
            begin = begin + at[owner - row]
            if len(begin):
                lead, full = (SpanHashes(part, seed=seed).of(begin, begin + LENGTH).view(np.int64) for seed in (3, 4))
                yield pa.RecordBatch.from_arrays([pa.array(lead), pa.array(full), pa.array(keys[owner]), pa.array(starts[mine] * RUN)],
                                                 names=["lead", "full", "key", "at"])


def cut(text: bytes, runs: np.ndarray) -> tuple[int, int, bytes]:
    """(bytes removed, removed spans, the rest) of a text whose strings of the runs go."""
    lo, more = np.divmod(np.sort(runs), RUN)
    hi = np.maximum.accumulate(lo + more + LENGTH)
    new = np.append(True, lo[1:] > hi[:-1])
    starts, ends = lo[new], hi[np.append(np.flatnonzero(new)[1:] - 1, len(hi) - 1)]
    kept = b"".join(text[a:b] for a, b in zip(np.append(0, ends), np.append(starts, len(text))))
    return int((ends - starts).sum()), len(starts), kept


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, runs in zip(batch["text"], batch["runs"]):
            text = (text.as_py() or "").encode()
            removed, spans, kept = cut(text, runs.values.to_numpy()) if runs.is_valid and len(runs.values) else (0, 0, text)
            out.append((len(text), removed, spans, kept))
        columns = [pa.array(column, kind) for column, kind in zip(list(zip(*out)) or [[]] * 4, [pa.int64()] * 3 + [pa.binary()])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of 200 bytes covers which also starts anywhere else, in any text.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes, joined (characters may be cut in two). Matches are judged on the input and never cross texts. Null texts are
    empty; repeated rows lose all that is 200 bytes or longer.
    """
    keyed = docs.select("doc_id", "text", document_key(docs).alias("key"))
    first = staged(matches(keyed.select("key", "text").mapInArrow(suffixes, ROWS)), "runs")
    edges = staged(first.where("edge").groupBy("key").agg(F.collect_set("at").alias("runs")), "edges")
    strings = (join_ids(keyed.select("key", "text"), edges, "left_semi", "key").join(edges.hint("shuffle_merge"), "key").mapInArrow(single_strings, ROWS))
    second = matches(strings)
    found = staged(first.where("same").union(second.where("same")).groupBy("key").agg(F.collect_list("at").alias("runs")), "repeats")
    return with_notes(keyed, found, "key").select("doc_id", "text", "runs").mapInArrow(
        cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
