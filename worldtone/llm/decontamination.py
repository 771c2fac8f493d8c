"""Benchmark decontamination: find the training passages that hold test items.

The test items form an inverted index with BM25 impacts. Every passage of every training text
is a query. As in block-max WAND, items are grouped in small blocks with the greatest impact of
each term in each block; only where these bounds add up to the threshold are items scored.
All items above the threshold are then verified by the overlap of their question and answer
with the text around the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import sized, staged
from .text_arrays import distinct, portions, row_numbers, shingle_hashes, word_hashes

#: Passages have two strides of words and start at every stride.
STRIDE = 64
#: Items and words of one index (a longer item has an index of its own), and items of one of its blocks.
INDEX_ITEMS, INDEX_WORDS, BLOCK_ITEMS = 512, 1 << 15, 8
#: Indexes that one scan of the texts carries to all tasks: up to about 10 MB each.
SCAN_INDEXES = 16
#: BM25's usual saturation and length weights.
K1, B = 1.2, 0.75


def split_item(text: str) -> tuple[str, str]:
    """(question, answer): the answer follows the last question mark or else line break; items without both parts are all question."""
    text = text.strip()
    for mark in ("?", "\n"):
        question, _, answer = text.rpartition(mark)
        if len(question.split()) >= 5 and len(answer.split()) >= 3:
            return question, answer
    return text, ""


class Item(NamedTuple):
    """A test item with its different words (hashes) and the number of items that hold each."""

    item_id: int
    text: str
    words: list[int]
    holders: list[int]


class Benchmark(NamedTuple):
    """What the score of an item depends on beside its own words: the number of all items and their mean length in words."""

    items: int
    mean_length: float


def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the items' word hashes, in order, as lists."""
    for batch in batches:
        words, at = word_hashes(batch["text"])
        yield batch.append_column("words", pa.LargeListArray.from_arrays(at, words.view(np.int64)).cast(pa.list_(pa.int64())))


def with_holders(benchmark: DataFrame) -> tuple[DataFrame, Benchmark]:
    """The items that are not blank, as rows of ``Item``, and figures of them all. Words are counted over all items."""
    items = benchmark.select(F.col("item_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")).where("trim(text) != ''")
    items = staged(items.mapInArrow(hash_items, "item_id long, text string, row long, words array<long>"), "items")
    count, mean = items.agg(F.count("*"), F.coalesce(F.avg(F.size("words")), F.lit(0.0))).first()
    words = items.select("row", F.explode(F.array_distinct("words")).alias("word"))
    holders = sized(staged(words.groupBy("word").agg(F.count("*").alias("holders")), "holders"))
    lists = words.join(holders, "word").groupBy("row").agg(F.collect_list(F.struct("word", "holders")).alias("terms"))
    terms = [F.coalesce(F.col(f"terms.{c}"), F.array().cast("array<long>")).alias(name) for c, name in (("word", "words"), ("holders", "holders"))]
    return staged(items.drop("words").join(lists, "row", "left").select("item_id", "text", *terms), "items"), Benchmark(count, mean)


class ItemIndex:
    """BM25 impacts of up to ``INDEX_ITEMS`` items, as shares of the score an item needs to be retrieved."""

    def __init__(self, items: list[Item], whole: Benchmark, threshold: float):
        self.ids = [item.item_id for item in items]
        words, at = word_hashes(pa.array([item.text for item in items], pa.string()))
        self.terms, term = np.unique(words, return_inverse=True)
        pairs, tf = np.unique(row_numbers(at) * len(self.terms) + term, return_counts=True)
        item, term_of = np.divmod(pairs, max(len(self.terms), 1))
        df, length = np.zeros(len(self.terms)), np.diff(at)
        for own in items:
            df[np.searchsorted(self.terms, np.array(own.words, np.int64).view(np.uint64))] = own.holders
        idf = np.log(1 + (whole.items - df + 0.5) / (df + 0.5))
        impact = idf[term_of] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / max(whole.mean_length, 1)))
        best = np.bincount(item, impact, len(items)) * np.minimum(1, 2 * STRIDE / np.maximum(length, 1))  # a passage may hold part of a long item
        blocks = -(-len(items) // BLOCK_ITEMS)
        used, place = np.unique(term_of * blocks + item // BLOCK_ITEMS, return_inverse=True)
        self.share = np.zeros((len(used) + 1, BLOCK_ITEMS), np.float32)  # row 0: blocks without the term
        self.share[place + 1, item % BLOCK_ITEMS] = impact / (threshold * best[item])
        self.bounds = self.share.max(axis=1)
        self.posting = np.zeros((len(self.terms), blocks), np.int32)
        self.posting.flat[used] = np.arange(1, len(used) + 1)
        self.length = length
        halves = [split_item(item.text) for item in items]
        self.parts = [[np.unique(shingle_hashes(*word_hashes(pa.array([part])), size)[0]) for part, size in zip(half, (5, 3))] for half in halves]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms >> np.uint64(44)] = True

    def retrieve(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(row, first word of the passage in its row, item, score) of all passages and items above the threshold."""
        strides = -(-np.diff(at) // STRIDE)
        first = np.concatenate([[0], np.cumsum(strides)])
        known = np.flatnonzero(self.maybe[words >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.terms, words[known]), len(self.terms) - 1)
        hit = self.terms[term] == words[known]
        known, term = known[hit], term[hit]
        row = np.searchsorted(at, known, "right") - 1
        stride = first[row] + (known - at[row]) // STRIDE
        earlier = stride > first[row]  # a stride is the first half of its own passage and the second half of the one before
        passage, term = np.divmod(distinct(np.concatenate([stride, stride[earlier] - 1]) * len(self.terms) + np.concatenate([term, term[earlier]])), len(self.terms))
        passages = distinct(passage)
        start = np.searchsorted(passage, passages)
        if not len(passages):
            return
        size = np.diff(start, append=len(term))
        hopeful = np.add.reduceat(self.bounds[self.posting[term]], start, axis=0) >= 0.999
        for block in np.flatnonzero(hopeful.any(axis=0)):
            chosen = np.flatnonzero(hopeful[:, block])
            ends = np.cumsum(size[chosen])
            own = np.arange(ends[-1]) + np.repeat(start[chosen] - ends + size[chosen], size[chosen])
            scores = np.add.reduceat(self.share[self.posting[term[own], block]], ends - size[chosen], axis=0)
            for k, item in np.argwhere(scores >= 1):
                here = int(passages[chosen[k]])
                owner = int(np.searchsorted(first, here, "right")) - 1
                yield owner, (here - int(first[owner])) * STRIDE, int(block) * BLOCK_ITEMS + int(item), float(scores[k, item])

    def overlaps(self, words: np.ndarray, item: int) -> list[float]:
        """The shares of the question's runs of five words and the answer's runs of three that ``words`` holds."""
        at = np.array([0, len(words)])
        return [float(np.isin(part, shingle_hashes(words, at, size)[0]).mean()) if len(part) else 1.0 for part, size in zip(self.parts[item], (5, 3))]


def item_indexes(items: Iterator[Item], whole: Benchmark, threshold: float) -> Iterator[ItemIndex]:
    """Indexes of consecutive items, each of a bounded size."""
    held: list[Item] = []
    words = 0
    for item in items:
        size = len(item.text.split())
        if held and (len(held) == INDEX_ITEMS or words + size > INDEX_WORDS):
            yield ItemIndex(held, whole, threshold)
            held, words = [], 0
        held.append(item)
        words += size
    if held:
        yield ItemIndex(held, whole, threshold)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, least_overlap: float = 0.5) -> DataFrame:
    """One row per document and test item that it holds.

    Columns: ``doc_id``, ``item_id``, ``first_word`` (of the best passage that holds it), ``score`` (BM25, 1 is the
    threshold: half of what the item itself would score), ``question_overlap`` and
    ``answer_overlap`` (both at least ``least_overlap``). Null and empty texts and items match
    nothing; repeated items and documents each match. Scores depend on how many of all items hold a word, not on the
    items' order. One scan of the documents takes up to
    ``SCAN_INDEXES`` indexes, about 8,000 items; a larger benchmark takes more scans.
    """
    def leaks_of(indexes: tuple[ItemIndex, ...]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches):
                words, at = word_hashes(batch["text"])
                ids, found = batch["doc_id"].to_pylist(), []
                for index in indexes:
                    best: dict[tuple[int, int], tuple] = {}  # of the passages that pass: one with the same words in another order may score as high
                    for row, start, item, score in index.retrieve(words, at):
                        if (row, item) in best and score <= best[row, item][1]:
                            continue
                        margin = int(index.length[item])
                        around = words[max(at[row], at[row] + start - margin):min(at[row + 1], at[row] + start + 2 * STRIDE + margin)]
                        overlap = index.overlaps(around, item)
                        if min(overlap) >= least_overlap:
                            best[row, item] = (start, score, *overlap)
                    found += [(ids[row], index.ids[item], *passage) for (row, item), passage in best.items()]
                columns = list(zip(*found)) or [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()] * 3)], names=LEAK_COLUMNS)
        return search

    schema = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"
    texts = docs.select("doc_id", "text")
    items, whole = with_holders(benchmark)
    scans = batched(item_indexes((Item(*row) for row in items.toLocalIterator()), whole, threshold), SCAN_INDEXES)
    if whole.items <= INDEX_ITEMS:
        return texts.mapInArrow(leaks_of(next(scans, ())), schema)
    # Each scan is run and written before the next one's indexes are built, so the driver holds one scan's indexes.
    return reduce(DataFrame.union, [staged(texts.mapInArrow(leaks_of(indexes), schema), "leaks") for indexes in scans])


LEAK_COLUMNS = ["doc_id", "item_id", "first_word", "score", "question_overlap", "answer_overlap"]
