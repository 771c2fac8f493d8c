"""Language identification as mixture inference.

A text is a mixture of languages. Every word has a likelihood in each language, from trigrams
of bytes counted in labelled texts. Expectation-maximisation estimates the proportions of the
languages in a text, and of the sets of its likeliest languages the one with the best
penalised likelihood is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import IN_WORD, LOWER, blocks, portions, row_numbers, row_sums, utf8, word_spans

#: Hashed trigrams are counted in this many buckets for each language.
BUCKETS = 1 << 16


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram around each byte; bytes outside words count as spaces."""
    code = np.full(len(data) + 2, 32, np.uint32)
    code[1:-1] = np.where(IN_WORD[data], LOWER[data], 32)
    key = (code[:-2] << np.uint32(16)) | (code[1:-1] << np.uint32(8)) | code[2:]
    return (key * np.uint32(2654435761)) >> np.uint32(16)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang) to (lang, bucket, n), once per task."""
    counts: dict[str, np.ndarray] = {}
    for batch in portions(batches):
        data, offsets = utf8(batch["text"])
        langs = batch["lang"].to_pylist()
        for row, part, at in blocks(data, offsets):
            grams = trigram_buckets(part)
            for k in range(len(at) - 1):
                seen = grams[at[k]:at[k + 1]][IN_WORD[part[at[k]:at[k + 1]]]]
                counts.setdefault(langs[row + k], np.zeros(BUCKETS, np.int64))
                np.add.at(counts[langs[row + k]], seen, 1)
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used.astype(np.int32), "n": n[used]})


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """(languages, log-likelihood of each trigram bucket in each language) from all rows of (text, lang).

    The driver gets at most 65,536 sums for each language. Rows without text or lang teach nothing.
    """
    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count_trigrams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    counts = np.full((len(names), BUCKETS), 0.5)
    counts[np.searchsorted(names, rows["lang"]) if names else [], rows["bucket"]] += rows["n"]
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(likelihood: np.ndarray, offsets: np.ndarray, rounds: int = 12, penalty: float = 2.0) -> np.ndarray:
    """Each row's language proportions, from the likelihood (words x languages) of its words.

    Languages outside the set with the best penalised likelihood get 0; rows without words are all 0.
    """
    rows, langs = len(offsets) - 1, likelihood.shape[1]
    row, words = row_numbers(offsets), np.maximum(np.diff(offsets), 1)[:, None]

    def estimate(share: np.ndarray, rounds: int) -> np.ndarray:
        for _ in range(rounds):
            part = share[row] * likelihood
            share = row_sums(part / part.sum(axis=1, keepdims=True), offsets) / words
        return share

    share = estimate(np.full((rows, langs), 1 / langs), rounds)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(rows, -np.inf), share
    for size in range(1, langs + 1):
        among = np.where(rank < size, np.maximum(share, 1e-6), 0.0)
        among /= among.sum(axis=1, keepdims=True)
        fit = row_sums(np.log((among[row] * likelihood).sum(axis=1)), offsets) - penalty * (size - 1) * np.log(words[:, 0] + 1)
        better = fit > best
        if not better.any():
            break
        best, chosen = np.where(better, fit, best), np.where(better[:, None], among, chosen)
    return np.where(np.diff(offsets)[:, None] > 0, chosen, 0.0)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id") -> DataFrame:
    """Per document: the key, ``lang_pred``, ``score`` (the language's share of the text) and ``languages``.

    ``languages`` maps every language of the chosen set to its share. Texts that are null or have
    no letter are ``und`` with score 0, as is every text if the model knows no language. Ties go to the first
    language in code point order.
    """
    names, table = model

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = utf8(batch["text"])
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            shares = np.zeros((len(batch), max(len(names), 1)))
            for row, likelihood, at in _word_likelihoods(data, offsets, table) if names else ():
                shares[row:row + len(at) - 1] = mixture(likelihood, at)
            known = lettered & (shares.sum(axis=1) > 0)
            top = shares.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch[key], pa.array([names[k] if ok else "und" for k, ok in zip(top, known)], pa.string()),
                pa.array(np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)),
                pa.array([[(names[k], float(s[k])) for k in np.flatnonzero(s)] if ok else [] for s, ok in zip(shares, known)],
                         pa.map_(pa.string(), pa.float64()))], names=[key, "lang_pred", "score", "languages"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(judge, f"`{key}` {kind}, lang_pred string, score double, languages map<string,double>")


def _word_likelihoods(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word likelihoods relative to the likeliest language, word offsets) of whole rows."""
    held: list[np.ndarray] = []
    last = -1
    for row, part, at in blocks(data, offsets):
        if held and row != last:
            joined = np.concatenate(held)
            yield last, joined, np.array([0, len(joined)])
            held = []
        starts, ends, before = word_spans(part, at)
        grams = trigram_buckets(part)
        sums = np.zeros((len(part) + 1, len(table)))
        for k, values in enumerate(table):
            np.cumsum(values[grams], dtype=np.float64, out=sums[1:, k])
        logs = sums[ends] - sums[starts]
        likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30.0)) if len(logs) else logs
        if len(at) == 2:
            held.append(likelihood)  # perhaps part of a long row
            last = row
        else:
            yield row, likelihood, before
    if held:
        joined = np.concatenate(held)
        yield last, joined, np.array([0, len(joined)])
