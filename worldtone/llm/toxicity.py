"""Toxicity of texts by a bidirectional gated recurrent network with attention.

A word enters the network as a learnt vector of its own and the mean of learnt vectors of its pairs of
characters, so that unknown spellings are not unknown words. The network reads windows of words that
overlap by half, in both directions, and attention weighs the words of a window. A text is as toxic as
its worst window. The network is trained in NumPy on a bounded sample of labelled texts; scoring runs
over the whole of every text in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import hash_fraction, unused_name
from .text_arrays import LOWER, SpanHashes, blocks, distinct, mix, portions, row_numbers, utf8, word_spans

#: Words of a window, and from one window's start to the next.
WINDOW, STEP = 32, 16
#: Rows of the table of character-pair vectors (by hash), the width of all vectors, and that of a direction's state.
PAIRS, WIDTH, STATE = 1 << 12, 12, 12
#: Labelled texts for training, and the longest one. Longer texts are scored whole too, but not learnt from.
TRAINING_TEXTS, TRAINING_BYTES = 3000, 6000
#: A word gets a vector of its own if so many training texts have it; rarer ones are known by their spelling,
#: so that no wrong label is explained by a word that hardly any other text has.
COMMON_WORD = 3
#: Each pass picks the worst window of each text anew, then trains on these in small groups, on at least so many.
PASSES, GROUP, GROUPS, RATE = 6, 64, 70, 0.01
#: Labels can be wrong. After two passes, toxic texts whose worst window scores less than this aren't learnt from.
DOUBT = 0.1
#: Bytes of text whose words are held at once.
BLOCK = 1 << 18

Network = dict[str, np.ndarray]


def new_network(known: np.ndarray, seed: int = 1) -> Network:
    """A network before training; ``known`` are the hashes of the words with vectors of their own, ascending."""
    rng = np.random.default_rng(seed)

    def drawn(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

    return {"known": known, "words": np.zeros((len(known) + 1, WIDTH), np.float32), "pairs": drawn(PAIRS, WIDTH) * np.float32(PAIRS ** 0.5 / 4),
            "inputs": drawn(2 * WIDTH, 6 * STATE), "offsets": np.zeros(6 * STATE, np.float32), "forward": drawn(STATE, 3 * STATE),
            "backward": drawn(STATE, 3 * STATE), "attention": drawn(2 * STATE), "output": drawn(2 * STATE), "base": np.zeros(1, np.float32)}


class Words:
    """The words of a block of text: ``kind`` of each word, and per kind its hash and character pairs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, self.before = word_spans(data, offsets)
        hashes = SpanHashes(data, fold=True).of(starts, ends)
        _, first, self.kind = np.unique(hashes, return_index=True, return_inverse=True)
        self.hash = hashes[first]
        size = (ends - starts)[first]
        self.at = np.concatenate([[0], np.cumsum(size)])
        byte = np.repeat(starts[first] - self.at[:-1], size) + np.arange(self.at[-1])
        codes = LOWER[data[byte]].astype(np.uint64)
        following = np.append(codes[1:], np.uint64(0))
        following[self.at[1:] - 1] = 0  # the last character of a word has a pair of its own
        self.pair = (mix(codes * np.uint64(256) + following + np.uint64(1)) % np.uint64(PAIRS)).astype(np.int64)

    def rows(self, net: Network, kinds: np.ndarray) -> np.ndarray:
        """The rows of ``kinds`` in the table of word vectors; 0 for unknown words, whose vector is 0."""
        row = np.searchsorted(net["known"], self.hash[kinds])
        return np.where(np.append(net["known"], np.uint64(0))[row] == self.hash[kinds], row + 1, 0) * (row < len(net["known"]))

    def pairs_of(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the character pairs of ``kinds``, how many each has)."""
        size = np.diff(self.at)[kinds]
        return self.pair[np.repeat(self.at[kinds] - np.cumsum(size) + size, size) + np.arange(size.sum())], size

    def vectors(self, net: Network, kinds: np.ndarray) -> np.ndarray:
        """The inputs of ``kinds`` of words."""
        if not len(kinds):
            return np.zeros((0, 2 * WIDTH), np.float32)
        pairs, size = self.pairs_of(kinds)
        spelling = np.add.reduceat(net["pairs"][pairs], np.cumsum(size) - size, axis=0) / size[:, None].astype(np.float32)
        return np.hstack([net["words"][self.rows(net, kinds)], spelling])


def windows(before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, length) of all windows of texts with the words ``before[i]`` to ``before[i + 1]``.

    Windows start every ``STEP`` words and the last one ends with its text. A text without words has one empty window.
    """
    size = np.diff(before)
    count = 1 + np.maximum(size - WINDOW + STEP - 1, 0) // STEP
    row = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(number * STEP, np.maximum(size - WINDOW, 0)[row])
    return row, before[row] + start, np.minimum(size, WINDOW)[row]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def read_words(gates: np.ndarray, inside: np.ndarray, recurrent: np.ndarray, keep: list | None) -> np.ndarray:
    """The states of one direction, (step, window, STATE). ``gates`` are the words' inputs in reading order."""
    state = np.zeros((gates.shape[1], STATE), np.float32)
    states = np.empty((*gates.shape[:2], STATE), np.float32)
    for t in range(len(gates)):
        own = state @ recurrent
        both = sigmoid(gates[t, :, :2 * STATE] + own[:, :2 * STATE])
        update, reset = both[:, :STATE], both[:, STATE:]
        new = np.tanh(gates[t, :, 2 * STATE:] + reset * own[:, 2 * STATE:])
        if keep is not None:
            keep.append((state, update, reset, new, own[:, 2 * STATE:]))
        update = 1 - (1 - update) * inside[t]  # outside the text, the state stays
        state = new + update * (state - new)
        states[t] = state
    return states


def run_network(net: Network, gates: np.ndarray, inside: np.ndarray, kept: tuple[list, list] | None = None):
    """(logit of each window, states, attention); ``gates`` is (step, window, 6 * STATE)."""
    ways = [read_words(gates[..., :3 * STATE], inside, net["forward"], kept and kept[0]),
            read_words(gates[::-1, :, 3 * STATE:], inside[::-1], net["backward"], kept and kept[1])[::-1]]
    states = np.concatenate(ways, axis=2)
    weight = np.exp((states @ net["attention"]).clip(-30, 30)) * inside[..., 0]
    weight /= np.maximum(weight.sum(axis=0), np.float32(1e-30))
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return pooled @ net["output"] + net["base"], states, weight, pooled


def window_words(kind: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the kinds of the windows' words, 1 for steps inside the text), both with steps first; kind 0 fills the rest."""
    step = np.arange(max(int(length.max(initial=0)), 1))[:, None]
    inside = step < length
    kinds = kind[np.where(inside, start + step, 0)] if len(kind) else np.zeros(inside.shape, np.int64)
    return kinds, inside[..., None].astype(np.float32)


def window_logits(net: Network, words: Words, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    inputs = words.vectors(net, np.arange(len(words.hash))) @ net["inputs"] + net["offsets"]
    inputs = inputs if len(inputs) else net["offsets"][None]
    out = np.zeros(len(start), np.float32)
    for lo in range(0, len(start), 1024):
        part = slice(lo, lo + 1024)
        kinds, inside = window_words(words.kind, start[part], length[part])
        out[part] = run_network(net, inputs[kinds], inside)[0]
    return out


def gradients(net: Network, words: Words, start: np.ndarray, length: np.ndarray, toxic: np.ndarray) -> tuple[float, Network]:
    """Mean log loss of the windows against ``toxic`` (0 or 1), and its derivatives."""
    kinds, inside = window_words(words.kind, start, length)
    used, place = np.unique(kinds, return_inverse=True)
    used = used if len(words.hash) else used[:0]
    vectors = words.vectors(net, used)
    x = vectors[place] if len(used) else np.zeros((*kinds.shape, 2 * WIDTH), np.float32)
    kept: tuple[list, list] = ([], [])
    logit, states, weight, pooled = run_network(net, x @ net["inputs"] + net["offsets"], inside, kept)
    d_logit = (sigmoid(logit) - toxic) / np.float32(len(start))
    loss = float(np.mean(np.logaddexp(0, logit) - toxic * logit))
    out = {"output": pooled.T @ d_logit, "base": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * net["output"]
    d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    out["attention"] = np.einsum("tb,tbh->h", d_score, states)
    d_states = weight[..., None] * d_pooled + d_score[..., None] * net["attention"]
    d_gates = np.zeros((*inside.shape[:2], 6 * STATE), np.float32)
    for way, name in enumerate(("forward", "backward")):
        out[name] = np.zeros_like(net[name])
        later = np.zeros((len(start), STATE), np.float32)
        steps = range(len(inside)) if way == 0 else range(len(inside))[::-1]
        for t, (state, update, reset, new, own) in zip(reversed(steps), reversed(kept[way])):
            later = later + d_states[t, :, way * STATE:(way + 1) * STATE]
            here = later * inside[t]
            d_new = here * (1 - update) * (1 - new * new)
            d_update = here * (state - new) * update * (1 - update)
            d_reset = d_new * own * reset * (1 - reset)
            d_gates[t, :, way * 3 * STATE:(way + 1) * 3 * STATE] = np.hstack([d_update, d_reset, d_new])
            d_own = np.hstack([d_update, d_reset, d_new * reset])
            out[name] += state.T @ d_own
            later = later * (1 - inside[t]) + here * update + d_own @ net[name].T
    flat = d_gates.reshape(-1, 6 * STATE)
    out["inputs"], out["offsets"] = x.reshape(-1, 2 * WIDTH).T @ flat, flat.sum(axis=0)
    out["words"], out["pairs"] = np.zeros_like(net["words"]), np.zeros_like(net["pairs"])
    if len(used):
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, place.ravel(), flat @ net["inputs"].T)
        np.add.at(out["words"], words.rows(net, used), d_vectors[:, :WIDTH])
        out["words"][0] = 0
        pairs, size = words.pairs_of(used)
        np.add.at(out["pairs"], pairs, np.repeat(d_vectors[:, WIDTH:] / size[:, None].astype(np.float32), size, axis=0))
    return loss, out


def train_network(texts: list[str | None], toxic: np.ndarray, passes: int = PASSES) -> Network:
    """Train on the worst windows of each text and, so that the rest stays clean, one more of its windows by chance."""
    rng = np.random.default_rng(2)
    if not len(texts):
        return new_network(np.zeros(0, np.uint64))
    words = Words(*utf8(pa.array(texts, pa.string())))
    texts_with = distinct(words.kind * len(texts) + row_numbers(words.before)) // len(texts)
    net = new_network(words.hash[np.bincount(texts_with, minlength=len(words.hash)) >= COMMON_WORD])
    row, start, length = windows(words.before)
    first = np.searchsorted(row, np.arange(len(texts)))
    count = np.append(first[1:], len(row)) - first
    learnt = [name for name in net if name != "known"]
    mean, square, step = {k: np.zeros_like(net[k]) for k in learnt}, {k: np.zeros_like(net[k]) for k in learnt}, 0
    for number in range(passes):
        logits = window_logits(net, words, start, length)
        order = np.lexsort((logits, row))
        worst = order[first + count - 1] if number else first + (rng.random(len(texts)) * count).astype(int)
        if number >= 2:
            worst = worst[(toxic == 0) | (sigmoid(logits[worst]) >= DOUBT)]
        clean = np.flatnonzero((toxic == 0) & (count > 1))
        chosen = np.concatenate([worst, first[clean] + (rng.random(len(clean)) * count[clean]).astype(int)])
        chosen = np.concatenate([rng.permutation(chosen) for _ in range(1 + GROUPS * GROUP // (len(chosen) + 1))])
        for lo in range(0, len(chosen), GROUP):
            group = chosen[lo:lo + GROUP]
            _, slope = gradients(net, words, start[group], length[group], toxic[row[group]].astype(np.float32))
            step += 1
            rate = RATE * (1 - number / passes)
            for name in learnt:  # Adam
                value = net[name]
                mean[name] += np.float32(0.1) * (slope[name] - mean[name])
                square[name] += np.float32(0.001) * (slope[name] ** 2 - square[name])
                value -= np.float32(rate / (1 - 0.9 ** step)) * mean[name] / (np.sqrt(square[name] / np.float32(1 - 0.999 ** step)) + np.float32(1e-6))
    return net


def fit_toxicity(docs: DataFrame, text: str = "text", label: str = "toxic") -> Network:
    """Train on up to about ``TRAINING_TEXTS`` rows whose label is 0 or 1 and whose text has up to ``TRAINING_BYTES`` bytes.

    Rows are drawn by a hash of their text, equal texts together. Without labels every text with words scores 0.5 or so.
    """
    usable = docs.where(F.col(label).isin(0, 1) & (F.octet_length(F.coalesce(text, F.lit(""))) <= TRAINING_BYTES))
    count = usable.count()
    drawn = hash_fraction(F.col(text), F.lit("training")) * max(count, 1)
    rows = usable.where(drawn < TRAINING_TEXTS).select(text, label).limit(2 * TRAINING_TEXTS).collect()
    rows.sort(key=lambda r: (r[0] or "", r[1]))
    return train_network([r[0] for r in rows], np.array([r[1] for r in rows], np.float32))


def text_scores(net: Network, column: pa.Array) -> np.ndarray:
    """The score of each text's worst window, 0 for texts without words. Long texts come in blocks, which overlap by a window."""
    data, offsets = utf8(column)
    worst = np.full(len(column), -np.inf, np.float32)
    for row, part, at in overlapping_blocks(data, offsets):
        words = Words(part, at)
        of, start, length = windows(words.before)
        full = length > 0
        of, start, length = of[full], start[full], length[full]
        np.maximum.at(worst, row + of, window_logits(net, words, start, length))
    return sigmoid(worst.astype(np.float64))


def overlapping_blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``blocks``, but later blocks of a long row begin with the last bytes of the one before, up to a window of words."""
    last, tail = -1, data[:0]
    for row, part, at in blocks(data, offsets, BLOCK):
        if row == last:
            part = np.concatenate([tail, part])
            at = np.array([0, len(part)])
        if len(at) == 2:
            starts, _, _ = word_spans(part, at)
            last, tail = row, part[starts[-min(WINDOW - 1, len(starts))]:] if len(starts) else part[:0]
            tail = tail[-BLOCK:]
        yield row, part, at


def score_toxicity(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``toxicity`` from 0 to 1 (replaced if it is there).

    Texts without words score 0: null and empty ones, and those of signs only.
    """
    kept = [c for c in docs.columns if c not in (text, "toxicity")]
    body = unused_name(docs, "body")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, body):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(text_scores(net, batch[body]), pa.float64())], names=[*kept, "toxicity"])

    return docs.select(*kept, F.col(text).alias(body)).mapInArrow(run, docs.select(*kept).schema.add("toxicity", "double"))
