"""Toxicity scores for texts that may disguise their words.

Disguised spellings (digits and symbols for letters, stretched letters, separators between letters) are read as a
noisy channel: every such word becomes a lattice of possible characters, and a character language model of the corpus
picks the likeliest path.  A logistic regression on words and word beginnings then scores the restored text.
"""

from __future__ import annotations

import re
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipecheck.llm.batches import filter_texts, map_texts
from swipecheck.session import materialize

#: Letters that a digit or symbol may stand for.
LETTERS_MEANT = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
_SEPARATORS = ".-_*~'"
_EDGE = re.compile(r"^(?:(\W)\1{2,}|[\"'(.,;:?\[*#&%]+)+|(?:(\W)\2{2,}|[\"').,;:!?\]*#&%]+)+$")
_DISGUISED = re.compile(r"[0-9@$!|+€]|([^\W\d_])\1\1|^[^\W\d_](?:[.\-_*~'][^\W\d_])+$|\w[*~]+\w")
_LETTER = re.compile(r"[^\W\d_]")
_REPEAT = re.compile(r"(.)\1*", re.DOTALL)

#: Symbols of the language model: 0 for anything between words, 1 to 26 for a to z, 27 for parts of other letters.
_SYMBOLS = 28
_SYMBOL_OF = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256)], np.int16)
_SKIP_COST = log(0.05)


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each symbol after any two others, counted over all texts of ``docs``."""

    def run(batch: pa.RecordBatch) -> dict:
        text = "\n".join(t or "" for t in batch.column("text").to_pylist()).encode()
        symbols = _SYMBOL_OF[np.frombuffer(b"\n\n" + text + b"\n", np.uint8)]
        counts = np.bincount((symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:], minlength=_SYMBOLS**3)
        seen = np.flatnonzero(counts)
        return {"symbols": seen, "n": counts[seen]}

    found = map_texts(docs.select("text"), run, "symbols bigint, n bigint").groupBy("symbols").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(_SYMBOLS**3, 0.5)
    counts[found["symbols"].to_numpy(np.int64)] += found["n"].to_numpy(float)
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _readings(word: str) -> list[list[tuple[str, float]]]:
    """The lattice of a word: for each run of equal characters, what it may mean and at what cost."""
    lattice = []
    for run in _REPEAT.finditer(word):
        inner = run.start() > 0 and run.end() < len(word)
        char, size = run[1], len(run[0])
        if char in LETTERS_MEANT:
            choices = [(letter * min(size, 2), 0.0) for letter in LETTERS_MEANT[char]]
            lattice.append(choices if inner else [*choices, ("", _SKIP_COST)])
        elif char in _SEPARATORS:
            lattice.append([("", 0.0)])
        elif size > 2:
            lattice.append([(char, 0.0), (char * 2, 0.0)])
        else:
            lattice.append([(run[0], 0.0)])
    return lattice


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case word; a word that is not disguised only loses its punctuation."""
    word = _EDGE.sub("", word)
    if not _DISGUISED.search(word) or not _LETTER.search(word):
        return word
    paths = {(0, 0): (0.0, None)}
    for choices in _readings(word):
        best: dict = {}
        for (before, last), (score, path) in paths.items():
            for letters, cost in choices:
                a, b, total = before, last, score + cost
                for letter in letters:
                    symbol = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    total += model[a, b, symbol]
                    a, b = b, symbol
                if (a, b) not in best or total > best[a, b][0]:
                    best[a, b] = (total, (path, letters) if letters else path)
        paths = best
    path = max((score + model[a, b, 0], i, path) for i, ((a, b), (score, path)) in enumerate(paths.items()))[2]
    letters = []
    while path:
        path, last = path
        letters.append(last)
    return "".join(reversed(letters))


def _words(texts: pa.Array, model: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct restored words, and the number of the word and of the text for each word met.

    Letters standing alone one after the other are also read as one word, and as words that begin at any of them, since
    nothing shows where words end there.  Six letters are enough for all features of a word's beginning.
    """
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    text = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    coded = words.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    alone = np.array([len(w) == 1 for w in distinct], bool)[codes] if distinct else np.empty(0, bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], alone * (text + 1), [0]])))
    spelled, owner = [], []
    for start, stop in zip(edges, edges[1:]):
        if stop - start > 2 and alone[start]:
            whole = restore("".join(distinct[c] for c in codes[start:stop]), model)
            begun = [whole, *(whole[i : i + 6] for i in range(len(whole) - 3))]
            spelled += begun
            owner += [text[start]] * len(begun)
    codes = np.concatenate([codes, len(distinct) + np.arange(len(spelled))])
    return [restore(w, model) for w in distinct] + spelled, codes, np.concatenate([text, np.array(owner, np.int64)])


def _features(words: list[str]) -> np.ndarray:
    """Hashes of each word and of its first four, five and six letters."""
    forms = [words, *([w[:n] for w in words] for n in (4, 5, 6))]
    return np.stack([pd.util.hash_array(np.array(f, object), categorize=False) for f in forms], axis=1).view(np.int64)


def _pairs(texts: pa.Array, model: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; with ``wanted`` (sorted hashes), only those, as positions in it."""
    words, codes, text = _words(texts, model)
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    features = _features(words)
    if wanted is not None:
        place = np.searchsorted(wanted, features).clip(max=len(wanted) - 1)
        features = np.where(wanted[place] == features, place, -1)
        some = (features >= 0).any(axis=1)[codes]
        codes, text = codes[some], text[some]
    pairs = np.stack([np.repeat(text, features.shape[1]), features[codes].ravel()])
    pairs = pairs[:, pairs[1] >= 0] if wanted is not None else pairs
    order = np.lexsort(pairs[::-1])
    pairs = pairs[:, order]
    new = np.ones(pairs.shape[1], bool)
    new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
    return pairs[0, new], pairs[1, new]


def fit_logistic(sizes: np.ndarray, features: np.ndarray, labels: np.ndarray, width: int, steps: int = 400, strength: float = 0.3):
    """Weights and intercept of a logistic regression on sparse 0/1 features, by accelerated gradient descent.

    Each text has ``sizes`` of the ``features``, one text after the other.  Texts are worked on in blocks, so memory beside
    the features themselves stays bounded.
    """
    total, bounds = len(labels), np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.unique(np.append(np.searchsorted(bounds, np.arange(0, bounds[-1], 1 << 20)), total))
    blocks = [(slice(a, b), np.repeat(np.arange(b - a), sizes[a:b]), features[bounds[a] : bounds[b]].astype(np.int64)) for a, b in zip(cuts, cuts[1:])]

    def along(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(rows, weights[found], part.stop - part.start) for part, rows, found in blocks])

    def across(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(found, values[part][rows], width) for part, rows, found in blocks) / total

    weights, bias = np.zeros(width), log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6))
    penalty = strength / total
    direction, largest = np.ones(width), 1.0
    for _ in range(20):  # the largest curvature bounds the step
        direction = across(along(direction))
        largest = np.linalg.norm(direction)
        direction /= largest or 1.0
    rate = 4.0 / (1.2 * largest + 1.0)
    previous, previous_bias = weights, bias
    for step in range(steps):
        ahead = step / (step + 3)
        at, at_bias = weights + ahead * (weights - previous), bias + ahead * (bias - previous_bias)
        error = 1 / (1 + np.exp(-(at_bias + along(at)).clip(-30, 30))) - labels
        previous, previous_bias = weights, bias
        weights = at - rate * (across(error) + penalty * at)
        bias = at_bias - rate * error.mean()
    return weights, bias


def train(examples: DataFrame, model: np.ndarray, candidates: int = 4096, min_texts: int = 4) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the scorer on ``examples`` (``text``, ``label`` 0 or 1).

    The ``candidates`` features most typical of label 1 (at most 32,767) enter the regression.  Returns their sorted hashes,
    their weights and the intercept.  Their hits reach the driver, two bytes each, so bound the number of examples.
    """

    def count(batch: pa.RecordBatch) -> dict:
        text, feature = _pairs(batch.column("text"), model)
        label = batch.column("label").to_numpy(zero_copy_only=False)[text]
        found, place = np.unique(feature, return_inverse=True)
        return {"feature": found, "n": np.bincount(place, minlength=len(found)), "n1": np.bincount(place, label, len(found)).astype(np.int64)}

    counts = map_texts(examples, count, "feature bigint, n bigint, n1 bigint", max_bytes=1 << 20).groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n1").alias("n1"))
    totals = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("n1")).first()
    share = ((totals["n1"] or 0) + 1) / (totals["n"] + 2)
    gain = F.col("n1") * F.log((F.col("n1") + share) / (F.col("n") + 1) / share)
    top = counts.where((F.col("n1") >= min_texts) & (gain > 0)).orderBy(gain.desc(), "feature").limit(candidates).select("feature").toPandas()
    wanted = np.sort(top["feature"].to_numpy(np.int64))
    if not len(wanted):
        return np.zeros(1, np.int64), np.zeros(1), log(share / (1 - share))

    def hits(batch: pa.RecordBatch) -> dict:
        text, feature = _pairs(batch.column("text"), model, wanted)
        bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
        return {"label": batch.column("label"), "features": [feature[a:b].astype("<i2").tobytes() for a, b in zip(bounds, bounds[1:])]}

    found = map_texts(examples, hits, "label int, features binary", max_bytes=1 << 20).toPandas()
    sizes = found["features"].map(len).to_numpy() // 2
    weights, bias = fit_logistic(sizes, np.frombuffer(b"".join(found["features"]), "<i2"), found["label"].to_numpy(float), len(wanted))
    return wanted, weights, bias


class ToxicityScorer(NamedTuple):
    """A trained scorer: language model, sorted feature hashes, their weights and the intercept."""

    characters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1, higher for toxic texts; a text without any telling word gets the intercept's."""
        text, feature = _pairs(texts, self.characters, self.features)
        total = self.bias + np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-total.clip(-30, 30)))


def train_scorer(docs: DataFrame, labels: DataFrame, usable: Column | None = None, training_texts: int = 20_000) -> ToxicityScorer:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    ``usable`` is a condition on ``doc_id`` for labels that may be learned from.  About ``training_texts`` labelled texts,
    picked by a hash of their id, are used; the language model reads all of ``docs``.
    """
    characters = character_model(docs)
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable if usable is not None else F.lit(True)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    share = min(1.0, training_texts / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About ``training_texts`` ids: a bounded table, so the texts stay where they are.  The chosen ones are stored for both passes.
    examples = materialize(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label"), "examples")
    return ToxicityScorer(characters, *train(examples, characters))


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; null and empty texts count as texts without any telling word."""

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": scorer.scores(batch.column("text"))}

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, scorer: ToxicityScorer, threshold: float = 0.3) -> DataFrame:
    """``docs``, with all columns, without the texts that score ``threshold`` or more."""
    return filter_texts(docs, lambda texts: scorer.scores(texts) < threshold)
