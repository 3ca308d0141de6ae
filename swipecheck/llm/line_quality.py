"""Quality rules with a line labeller: which lines of a document are content and which are boilerplate.

A linear-chain conditional random field weighs each line's features and how labels follow each other; Viterbi decoding
finds the best labels of all lines together.  A document is kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipecheck.llm.batches import map_texts
from swipecheck.llm.text_features import NAMES, text_features
from swipecheck.llm.word_hashes import mix

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW = 8


class LineModel(NamedTuple):
    """Label 1 is content.  ``line`` weighs a line's features and a constant, ``follow[a, b]`` label b after label a."""

    line: np.ndarray
    follow: np.ndarray


def _emissions(lines: list[str]) -> np.ndarray:
    return np.array([[*text_features(line), 1.0] for line in lines])


def viterbi(scores: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Best labels for a chain: ``scores`` are those of label 1 over label 0 for each line."""
    zero, one, came = 0.0, float(scores[0]), []
    (aa, ab), (ba, bb) = follow.tolist()
    for score in scores[1:].tolist():
        came.append((zero + aa < one + ba, zero + ab < one + bb))
        zero, one = max(zero + aa, one + ba), score + max(zero + ab, one + bb)
    labels = [int(one > zero)]
    for origin in reversed(came):
        labels.append(int(origin[labels[-1]]))
    return np.array(labels[::-1])


def train_line_model(documents: list[tuple[str, int]], steps: int = 300, rate: float = 0.5, segment: int = 32) -> LineModel:
    """Fit the field on texts labelled 1 (good) or 0 by gradient ascent on the likelihood of line labels.

    Only documents are labelled.  All lines of a good one count as content; those of a bad one as boilerplate, unless a
    first model that sees single lines is sure of the opposite.  Chains are cut into runs of ``segment`` lines.
    """
    chains = [(_emissions(lines), label) for text, label in documents if (lines := [l for l in text.split("\n") if l.strip()])]
    chains = [(rows[at : at + segment], label) for rows, label in chains for at in range(0, len(rows), segment)]
    size = len(NAMES) + 1
    if len({label for _, label in chains}) < 2:
        return LineModel(np.eye(size)[-1], np.zeros((2, 2)))
    sizes = np.array([len(rows) for rows, _ in chains])
    x, good = np.concatenate([rows for rows, _ in chains]), np.array([label for _, label in chains])
    real = np.arange(sizes.max()) < sizes[:, None]
    from_bad, line = np.repeat(good == 0, sizes), np.zeros(size)
    for _ in range(steps):
        line += rate * 4 * (~from_bad - 1 / (1 + np.exp(-(x @ line)))) @ x / len(x)
    content = ~from_bad | (x @ line > 1)
    y, scores = np.zeros(real.shape, bool), np.zeros(real.shape)
    y[real] = content
    follow = np.zeros((2, 2))
    pairs = real[:, 1:] & real[:, :-1]
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        scores[real] = x @ line
        marginal, expected = _expectations(scores, follow, real, pairs)
        line += rate * 4 * (content - marginal[real]) @ x / len(x)
        follow += rate * ((seen - expected) / max(1, pairs.sum()) - 1e-3 * follow)
    return LineModel(line, follow)


def _expectations(scores: np.ndarray, follow: np.ndarray, real: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains: chance of label 1 per line, and expected number of each label pair."""
    length = scores.shape[1]
    local = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead, behind = local.copy(), np.zeros_like(local)
    for i in range(1, length):
        step = np.logaddexp(ahead[:, i - 1, :1] + follow[0], ahead[:, i - 1, 1:] + follow[1]) + local[:, i]
        ahead[:, i] = np.where(real[:, i, None], step, ahead[:, i])
    for i in range(length - 2, -1, -1):
        after = behind[:, i + 1] + local[:, i + 1]
        step = np.logaddexp(after[:, :1] + follow[:, 0], after[:, 1:] + follow[:, 1])
        behind[:, i] = np.where(real[:, i + 1, None], step, 0)
    both = ahead + behind
    total = np.logaddexp(both[..., 0], both[..., 1])
    joint = ahead[:, :-1, :, None] + follow + (local + behind)[:, 1:, None, :] - total[:, :-1, None, None]
    return np.exp(both[..., 1] - total), (np.exp(np.minimum(joint, 0)) * pairs[..., None, None]).sum(axis=(0, 1))


def content_share(text: str, model: LineModel) -> float:
    """Share of a text's words in lines labelled as content; 0 for a text without words."""
    lines = [line for line in text.split("\n") if line.strip()]
    if not lines:
        return 0.0
    words = np.array([len(line.split()) for line in lines])
    return float(words @ viterbi(_emissions(lines) @ model.line, model.follow) / words.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbol characters, and words in 8-word windows that occur twice or more."""
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    letters = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    real = letters[codes] > 0 if len(codes) else np.empty(0, bool)
    codes, text = codes[real], text[real]
    counts = {"n_words": np.bincount(text, minlength=len(split)), "word_chars": np.bincount(text, letters[codes], len(split)).astype(np.int64)}
    symbols = [int(_SYMBOL[np.frombuffer(t.as_buffer() or b"", np.uint8)].sum()) for t in texts]
    counts["n_symbols"] = np.array(symbols, np.int64)
    repeated = np.zeros(len(codes) + 1, np.int64)
    starts = np.flatnonzero(text[: 1 - _WINDOW] == text[_WINDOW - 1 :]) if len(codes) >= _WINDOW else np.empty(0, np.int64)
    if len(starts):
        value = mix(text[starts].astype(np.uint64) + np.uint64(1))
        for i in range(_WINDOW):
            value = mix(value + codes[starts + i].astype(np.uint64) + np.uint64(1))
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        twice = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        np.add.at(repeated, twice, 1)
        np.add.at(repeated, twice + _WINDOW, -1)
    covered = np.cumsum(repeated)[:-1] > 0
    counts["n_repeat_words"] = np.bincount(text[covered], minlength=len(split))
    return counts


def apply_quality_rules(docs: DataFrame, labels: DataFrame, min_content: float = 0.5, training_texts: int = 3000) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``; a null text has no words).

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed`` (under 20 words, or over 30 % of them in repeated 8-word windows), ``content_share`` and ``kept``:
    the base rules hold and at least ``min_content`` of the words are in content lines.  The labeller learns from about
    ``training_texts`` texts with a ``quality`` in ``labels`` (``doc_id``, ``quality``), picked by a hash of their id.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, training_texts / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = docs.where("text is not null").join(picked, "doc_id").select("text", "label")
    model = train_line_model([(row["text"], row["label"]) for row in examples.collect()])

    def run(batch: pa.RecordBatch) -> dict:
        texts = [t.as_py() or "" for t in batch.column("text")]
        return {
            "doc_id": batch.column("doc_id"),
            **word_counts(batch.column("text")),
            "n_dup_lines": np.array([repeated_lines(text) for text in texts], np.int64),
            "content_share": np.array([content_share(text, model) for text in texts], float),
        }

    names = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_dup_lines")
    schema = ", ".join(["doc_id bigint", *(f"{name} bigint" for name in names), "content_share double"])
    counted = map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), run, schema)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("content_share") >= min_content)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "content_share"
    )
