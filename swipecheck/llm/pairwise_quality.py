"""Quality scores learned from preferences between documents (Bradley-Terry).

The chance that one document is preferred to another is the logistic function of the difference of their scores, which
are linear in the documents' features.  Learning on differences needs no absolute scale; the cut between good and bad is
then set at a quantile of the scores.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipecheck.llm.batches import map_texts
from swipecheck.llm.text_features import text_features

#: Score at the cut between good and bad documents.
CUT = 0.3


def learn_preferences(better: np.ndarray, worse: np.ndarray, steps: int = 2000, penalty: float = 1e-4) -> np.ndarray:
    """Feature weights that minimise the logistic loss on the differences ``better - worse``, row by row."""
    difference = better - worse
    weights = previous = np.zeros(difference.shape[1])
    rate = 4.0 / max(1e-9, np.linalg.norm(difference, 2) ** 2 / len(difference))
    for step in range(steps):
        at = weights + step / (step + 3) * (weights - previous)
        lost = 1 / (1 + np.exp((difference @ at).clip(-30, 30)))
        previous, weights = weights, at + rate * (difference.T @ lost / len(difference) - penalty * at)
    return weights


def train(features: np.ndarray, labels: np.ndarray, pairs: int = 50_000, seed: int = 0) -> tuple[np.ndarray, float, float]:
    """Weights, cut and spread of the scores, from documents labelled 1 (good) or 0.

    Each pair prefers a random good document to a random bad one.  The cut leaves the labelled share of good
    documents above it.  Without both labels all scores are equal, on the side of the label there is.
    """
    good, bad = features[labels == 1], features[labels == 0]
    if not len(good) or not len(bad):
        return np.zeros(features.shape[1]), 0.0 if len(good) else 1.0, 1.0
    pick = np.random.default_rng(seed)
    weights = learn_preferences(good[pick.integers(len(good), size=pairs)], bad[pick.integers(len(bad), size=pairs)])
    scores = features @ weights
    return weights, float(np.quantile(scores, len(bad) / len(features))), float(scores.std() or 1.0)


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, training_texts: int = 20_000) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``score`` from 0 to 1, :data:`CUT` or more if good.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); ``usable`` is a condition on ``doc_id`` for labels that may be
    learned from.  About ``training_texts`` of them, picked by a hash of their id, are used.  Null, empty and blank
    texts share one score.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable if usable is not None else F.lit(True)).select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, training_texts / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def describe(batch: pa.RecordBatch) -> dict:
        features = [text_features(t.as_py() or "") for t in batch.column("text")]
        return {"label": batch.column("label"), "features": pa.array(features, pa.list_(pa.float64()))}

    examples = map_texts(docs.select("doc_id", "text").join(picked, "doc_id").select("text", "label"), describe, "label int, features array<double>").toPandas()
    features = np.stack(examples["features"]) if len(examples) else np.zeros((0, len(text_features(""))))
    weights, cut, spread = train(features, examples["label"].to_numpy())

    def run(batch: pa.RecordBatch) -> dict:
        above = np.array([text_features(t.as_py() or "") @ weights - cut for t in batch.column("text")]) / spread
        score = 1 / (1 + np.exp(-(4 * above + log(CUT / (1 - CUT))).clip(-30, 30)))
        return {"doc_id": batch.column("doc_id"), "score": np.where(above >= 0, np.maximum(score, CUT), score)}

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, score double")
