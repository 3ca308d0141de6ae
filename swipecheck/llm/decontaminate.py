"""Find benchmark passages in training documents with spaced seeds.

A spaced seed hashes some words of a window and ignores the others, so a window still matches when ignored words were
replaced.  Hits only nominate places: around each, document and benchmark item are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipecheck.llm.batches import map_texts
from swipecheck.llm.word_hashes import mix, word_hashes
from swipecheck.session import materialize

#: Five words (1) count in each seed; 0 marks an ignored word.  The seed without gaps finds runs between replaced neighbours.
SEEDS = ("1101011", "1011101", "11111")
#: Size of the screening bitmap: two megabytes, whatever the size of the benchmark.
SCREEN_BITS = 24


def seed_hashes(words: np.ndarray, bounds: np.ndarray, seeds: tuple[str, ...] = SEEDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows under all seeds, and the position of each window's first word in ``words``."""
    hashes, places = [], []
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for number, seed in enumerate(seeds):
        windows = len(words) - len(seed) + 1
        if windows < 1:
            continue
        value = np.full(windows, number + 1, np.uint64)
        for i, counts in enumerate(seed):
            if counts == "1":
                value = mix(value + words[i : i + windows])
        at = np.flatnonzero(text[:windows] == text[len(seed) - 1 :])
        hashes.append(value[at])
        places.append(at)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def _seeds_of(texts: DataFrame, seeds: tuple[str, ...], screen=None) -> DataFrame:
    """One row per window of ``texts`` (``key``, ``text``) that passes the screen: ``key``, ``place``, ``seed``."""

    def run(batch: pa.RecordBatch) -> dict:
        words, bounds = word_hashes(batch.column("text"))
        hashes, places = seed_hashes(words, bounds, seeds)
        if screen is not None:
            slot = hashes >> np.uint64(64 - SCREEN_BITS)
            passed = (screen.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
            hashes, places = hashes[passed], places[passed]
        row = np.searchsorted(bounds, places, side="right") - 1
        return {"key": batch.column("key").take(pa.array(row)), "place": places - bounds[row], "seed": hashes.view(np.int64)}

    return map_texts(texts.select("key", "text"), run, "key bigint, place bigint, seed bigint")


def _screen(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for the leading bits of every seed hash."""
    slot = F.shiftrightunsigned("seed", 64 - SCREEN_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = seeds.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (SCREEN_BITS - 6), np.uint64)
    bitmap[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int, window: int) -> tuple[float, int]:
    """Highest share of equal words over all runs of ``window`` words with the item laid at ``shift``, and its start."""
    low, high = max(0, shift), min(len(doc), shift + len(item))
    size = min(window, len(item))
    if high - low < size:
        return 0.0, low
    equal = np.cumsum(np.concatenate([[0], doc[low:high] == item[low - shift : high - shift]]))
    runs = equal[size:] - equal[:-size]
    return float(runs.max() / size), low + int(runs.argmax())


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, similarity: float = 0.8, seeds: tuple[str, ...] = SEEDS) -> DataFrame:
    """Documents that share a run of ``window`` words with a benchmark item, up to replaced words.

    ``docs`` has ``key`` (unique per text) and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns one row
    per pair: ``key``, ``item_id``, ``similarity`` (share of equal words in the best run) and ``word`` (where it starts,
    from 0).  Words are compared without case and punctuation.  Items shorter than ``window`` must match as a whole;
    items shorter than all seeds cannot be told from chance and match nothing, like null and empty texts.  Equal items are
    reported once, under the smallest id; items without an id count too and are reported with a null ``item_id``.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").cast("bigint").alias("item_id")).withColumn("key", F.xxhash64("text"))
    item_seeds = materialize(_seeds_of(items, seeds), "benchmark-seeds")
    screen = docs.sparkSession.sparkContext.broadcast(_screen(item_seeds))
    hits = _seeds_of(docs, seeds, screen)
    met = hits.join(item_seeds.select(F.col("key").alias("item"), F.col("place").alias("item_place"), "seed"), "seed")
    laid = met.select("key", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    texts = items.select(F.col("key").alias("item"), "item_id", F.col("text").alias("item_text"))
    places = laid.groupBy("key", "item").agg(F.collect_set("shift").alias("shifts")).join(texts, "item")
    pairs = materialize(places, "benchmark-hits").join(docs.select("key", "text"), "key")

    def verify(batch: pa.RecordBatch) -> dict:
        words, bounds = word_hashes(batch.column("text"))
        item_words, item_bounds = word_hashes(batch.column("item_text"))
        best = []
        for i, shifts in enumerate(batch.column("shifts").to_pylist()):
            doc, item = words[bounds[i] : bounds[i + 1]], item_words[item_bounds[i] : item_bounds[i + 1]]
            best.append(max(best_overlap(doc, item, shift, window) for shift in shifts))
        return {
            "key": batch.column("key"),
            "item_id": batch.column("item_id"),
            "similarity": pa.array([b[0] for b in best], pa.float64()),
            "word": pa.array([b[1] for b in best], pa.int64()),
        }

    found = map_texts(pairs, verify, "key bigint, item_id bigint, similarity double, word bigint")
    return found.where(F.col("similarity") >= similarity)


def with_text_key(docs: DataFrame) -> DataFrame:
    """``row`` (all columns as a struct), ``text`` and ``key``, which is equal for rows with the same id and text."""
    return docs.select(F.struct("*").alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; see :func:`contaminated` for what counts."""
    keyed = with_text_key(docs)
    found = materialize(contaminated(keyed, benchmark, **options).select("key").distinct(), "contaminated")
    return keyed.join(found, "key", "left_anti").select("row.*")
