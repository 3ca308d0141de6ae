"""Near-duplicate detection on SimHash fingerprints by meeting in the middle.

Two fingerprints at most ``2 * half`` bits apart have a common variant at most ``half`` bits from each.  Every
fingerprint therefore emits all variants within half the distance, and those that meet on a variant are linked.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.llm.batches import map_texts
from swipecheck.llm.components import connected_components
from swipecheck.session import materialize

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8, dtype=np.int64) * 256
_BLOCK = 1 << 18


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is 1 if it is set in over half of the shingles' XXH64 values.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer than ``width`` words has
    one shingle, the whole sequence; one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(width)] if len(words) > width else [[b" ".join(words)]]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)) if len(columns) > 1 else columns[0], repeat(seed))
    counts, total = np.zeros((8, 8), np.int64), 0
    while len(block := np.fromiter(islice(hashes, _BLOCK), np.uint64)):
        places = block.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
        total += len(block)
    return int.from_bytes(np.packbits(2 * counts.ravel() > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (the 64 bits as a signed bigint) and ``key`` (a hash of id and text) of each document."""

    def run(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": values.view(np.int64), "key": batch.column("key")}

    keyed = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id", "text").alias("key"))
    return map_texts(keyed, run, "doc_id bigint, fingerprint bigint, key bigint")


def _flips(bits: int, most: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``most`` of them set, as signed 64-bit numbers."""
    masks = [sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _variants(prints: DataFrame, column: str, flips: list[int]) -> DataFrame:
    """One row per fingerprint and mask in ``flips``, with the masked ``column`` as ``variant``."""
    masks = F.explode(F.lit(flips).cast("array<bigint>")).alias("mask")
    return prints.select("*", masks).select("fingerprint", F.col(column).bitwiseXOR(F.col("mask")).alias("variant"))


def _half_variants(prints: DataFrame, max_distance: int) -> DataFrame:
    """Variants of the 32-bit halves on which any two fingerprints within ``max_distance`` bits meet.

    Of the two pairs of halves, one differs in at most half the bits, so a few dozen variants do for each fingerprint.
    """
    halves = F.array(F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF) + F.lit(1 << 32))
    return _variants(prints.select("fingerprint", F.explode(halves).alias("half")), "half", _flips(32, (max_distance // 2 + 1) // 2))


def links(prints: DataFrame, max_distance: int = 4, few: int = 8) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints at most ``max_distance`` (even) bits apart.

    Fingerprints first meet on variants of their halves.  Up to ``few`` on one variant are compared with each other.
    Where more meet, as in large groups of copies, each emits all variants of its whole fingerprint.  Those on one
    whole variant lie within ``max_distance`` of each other, so linking each to the next connects them all without listing
    their pairs.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: half of it is the reach of each side")
    # A fingerprint is small and its variants are many, so they are dealt out by number and not by size.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    halves = _half_variants(prints.select("fingerprint").repartition(tasks, "fingerprint").distinct(), max_distance)
    sizes = halves.groupBy("variant").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Spark estimates the variants as no larger than the fingerprints and would broadcast them.
    met = materialize(halves.join(sizes.hint("merge"), "variant"), "met-fingerprints")
    one = met.where(F.col("n") <= few).select("variant", F.col("fingerprint").alias("a"))
    compared = one.join(one.withColumnRenamed("a", "b"), "variant").where("a > b").select("a", "b")
    crowded = met.where(F.col("n") > few).select("fingerprint").repartition(tasks, "fingerprint").distinct()
    whole = _variants(crowded, "fingerprint", _flips(64, max_distance // 2))
    previous = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    chained = whole.select(F.col("fingerprint").alias("a"), previous.alias("b")).where("b is not null")
    return compared.unionByName(chained).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct()


def _grouped(docs: DataFrame, width: int, max_distance: int) -> DataFrame:
    """The rows of :func:`fingerprints` with ``root``, equal within each group, and ``component_id``."""
    prints = materialize(fingerprints(docs, width), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.select("fingerprint", "root").join(groups, "root"), "fingerprint")


def near_duplicates(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` reachable over links of at most ``max_distance`` differing bits.
    Texts without words share fingerprint 0 and are linked like any others.  Rows with a null ``doc_id`` are grouped
    but never name a group; ``component_id`` is null where no row of the group has an id.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _grouped(docs, width, max_distance).select("doc_id", digits, "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: the one with the smallest ``doc_id``.

    Rows without an id stay only where their whole group has none.  Of repeated rows one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    chosen = materialize(_grouped(docs, width, max_distance).groupBy("root").agg(first).select("first.key"), "representatives")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key")).join(chosen, "key", "left_semi")
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("number", number).where("number = 1").select("row.*")
