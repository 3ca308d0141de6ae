"""Cut documents into token pieces and pack the pieces into training sequences by best fit decreasing.

Best fit treats pieces of equal length alike, so the plan is made on the number of pieces per length: longest first,
each into the open sequence it fills best, found in a segment tree over the free space.  The plan's size depends on
the sequence length and not on the corpus; every piece then finds its place by its rank among those of its length.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipecheck.llm.batches import release_memory, slices
from swipecheck.session import materialize

_CACHED_WORDS = 200_000
#: Each distinct word of a slice is looked up once, so larger ones save time and take more memory.
_SLICE_BYTES = 8 << 20
_LOW_BITS = (1 << 33) - 1


#: Lower-case words of Latin letters only, which the tokenizer's pre-processing leaves whole and unchanged.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: Closing punctuation that never joins the letters before it.
_TAIL = ",.;:!?*&$%#"
#: Byte-level vocabularies write each byte as a printable character: bytes that are not printable follow from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder:
    """Token ids of single words as little-endian unsigned 32-bit numbers, keeping the words met first."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word; words of letters are looked up without their case and closing punctuation."""
        parts = []
        for word in words:
            stem = word.rstrip(_TAIL)
            plain = stem.lower()
            parts.append((plain, word[len(stem) :]) if _PLAIN.fullmatch(plain) else (word, ""))
        ids = self._encode_new({part for pair in parts for part in pair} - self.known.keys())
        found = [(ids.get(a) or self.known.get(a, b"")) + (ids.get(b) or self.known.get(b, b"")) for a, b in parts]
        self.known.update(islice(ids.items(), max(0, _CACHED_WORDS - len(self.known))))
        return found

    def _encode_new(self, words: set[str], block: int = 2000) -> dict[str, bytes]:
        merge, ids, others = self.tokenizer.model.tokenize, {}, []
        for word in words:
            if _PLAIN.fullmatch(word):
                symbols = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                ids[word] = array("I", [token.id for token in merge(symbols)]).tobytes()
            else:
                others.append(word)
        for at in range(0, len(others), block):
            some = others[at : at + block]
            for word, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                ids[word] = array("I", encoding.ids).tobytes()
        return ids


_encoder = lru_cache(maxsize=1)(WordEncoder)


def token_ids(texts: pa.Array, tokenizer_path: str, end_id: int = 0) -> Iterator[bytes]:
    """Token ids of each text and a closing ``end_id``, as little-endian unsigned 32-bit numbers.

    The tokenizer must be a byte-level one that ignores case, drops white space, and merges runs of letters and runs
    of punctuation each on their own.  Each distinct word of ``texts`` is then encoded once.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    table = _encoder(tokenizer_path).encode(coded.dictionary.to_pylist())
    codes, bounds = coded.indices.to_numpy(), pc.list_value_length(words).to_numpy().cumsum()
    end, start = np.array([end_id], "<u4").tobytes(), 0
    for stop in bounds.tolist():
        yield b"".join([*map(table.__getitem__, codes[start:stop].tolist()), end])
        start = stop


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``; null is empty) and cut each document into pieces of ``length`` tokens.

    Only the last piece of a document may be shorter.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  ``tokenizer_path`` must be
    readable on every executor.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=_SLICE_BYTES):
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), token_ids(part.column("text"), tokenizer_path, end_id)):
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    cut = ids[at : at + 4 * length]
                    rows.append((doc, piece, at // 4, len(cut) // 4, cut))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            pa.default_memory_pool().release_unused()
        release_memory()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


class FreeSpace:
    """Segment tree over amounts of free space; finds the least amount in use that is at least a given one."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def set(self, amount: int, used: bool) -> None:
        node = amount + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def at_least(self, amount: int) -> int | None:
        node = amount + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing plan for ``counts`` pieces of each length from 1 to ``capacity``.

    Each step ``(length, rank, sequence, each, offset)`` puts the pieces of that length from that rank on into
    consecutive sequences, ``each`` per sequence, from ``offset`` in each.
    """
    space, open_runs = FreeSpace(capacity), defaultdict(deque)
    steps, sequences = [], 0

    def leave(first: int, number: int, free: int) -> None:
        if free and number:
            open_runs[free].append((first, number))
            space.set(free, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = space.at_least(length)
            if free is None:
                free, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            else:
                first, number = open_runs[free].popleft()
                if not open_runs[free]:
                    space.set(free, False)
            each = free // length
            steps.append((length, rank, first, each, capacity - free))
            full = min(number, left // each)
            rest = left - full * each if full < number else 0
            leave(first, full, free - each * length)
            if rest:
                leave(first + full, 1, free - rest * length)
            leave(first + full + bool(rest), number - full - bool(rest), free)
            rank += full * each + rest
            left -= full * each + rest
    return steps


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and its ``offset`` there, in as few sequences as best fit finds.

    ``pieces`` has a ``length`` from 1 to ``capacity``; rows outside that range get nulls.  Sequences have no gaps and
    hold at most ``capacity`` tokens.  The rows are stored first, which fixes their order for ranking.
    """
    stored = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    stored = stored.withColumn("_part", F.shiftright("_row", 33))
    fits = F.col("length").between(1, capacity)
    per_part = materialize(stored.where(fits).groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "lengths")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    ranked = stored.withColumn("_local", local).join(offsets, ["length", "_part"], "left")
    steps = np.array(sorted(plan_best_fit(counts, capacity)), np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast(steps)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        steps = plan.value
        key = steps[:, 0] * (1 << 48) + steps[:, 1]
        step = steps[np.searchsorted(key, length.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1]
        ahead = rank.to_numpy() - step[:, 1]
        return pd.DataFrame({"sequence_id": step[:, 2] + ahead // step[:, 3], "offset": step[:, 4] + ahead % step[:, 3] * length.to_numpy()})

    rank = F.col("_before") + F.col("_local") - 1
    placed = ranked.where(fits).withColumn("_place", place("length", rank)).select(*pieces.columns, "_place.*")
    others = stored.where(~fits | F.col("length").isNull())
    return placed.unionByName(others.select(*pieces.columns), allowMissingColumns=True)
