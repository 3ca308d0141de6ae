"""Removal of sentences whose template recurs in several documents.

Lines are cut at sentence ends, so that a passage gives the same sentences whatever text surrounds it.  Sentences are
parsed down a tree of fixed depth, as log parsers do: by number of words, then by leading words, with words that hold a
digit already generalised.  At a leaf, the rest of the sentence is cut into a few equal fields and each template leaves
one of them open.  Two sentences that differ inside one field only therefore share a template.

A short sentence recurs by chance, so it is compared together with the words after it, and with those before it, up to
the least number of words.  A short line is also compared by itself: enough documents that hold it rule out chance.
"""

from __future__ import annotations

import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.llm.batches import map_texts
from swipecheck.llm.word_hashes import mix

_DIGIT = re.compile(r"\d")
_LETTER = re.compile(r"[^\W\d_]")
_END = re.compile(r"""[.!?]["')\]”’»]?[ \t]|[。！？\n]""")


def sentences(text: str) -> list[str]:
    """``text`` cut after line breaks and sentence ends; joined, the parts give the text again."""
    cuts = [0, *(m.end() for m in _END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def _general(words: list[str]) -> list[str]:
    """``words`` with a placeholder for those that hold a digit."""
    return ["<*>" if _DIGIT.search(word) else word for word in words]


def _mostly_numbers(general: list[str]) -> bool:
    return 2 * general.count("<*>") > len(general)


#: Templates of one text or slice: the text's and the sentence's number, the template's hash and whether a line is compared by itself.
_FOUND = "doc bigint, sentence int, template bigint, line boolean, known boolean, enough boolean"
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class TemplateHasher:
    """Collects the template hashes of sentences: for each field left open, one of the fixed words around it."""

    def __init__(self, leading: int = 2, fields: int = 4, min_words: int = 8):
        self.leading, self.fields, self.min_words = leading, fields, min_words
        self.open: list[tuple[int, int]] = []
        self.parts: list[int] = []
        self.whole: list[tuple[int, int, int, bool]] = []

    def add_sentence(self, text: int, number: int, sentence: str, words: list[str]) -> None:
        """Templates whose fixed words are mostly placeholders would fit any row of numbers; the exact words replace them."""
        size, lead, fields = len(words), self.leading, self.fields
        cuts = [lead + (size - lead) * i // fields for i in range(fields + 1)]
        if _DIGIT.search(sentence):
            exact, words = words, _general(words)
            if any(_mostly_numbers(words[:a] + words[b:]) for a, b in pairwise(cuts)):
                self.whole.append((text, number, xxhash.xxh64_intdigest(" ".join(exact), fields), False))
                return
        self.open.append((text, number))
        self.parts.append(xxhash.xxh64_intdigest(" ".join(words[:lead]), size))
        self.parts += [xxhash.xxh64_intdigest(" ".join(words[a:b])) for a, b in pairwise(cuts)]

    def add_text(self, text: int, content: str) -> None:
        """All sentences of a text; short ones with the words beside them, and short lines by themselves as well."""
        cut = sentences(content)
        split = [sentence.split() for sentence in cut]
        every = list(chain.from_iterable(split))
        least, start, line_start, first = self.min_words, 0, 0, 0
        for number, (sentence, own) in enumerate(zip(cut, split)):
            stop = start + len(own)
            if len(own) >= least:
                self.add_sentence(text, number, sentence, own)
            elif own:
                for words in (every[start : start + least], every[max(0, stop - least) : stop]):
                    if len(words) == least:
                        self.whole.append((text, number, xxhash.xxh64_intdigest(" ".join(words), 99), False))
            start = stop
            if sentence[-1] == "\n" or number == len(cut) - 1:
                # Lines without letters are layout or bare values and are not compared by themselves.
                if line_start < stop < line_start + least and _LETTER.search(" ".join(line := every[line_start:stop])):
                    general = _general(line)
                    template = xxhash.xxh64_intdigest(" ".join(line if _mostly_numbers(general) else general), 98)
                    self.whole += [(text, n, template, True) for n in range(first, number + 1)]
                line_start, first = stop, number + 1

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, sentence, template hash and whether it is a line by itself, for all templates so far."""
        parts = np.array(self.parts, np.uint64).reshape(len(self.open), self.fields + 1)
        weighted = mix(parts[:, 1:]) * np.resize(_WEIGHTS, self.fields)
        opened = mix((parts[:, 0] + weighted.sum(axis=1))[:, None] - weighted + np.arange(1, self.fields + 1, dtype=np.uint64))
        place = np.array(self.open, np.int64).reshape(-1, 2).repeat(self.fields, axis=0)
        text, number, template, line = zip(*self.whole) if self.whole else ((), (), (), ())
        return (
            np.concatenate([place[:, 0], np.array(text, np.int64)]), np.concatenate([place[:, 1], np.array(number, np.int64)]),
            np.concatenate([opened.ravel(), np.array(template, np.uint64)]), np.concatenate([np.zeros(len(place), bool), np.array(line, bool)]),
        )


def combined(doc: np.ndarray, sentence: np.ndarray, template: np.ndarray, line: np.ndarray, short_line_docs: int) -> dict[str, np.ndarray]:
    """What one slice of texts has to tell others about its templates.

    Where several documents of the slice have a template, all but the first are known to repeat it.  They need no comparison
    and keep one row per sentence, so a template that stands everywhere sends a few rows per slice.  A short line counts only
    when enough documents hold it: with fewer in the slice all stay to be counted, with more a mark says that it is enough.
    """
    order = np.lexsort((doc, template, line))
    doc, sentence, template, line = doc[order], sentence[order], template[order], line[order]
    new = np.ones(len(doc), bool)
    new[1:] = (template[1:] != template[:-1]) | (line[1:] != line[:-1])
    group = np.cumsum(new) - 1
    other = np.zeros(len(doc), np.int64)
    other[1:] = (doc[1:] != doc[:-1]) & ~new[1:]
    docs = np.bincount(group, other).astype(np.int64)[group] + 1 if len(doc) else other
    enough = line & (docs >= short_line_docs)
    known = (doc != doc[np.flatnonzero(new)][group]) & (~line | enough) if len(doc) else new
    pairs = np.unique(np.stack([doc[known], sentence[known]]), axis=1)
    kept, size = ~known, pairs.shape[1]
    alone = mix(pairs[0].view(np.uint64) ^ mix(pairs[1].view(np.uint64)))
    return {
        "doc": np.concatenate([doc[kept], pairs[0]]), "sentence": np.concatenate([sentence[kept], pairs[1]]).astype(np.int32),
        "template": np.concatenate([template[kept], alone]).view(np.int64), "line": np.concatenate([line[kept], np.zeros(size, bool)]),
        "known": np.repeat([False, True], [kept.sum(), size]), "enough": np.concatenate([enough[kept], np.zeros(size, bool)]),
    }


def recurring_sentences(docs: DataFrame, leading: int = 2, fields: int = 4, min_words: int = 8, short_line_docs: int = 7) -> DataFrame:
    """Sentences that repeat a template of an earlier document: ``doc`` and ``sentence`` (its number, from 0).

    ``docs`` has ``doc`` and ``text``.  The document with the smallest ``doc`` keeps its sentences; repeats within one
    document do not count.  A short line recurs when at least ``short_line_docs`` documents hold it.  Templates are
    shuffled once, with positions instead of text.  A sentence with several recurring templates is returned several times.
    """

    def run(batch: pa.RecordBatch) -> dict:
        hasher = TemplateHasher(leading, fields, min_words)
        for at, text in enumerate(batch.column("text")):
            hasher.add_text(at, text.as_py() or "")
        text, *others = hasher.arrays()
        return combined(batch.column("doc").to_numpy()[text], *others, short_line_docs)

    found = map_texts(docs, run, _FOUND)
    same = Window.partitionBy("template", "line", "known")
    ranked = found.withColumn("rank", F.dense_rank().over(same.orderBy("doc")))
    ranked = ranked.withColumn("docs", F.max("rank").over(same)).withColumn("enough", F.max("enough").over(same))
    common = ~F.col("line") | F.col("enough") | (F.col("docs") >= short_line_docs)
    return ranked.where(F.col("known") | (F.col("rank") > 1) & common).select("doc", "sentence")


def without_sentences(text: str, dropped: set[int]) -> str:
    """``text`` without the sentences of these numbers; a line goes with its last sentence, other line breaks stay."""
    lines: list[list[str]] = [[]]
    touched = [False]
    for number, sentence in enumerate(sentences(text)):
        if number in dropped:
            touched[-1] = True
        else:
            lines[-1].append(sentence.removesuffix("\n"))
        if sentence.endswith("\n"):
            lines.append([])
            touched.append(False)
    whole = ["".join(line).rstrip() if cut else "".join(line) for line, cut in zip(lines, touched)]
    return "\n".join(line for line, cut in zip(whole, touched) if line or not cut)


def drop_recurring_lines(docs: DataFrame, leading: int = 2, fields: int = 4, min_words: int = 8, short_line_docs: int = 7) -> DataFrame:
    """Remove from each document's ``text`` the sentences whose template an earlier document (by ``doc_id``) has.

    All columns of ``docs`` return unchanged but ``text``.  Sentences of fewer than ``min_words`` words go only where
    the words next to them recur too, or as a line that ``short_line_docs`` documents hold.  A document that loses all its words is dropped as a copy; null, empty and blank texts
    stay as they are.  Rows with equal ``doc_id`` count as one document, rows without one are told apart by their text.
    """

    @F.arrow_udf("string")
    def shortened(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        pairs = zip(texts, dropped.to_pylist())
        return pa.array([None if numbers is None else without_sentences(text.as_py(), set(numbers)) for text, numbers in pairs], pa.string())

    shortened = shortened.asNondeterministic()  # else the filter below evaluates it a second time
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("doc"))
    found = recurring_sentences(keyed.select("doc", "row.text"), leading, fields, min_words, short_line_docs)
    dropped = found.groupBy("doc").agg(F.collect_set("sentence").alias("dropped"))
    touched = F.col("dropped").isNotNull() & F.col("row.text").isNotNull()
    joined = keyed.join(dropped, "doc", "left").select("row", F.when(touched, F.col("dropped")).alias("dropped"))
    cleaned = joined.withColumn("shortened", shortened(F.when(F.col("dropped").isNotNull(), F.col("row.text")), "dropped"))
    whole = cleaned.where(F.col("dropped").isNull() | F.col("shortened").rlike(r"\S"))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.col("shortened"))
    return whole.select([text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
