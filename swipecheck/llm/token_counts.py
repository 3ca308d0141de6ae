"""Exact token counts of texts and of all their prefixes, without encoding any prefix again.

The tokens of a text's first ``i`` characters are those of a shorter prefix and one more token.  That last token is the only
one that ends at ``i`` and stays as it is when encoded together with the token before it.  Counts therefore follow from the
counts before them, and a table of them answers how many tokens a beginning has and how much of a text fits a budget.

Characters that share no vocabulary piece never merge.  Texts are cut there, so each distinct run is worked on once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from swipecheck.llm.batches import map_texts

_SPACE = "▁"
_KEPT_RUNS = 400_000


def _groups(pieces: Iterable[str]) -> list[set[str]]:
    """The characters of pieces with several characters, grouped so that no piece spans two groups."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        together = set(piece) - {" "}
        if len(piece) > 1 and together:
            together.update(*(group.get(char, ()) for char in piece))
            group.update(dict.fromkeys(together, together))
    return list({id(g): g for g in group.values()}.values())


class PrefixCounter:
    """Token counts under a byte-pair model with byte fallback that marks spaces and puts one before each text."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        special = (model.is_control, model.is_byte, model.is_unknown)
        #: Every piece, with plain spaces, and its score; the pair whose piece scores highest merges first.
        self.pieces = {model.id_to_piece(i).replace(_SPACE, " "): model.get_score(i) for i in range(model.vocab_size()) if not any(f(i) for f in special)}
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError(f"{model_path} has pieces that span words")
        self.longest = max(map(len, self.pieces))
        runs = [f" *[{re.escape(''.join(sorted(g)))}]+" for g in sorted(_groups(self.pieces), key=len, reverse=True)]
        self.runs = re.compile("|".join([*runs, " +", "[^ ]"]))
        self.known: dict[str, int] = {}
        self.stay_apart = lru_cache(1 << 18)(self._stay_apart)

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether encoding both together gives the same two tokens; before a run, whether ``piece`` gives itself."""
        parts, score, never = [*before, *piece], self.pieces.get, -np.inf
        scores = [score(a + b, never) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > never:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            scores[at : at + 2] = [score(parts[at] + after, never) for after in parts[at + 1 : at + 2]]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], never)
        return parts == [before, piece][not before :]

    def _extend(self, run: str, counts: list[int], last: list[str]) -> None:
        """Add to ``counts``, which has the tokens of a beginning of ``run``, those of all longer ones; ``last`` has their last tokens."""
        pieces, longest, stay_apart = self.pieces, self.longest, self.stay_apart
        for end in range(len(counts), len(run) + 1):
            for start in range(max(0, end - longest), end):
                piece = run[start:end]
                if piece in pieces and stay_apart(last[start], piece):
                    counts.append(counts[start] + 1)
                    break
            else:  # a character outside the vocabulary stands alone, as its bytes
                counts.append(counts[-1] + len(piece.encode()))
            last.append(piece)

    def _cut(self, text: str) -> list[str]:
        return self.runs.findall(" " + text.replace(_SPACE, " ")) if text else []

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text.  New runs are worked on in order, each from where it parts from the one before."""
        cut, known = [self._cut(text) for text in texts], self.known
        found, counts, last, before = {}, [0], [""], ""
        for run in sorted({run for runs in cut for run in runs if run not in known}):
            same = len(commonprefix((before, run)))
            del counts[same + 1 :], last[same + 1 :]
            self._extend(run, counts, last)
            found[run], before = counts[-1], run
        known.update(islice(found.items(), max(0, _KEPT_RUNS - len(known))))
        return [sum(known[run] if run in known else found[run] for run in runs) for runs in cut]

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... characters of ``text``."""
        counts, before = [0], 0
        for run in self._cut(text):
            found = [0]
            self._extend(run, found, [""])
            counts += [before + n for n in found[1:]]
            before += found[-1]
        return np.array([0, *counts[2:]], np.int32)  # the space put before the text is no character of its own


@lru_cache(maxsize=1)
def _counter(model_path: str) -> PrefixCounter:
    return PrefixCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every row of ``docs``.

    A null text counts as empty and has no tokens.  ``model_path`` must be readable on every executor.
    """

    def run(batch: pa.RecordBatch) -> dict:
        counter = _counter(model_path)
        texts = [text.as_py() or "" for text in batch.column("text")]
        return {"doc_id": batch.column("doc_id"), "n_bytes": [len(t.encode()) for t in texts], "n_tokens": counter.totals(texts)}

    counted = map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row of ``docs``: element ``i``, from 0, counts the tokens of the first ``i`` characters.

    Stored beside the texts, they answer :func:`tokens_of_first` and :func:`first_within` without a tokenizer.
    """

    def run(batch: pa.RecordBatch) -> dict:
        counter = _counter(model_path)
        return {"doc_id": batch.column("doc_id"), "tokens": pa.array([counter.prefixes(t.as_py() or "") for t in batch.column("text")], pa.list_(pa.int32()))}

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), run, "doc_id bigint, tokens array<int>", max_bytes=1 << 20)


def tokens_of_first(tokens: Column, characters: Column | int) -> Column:
    """Tokens of a text's first ``characters`` characters; of the whole text if it is shorter."""
    wanted = characters if isinstance(characters, Column) else F.lit(characters)
    return F.get(tokens, F.least(wanted, F.size(tokens) - 1))


def first_within(tokens: Column, budget: int) -> Column:
    """The most characters from a text's beginning that take at most ``budget`` tokens.

    A longer beginning can take fewer tokens than a shorter one, where its last characters merge; the longest counts.
    """
    fits = F.transform(F.reverse(tokens), lambda n: n <= budget)
    return (F.size(tokens) - F.array_position(fits, True)).cast("int")
