"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from swipecheck.llm import simhash_dedup
from swipecheck.llm.simhash_dedup import drop_near_duplicates, fingerprint, links, near_duplicates


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        parent[find(a)] = find(b)
    return {n: find(n) for n in nodes}


def same_groups(a, b):
    return len(set(a.values())) == len(set(b.values())) == len({(a[n], b[n]) for n in a})


def plain_fingerprint(text):
    words = text.translate({i: i + 32 for i in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "a B c", "a b c d", "É é a b c d e", "x " * 3000, "a\x1fb c\x0bd e f"])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("few", [1, 8])
def test_links_connect_all_near_pairs(spark, few):
    pick = random.Random(few)
    prints = {pick.getrandbits(64) for _ in range(200)}
    for start in list(prints)[:20]:  # groups of many near fingerprints, made up for the test
        for _ in range(15):
            start ^= sum(1 << bit for bit in pick.sample(range(64), pick.randint(1, 5)))
            prints.add(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = [tuple(r) for r in links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 4, few).collect()]
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert same_groups(roots(signed, found), roots(signed, near))


def test_odd_rows(spark):
    rows = [(5, "a b c d e", 1), (3, "A b c d e", 2), (3, "A b c d e", 2), (7, None, 3), (9, "", 4), (None, "q r s t u v", 5), (8, "w " * 9000, 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    groups = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert groups == {(5, 3), (3, 3), (7, 7), (9, 7), (None, None), (8, 8)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["fingerprint"] for r in kept.collect()) == [2, 3, 5, 6]
    assert near_duplicates(docs.limit(0)).count() == 0
