"""Token counts, dataset manifest and whitening against brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from swipecheck.llm import merkle_manifest, token_counts, whitening

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    parts = [*"abeet    \n\t.,()='01_/", "é", "中", "一个", "😀", "▁", "да", "​", "<s>", "the ", "ing", " http://", "\r\n"]
    return [None, "", " ", "\n", "x" * 5000, *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(400))]


def test_token_counts_of_all_prefixes(texts):
    counter, model = token_counts.PrefixCounter(MODEL), SentencePieceProcessor(model_file=MODEL)
    for text in texts[5:]:
        assert counter.prefixes(text).tolist() == [len(model.encode(text[:i])) for i in range(len(text) + 1)]
    assert counter.totals([t or "" for t in texts]) == [len(model.encode(t or "")) for t in texts]


def test_token_budgets(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens string")
    model = SentencePieceProcessor(model_file=MODEL)
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs, MODEL, limit=20).collect()}
    for i, text in enumerate(t or "" for t in texts):
        n = len(model.encode(text))
        assert tuple(rows[i]) == (i, len(text.encode()), n, n > 20)
    counted = docs.join(token_counts.prefix_counts(docs, MODEL), "doc_id")
    for row in counted.select("text", token_counts.first_within(F.col("tokens"), 6).alias("cut"), token_counts.tokens_of_first(F.col("tokens"), 9).alias("nine")).collect():
        text = row["text"] or ""
        assert row["nine"] == len(model.encode(text[:9]))
        if len(text) < 1000:
            assert row["cut"] == max(i for i in range(len(text) + 1) if len(model.encode(text[:i])) <= 6)
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def _leaf(row: tuple) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def test_manifest_versions(spark):
    """Every changed row gives the root that rebuilding the whole tree with it would give."""
    rows = [(i, "big" if i % 4 else f"s{i % 12}", None, i, f"é\n{i}" if i % 5 else None) for i in range(1030)] + [(5000, None, "en", None, ""), (5001, "ü", "en", 1, "a\nb")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string").withColumn("leaf", F.lit("clash"))
    got = {r["doc_id"]: r for r in merkle_manifest.manifest(docs.repartition(5), F.replace("text", F.lit("\n"), F.lit(""))).collect()}
    trees: dict[bytes, list[tuple]] = {}
    for row in rows:
        trees.setdefault(b"" if row[1] is None else b"=" + row[1].encode(), []).append(row)
    order = sorted(trees)
    roots = {key: _root([_leaf(r) for r in trees[key]]) for key in order}
    root = _root([roots[key] for key in order])
    for key in order:
        for at, row in list(enumerate(trees[key]))[::37]:
            changed = (*row[:4], row[4] and row[4].replace("\n", ""))
            version = _root([_leaf(changed if i == at else r) for i, r in enumerate(trees[key])])
            folded = _root([version if k == key else roots[k] for k in order])
            found = got[row[0]]
            assert (found["leaf"], found["subroot"], found["root"], found["folded_root"]) == (_leaf(row), roots[key], root, folded)
            assert found["verified"] == (changed == row)
    assert len(got) == len(rows)


def test_manifest_proofs_and_odd_rows(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    rows = [(i, "a", None, None, str(i)) for i in range(4)] + [(9, "b", None, None, None)]
    a, b = [_leaf(r) for r in rows[:4]], _leaf(rows[4])
    got = {r["doc_id"]: r["proof_sha256"] for r in merkle_manifest.manifest(spark.createDataFrame(rows, schema)).collect()}
    assert got[1] == _hash(a[0], a[2], _hash(a[3]), b) and got[3] == _hash(_hash(*a[:3]), b) and got[9] == _hash(_root(a))
    assert merkle_manifest.manifest(spark.createDataFrame([], schema)).count() == 0
    twice = merkle_manifest.manifest(spark.createDataFrame([(None, None, None, None, None)] * 2 + [(1, "x" * 90_000, None, None, "y")], schema)).collect()
    assert len(twice) == 3 and all(r["verified"] for r in twice)


def test_rank_one_updates():
    """Also with vectors that span few directions, repeat, or leave eigenvalues equal."""
    draw = np.random.default_rng(3)
    for size, vectors in ((1, draw.normal(size=(9, 1))), (6, draw.integers(-2, 3, (60, 6))), (5, np.eye(5)[draw.integers(0, 5, 40)] * 7), (20, draw.normal(size=(90, 20)) * np.geomspace(1, 1e4, 20))):
        values, basis, matrix = np.zeros(size), np.eye(size), np.zeros((size, size))
        for vector in np.asarray(vectors, float):
            values, basis = whitening.add_rank_one(values, basis, vector)
            matrix += np.outer(vector, vector)
        assert np.abs(basis.T @ basis - np.eye(size)).max() < 1e-12
        assert np.abs((basis * values) @ basis.T - matrix).max() < 1e-12 * np.abs(matrix).max()


def test_spectra_combine(spark):
    vectors = np.random.default_rng(4).integers(-99, 99, (300, 5))
    found = whitening.spectrum(spark.createDataFrame([(v.tolist(),) for v in vectors], "x array<bigint>"), 5, per_task=20)
    centred = vectors - vectors.mean(axis=0)
    assert found.n == 300 and (found.total == vectors.sum(axis=0)).all()
    assert np.allclose(found.values, np.linalg.eigvalsh(centred.T @ centred), rtol=1e-12)


def test_whitening(spark):
    draw = np.random.default_rng(6)
    good = (draw.normal(size=(200, 6)) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(900, good[0].tolist(), "copy")] * 30
    rows += [(901, None, ""), (902, [1.0, None] * 3, ""), (903, [float("nan")] * 6, ""), (904, [float("inf")] * 6, ""), (905, [1.0], ""), (906, [], "")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string")
    got = whitening.whiten(table).toPandas()
    whole = np.floor(256 * good.astype(float)).astype(np.int64)
    n, total = 200, whole.sum(axis=0)
    centred = (n * whole - total) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    assert sorted(got["vec_id"].unique()) == [*range(200), 900] and len(got) == 4 * 230
    for i in range(1, 5):
        part = got[(got["component"] == i) & (got["vec_id"] < 200)].sort_values("vec_id")
        want = centred @ basis[:, -i] / np.sqrt(values[-i])
        have = part["whitened"].to_numpy()
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-9
        assert np.allclose(part["explained"], values[-i] / values.sum(), rtol=1e-9)
        assert [int(d) for d in part["deviation"]] == ((n * whole - total) ** 2).sum(axis=1).tolist()
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0 and whitening.whiten(table.where("vec_id = 900")).count() == 0
