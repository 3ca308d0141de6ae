"""Corpus operators on small rows, odd ones included; all texts, credentials and tool calls are made up."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipecheck.llm import decontaminate, hash_shards, jobs, line_quality, line_templates, packing, pairwise_quality, secret_links, tool_calls, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PASSAGE = "one passage of many words that several documents share from end to end of it"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "\n \n", "x"), (None, "no id here", "x"), (4, "twice", "x"), (4, "twice", "x"), (5, "long " * 30_000, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row string")


def test_recurring_lines(spark):
    rows = [(1, f"own words\n{PASSAGE} 12"), (2, f"{PASSAGE} 7\nkept"), (3, f"{PASSAGE} 12"), (4, "kept"), (5, f"{PASSAGE} 12\n{PASSAGE.replace('share', 'hold')} 1\nend")]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: rows[0][1], 2: "kept", 4: "kept", 5: "end"}


def test_recurring_passages_inside_longer_lines(spark):
    shared = f"Here stands {PASSAGE}. So it is.\nAnd {PASSAGE} again! Yes."
    rows = [(1, f"Some text of its own. {shared} More of it."), (2, f"Other words come first. {shared} Then others.\n\nSo it is. Yes.")]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Other words come first.\nThen others.\n\nSo it is. Yes."}


def test_short_lines_go_when_many_documents_hold_them(spark):
    rows = [(i, "Seldom seen.\n" * (i < 3) + f"{'abcdefgh'[i]} text\nReleased under the MIT License.\n---") for i in range(8)]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: text if i == 0 else text.replace("Released under the MIT License.\n", "") for i, text in rows}


def test_sentences_without_spaces_between_keep_their_own_words(spark):
    chinese = [f"第{'一二三四五六七八九十'[i % 10]}句话{chr(0x4E00 + i)}。" for i in range(60)]
    rows = [(i, "".join(chinese) + own) for i, own in enumerate((" The first text ends with words that no other text has.", " Quite another end stands in the second one of these two."))]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0] == rows[0][1] and got[1].endswith("Quite another end stands in the second one of these two.")


def test_recurring_sentences_match_brute_force(spark):
    """Whatever slices the texts come in: a sentence recurs if an earlier text has one that differs within one quarter."""
    draw = random.Random(8)
    base = [[draw.choice("abcdefghij") * 3 for _ in range(18)] for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = []
        for words in draw.choices(base, k=3):
            words = list(words)
            for at in draw.sample(range(2, 18), draw.choice((0, 1, 2))):
                words[at] = f"{draw.choice('klmnop')}x"
            parts.append(" ".join(words) + ".")
        texts.append([*parts, "Short line of all."] if draw.random() < 0.3 else parts)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc bigint, text string")
    quarters = lambda words: [words[a:b] for a, b in ((2, 6), (6, 10), (10, 14), (14, 18))]
    alike = lambda a, b: len(a) == len(b) == 18 and a[:2] == b[:2] and sum(x != y for x, y in zip(quarters(a), quarters(b))) < 2
    split = [[s.split() for s in t] for t in texts]
    want = {(i, n) for i, t in enumerate(split) for n, s in enumerate(t) if any(alike(s, o) for earlier in split[:i] for o in earlier)}
    short = [(i, 3) for i, t in enumerate(texts) if len(t) == 4]
    for parts in (1, 7, 60):
        found = {tuple(r) for r in line_templates.recurring_sentences(docs.repartition(parts), min_words=8).collect()}
        assert found == want | set(short[1:]) and len(short) > 7


def test_rows_of_numbers_recur_only_as_they_are(spark):
    rows = [(1, "1 2 3 4 5 6 7 8 9\nsum 1 2 3 4 5 6 7 8"), (2, "9 8 7 6 5 4 3 2 1\nsum 8 7 6 5 4 3 2 1"), (3, "1 2 3 4 5 6 7 8 9\n5 5 5 5 5 5 5 5 5")]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: rows[0][1], 2: rows[1][1], 3: "5 5 5 5 5 5 5 5 5"}


def test_odd_rows_keep_their_columns(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, None), (2, "short"), (3, PASSAGE)], "item_id bigint, text string")
    for kept in (line_templates.drop_recurring_lines(odd_docs), decontaminate.drop_contaminated(odd_docs, benchmark)):
        assert kept.columns == odd_docs.columns and Counter(kept.collect()) == Counter(odd_docs.collect())
    assert line_templates.drop_recurring_lines(odd_docs.limit(0)).count() == 0
    assert decontaminate.drop_contaminated(odd_docs.limit(0), benchmark.limit(0)).count() == 0


def test_benchmark_passages(spark):
    words = PASSAGE.split()
    changed = " ".join("other" if i in (3, 9) else w for i, w in enumerate(words))
    rows = [(1, f"before. {PASSAGE.upper()}, after"), (2, f"x {changed} y"), (3, " ".join(reversed(words))), (4, " ".join(words[:6]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, PASSAGE)], "item_id bigint, text string")
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {3, 4}


def test_benchmark_items_without_id_and_replaced_neighbours(spark):
    words = PASSAGE.split()[:13]
    changed = " ".join("other" if i in (5, 6) else w for i, w in enumerate(words))
    docs = spark.createDataFrame([(1, f"x {changed} y"), (2, "nothing of it")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(None, " ".join(words))], "item_id bigint, text string")
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect()] == [2]


def test_secrets(spark, odd_docs):
    find = secret_links.strong_spans
    assert find('é token = "abcdefghijkl"') == [("assign", 2, 23)]
    assert find("token: token: abcdefghijklmnop") == []
    assert find("AKIAABCDEFGHIJKLMN 0123456789abcdef") == [("access", 0, 18), ("hex", 19, 35)]
    text = "user=bob pass: hunter2"
    assert secret_links.linked_spans(text, find(text)) == [("login", 0, 8), ("secret", 9, 22)]
    assert secret_links.linked_spans("pass: hunter2", []) == []
    assert secret_links.find_secrets(odd_docs).count() == odd_docs.count()


def test_secrets_with_prefixed_names():
    linked = lambda text: [(kind, text[a:b]) for kind, a, b in secret_links.linked_spans(text, secret_links.strong_spans(text))]
    # Credentials made up for this test.
    assert linked("DB_USER=admin\nDB_PASSWORD=hunter2") == [("login", "USER=admin"), ("secret", "PASSWORD=hunter2")]
    assert linked("AKIAABCDEFGHIJKLMN\naws_secret_access_key = made/Up+1") == [("secret", "secret_access_key = made/Up+1")]
    assert linked("aws_access_key_id = made-up\naccess_key = made-up") == []


def test_credentials_inside_addresses():
    """Addresses and credentials are made up."""
    found = lambda text: {(kind, text[a:b]) for kind, a, b in secret_links.linked_spans(text, secret_links.strong_spans(text))}
    address = "postgres://admin:hunter2@db.example/x"
    assert found(f"see {address} now") == {("endpoint", address), ("login", "admin"), ("secret", "hunter2")}
    assert found("mail me: https://db.example/x?a=b or admin@db.example, http://host:80/@here") == set()


def test_tool_calls(spark):
    calls = [("c", 1, "a", "f", '{"b":1,"a":"é"}', None), ("c", 3, "b", "f", '{"a":2}', "a"), ("c", 3, "b", "f", '{"a":2}', "a"), ("c", 5, "d", "g", "no", "b"), ("c", 7, "x", "f", "{}", "y"), ("c", 9, "y", "f", "{}", "x")]
    results = [("c", 2, "a", "ok"), ("c", 4, "b", None), ("c", 4, "z", "stray")]
    schemas = [("f", '{"type":"object","properties":{"a":{"type":"string"}}}')]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn int, call_id string, name string, arguments string, after_id string"),
        spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string"),
        spark.createDataFrame(schemas, "name string, schema string"),
    )
    got = {r["call_id"]: r for r in linked.collect()}
    assert {k: r["level"] for k, r in got.items()} == {"a": 0, "b": 1, "d": 2, "x": None, "y": None}
    assert got["a"]["json"] == '{"arguments":{"a":"é","b":1},"id":"a","name":"f","result":"ok"}' and got["a"]["problems"] == []
    assert got["b"]["problems"] == ["$.a: not string"] and got["d"]["problems"] == ["$: not JSON", "no result"]
    assert "circular order" in got["x"]["problems"]


@pytest.mark.parametrize("arguments", ['{"a":NaN}', r'{"a":"\ud800"}', "[" * 100_000, '{"a":1e999}', None, ""])
def test_arguments_that_are_not_json(arguments):
    text, problems = tool_calls._format("i", "f", arguments, "{}", None)
    assert problems == ["$: not JSON"] and json.loads(text.encode())["arguments"] == arguments


@pytest.mark.parametrize("schema, want", [("no", 1), ("[]", 1), ('{"properties":{"a":5}}', 1), ('{"properties":{"a":{"pattern":"("}}}', 1), ("[" * 100_000, 1), ("true", 0), ("false", 1)])
def test_schemas_that_are_not_valid(schema, want):
    assert len(tool_calls._format("i", "f", '{"a":"x"}', schema, None)[1]) == want


def test_equal_documents_share_a_finding(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (2, "other")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, PASSAGE)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [(r["doc_id"], r["item_id"]) for r in jobs.benchmark_leaks(spark, str(tmp_path)).collect()] == [(1, 7)] * 2


def test_written_shards_keep_all_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * 20, "own") for i in range(60)] + [(None, None, None)], "doc_id bigint, text string, shard string")
    hash_shards.write_shards(docs, f"{tmp_path}/out", limit=2000)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert Counter(back.select(docs.columns).collect()) == Counter(docs.collect())
    assert back.groupBy("shard_").agg(F.sum(F.octet_length("text")).alias("n")).where("n > 2000").count() == 0


def test_schema_keywords():
    find = tool_calls.schema_problems
    assert find(None, {"type": ["string", "null"]}) == [] and find(1, {"type": ["string", "null"]}) == ["$: not string or null"]
    assert find(1, {"minimum": 2, "const": 3, "title": "n"}) == ["$: not const", "$: breaks minimum"]
    assert find("abc", {"maxLength": 2, "pattern": "^b"}) == ["$: breaks maxLength", "$: breaks pattern"]
    assert find("a", {"anyOf": [{"type": "null"}, {"type": "string"}]}) == [] and find(1, {"anyOf": [{"type": "null"}]}) == ["$: fits none of anyOf"]
    assert find(1, {"$ref": "#/x"}) == ["$: $ref is not supported"]


def test_disguised_words(spark):
    docs = spark.createDataFrame([(1, "you stupid clown and idiot, such trash talk " * 50), (2, None)], "doc_id bigint, text string")
    model = toxicity.character_model(docs)
    for disguised, plain in {"1d10t": "idiot", "cl0wn": "clown", "tr@sh!!": "trash", "s.t.u.p.i.d": "stupid", "stuuuupid": "stupid", "plain,": "plain"}.items():
        assert toxicity.restore(disguised, model) == plain
    # Spaced spellings made up for this test.
    for text in ("you are a s t u p i d clown", "a 1 d 1 0 t s t u p i d"):
        assert "stupid" in toxicity._words(pa.array([text]), model)[0]


def test_held_out_accuracy(spark, sf01, odd_docs):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    quality = jobs.quality_scores(spark, sf01).join(labels, "doc_id").where("held_out")
    assert quality.where("predicted <> quality").count() <= 0.05 * quality.count()
    base = os.path.join(os.path.dirname(sf01), "sf0.1")
    toxic = jobs.toxicity_scores(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").toPandas()
    hit = ((toxic.predicted == 1) & (toxic.toxic == 1)).sum()
    assert hit >= 0.8 * toxic.toxic.sum() and hit >= 0.9 * toxic.predicted.sum()
    scorer = toxicity.train_scorer(odd_docs, labels.limit(0))
    assert toxicity.score_toxicity(odd_docs, scorer).count() == toxicity.drop_toxic(odd_docs, scorer, 1.1).count() == odd_docs.count()
    assert pairwise_quality.score_quality(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert line_quality.apply_quality_rules(odd_docs, labels.limit(0)).where("kept").count() == 0


def test_word_counts():
    pick = random.Random(1)
    texts = [" ".join(pick.choice("a b é| $x\n") for _ in range(60)) for _ in range(30)] + ["", None, "a " * 40]
    got = line_quality.word_counts(pa.array(texts))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        many = Counter(windows)
        covered = {k for j, w in enumerate(windows) if many[w] > 1 for k in range(j, j + 8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(covered))
        assert tuple(int(got[n][i]) for n in ("n_words", "word_chars", "n_symbols", "n_repeat_words")) == want


def test_viterbi_finds_the_best_labels():
    pick = np.random.default_rng(2)
    for _ in range(30):
        scores, follow = pick.normal(size=6), pick.normal(size=(2, 2))
        total = lambda y: sum(s for s, b in zip(scores, y) if b) + sum(follow[a, b] for a, b in zip(y, y[1:]))
        best = max((tuple(map(int, f"{n:06b}")) for n in range(64)), key=total)
        assert tuple(line_quality.viterbi(scores, follow)) == best


def test_plan_equals_plain_best_fit():
    pick = random.Random(3)
    for _ in range(100):
        capacity = pick.randint(3, 40)
        lengths = [pick.randint(1, capacity) for _ in range(pick.randint(0, 80))]
        free: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [(space, i) for i, space in enumerate(free) if space >= length]
            if fits:
                free[min(fits)[1]] -= length
            else:
                free.append(capacity - length)
        steps, used = packing.plan_best_fit(Counter(lengths), capacity), Counter()
        for length, number in Counter(lengths).items():
            for rank in range(number):
                step = max(s for s in steps if s[0] == length and s[1] <= rank)
                used[step[2] + (rank - step[1]) // step[3]] += length
        assert sorted(capacity - u for u in used.values()) == sorted(free)


def test_token_ids_equal_the_tokenizers(spark, odd_docs):
    texts = ["It's JOHN'S... <|endoftext|> <|EndOfText|> İx ΣΑΣ. straße! été, 12,5. ½. à. 日本。 \x1f a\xa0b é̀! a's. 't ?!'ll I'LL. **", "", None]
    plain = Tokenizer.from_file(TOKENIZER)
    want = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for t in texts]
    assert list(packing.token_ids(pa.array(texts), TOKENIZER)) == want
    packed = packing.pack(packing.token_pieces(odd_docs, TOKENIZER)).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048 and (packed.piece == 0).sum() == odd_docs.count()


def test_shards_fit_their_limit(spark, odd_docs):
    copies = spark.createDataFrame([(1, "a" * 100)] * 50, "doc_id bigint, text string").unionByName(odd_docs.select("doc_id", "text"))
    placed = hash_shards.shard_documents(copies, 1000)
    sizes = placed.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"), F.max("shard_bytes").alias("told")).collect()
    assert sum(s["n"] for s in sizes) == copies.count()
    assert all(s["bytes"] == s["told"] and (s["bytes"] <= 1000 or s["n"] == 1) for s in sizes)
