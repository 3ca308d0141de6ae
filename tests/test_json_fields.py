"""JSON values are read strictly and numbers keep their text; the inputs are made up."""

from __future__ import annotations

import os

import pytest

from swipecheck.functions.json_fields import found_text_fields, parse_json_records
from swipecheck.operators import deliveries
from swipecheck.operators.messages import infer_object_schema, json_to_delimited
from swipecheck.plans import stream_jobs
from swipecheck.schemas import DECISION_FIELDS, DECISION_TOPIC, MESSAGE_SCHEMA
from tests.test_stream_edges import write_topic_file

CASES = [
    ("{'user_id':'5'}", None),
    ('{"user_id":NaN}', None),
    ('{"amount":"1"} junk }', None),
    ('{"amount":"1"}{"amount":"2"}', None),
    ('{"amount":01}', None),
    ("[1]", None),
    (None, None),
    ('{"x":{"amount":5},"amount":7.50}', (None, "7.50")),
    ('{"user_id":"5","amount":5,"amount":6}', ("5", "6")),
    (r'{"\u0061mount":1.50}', (None, "1.50")),
    ('{"user_id":"at 12:30, \\"7\\"","amount":-1e3}', ('at 12:30, "7"', "-1e3")),
    ('{"user_id":true,"amount":null}', ("true", None)),
]


@pytest.mark.parametrize("text, want", CASES)
def test_fields(spark, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    row = parse_json_records(df, "v", ["user_id", "amount"]).first()
    assert (row["_corrupt"], row["user_id"], row["amount"]) == ((True, None, None) if want is None else (False, *want))


def test_delimited_numbers_as_written(spark):
    rows = [(0, 0, b'{"a":12.50,"b":1e3,"c":"x, 5"}'), (0, 1, b'{"a":"x"} junk')]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    assert [r["line"] for r in json_to_delimited(df).collect()] == ["12.50,1e3,x, 5"]


def test_delimited_repeated_keys_and_nested_values(spark):
    texts = ['{"k":1,"k":2}', '{"k":"{[x","b":null,"c":true}', '{"k":{"a":1}}', '{"k":[]}', "{}", r'{"q\"{":"\\"}']
    df = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "partition int, offset bigint, value binary")
    assert {r["offset"]: r["line"] for r in json_to_delimited(df).collect()} == {0: "1,2", 1: "{[x,,true", 4: "", 5: "\\"}


@pytest.mark.parametrize(
    "values, want",
    [
        (["12345678901234567890123", "7"], "bigint"),
        (["7.0", "7"], "double"),
        (["1e3"], "double"),
        (["true", "null"], "boolean"),
        (["true", "1"], "string"),
        (['"n7"', "7"], "string"),
        (['{"a":1}'], "string"),
        (["null"], "string"),
        (['"x","f":5'], "bigint"),
    ],
)
def test_inferred_types(spark, values, want):
    df = spark.createDataFrame([(f'{{"f":{v},"F":"other"}}'.encode(),) for v in values], "value binary")
    assert {tuple(r) for r in infer_object_schema(df).collect()} == {("f", want, len(values)), ("F", "string", len(values))}


@pytest.mark.parametrize(
    "body, flagged, records",
    [
        ('{"records":{}} junk }', True, []),
        ("{'records':{'t':[{'value':'QQ=='}]}}", True, []),
        ('{"a":NaN,"records":{"t":[{"value":"QQ=="}]}}', True, []),
        ('{"records":[1]}', False, []),
        ('{"records":null,"a":1.5}', False, []),
        ('{"records":{"t":[{"value":"QQ=="},{"key":"k"}],"u":[]}}', False, [("t", 0, None, "QQ=="), ("t", 1, "k", None)]),
    ],
)
def test_envelopes(spark, body, flagged, records):
    flat = deliveries.flatten_with_envelope_flags(spark.createDataFrame([(1, body)], "event_id bigint, body string"))
    assert deliveries.envelope_errors(flat).count() == flagged
    assert sorted(tuple(r)[1:] for r in deliveries.carried_records(flat).collect()) == records


def test_fields_that_differ_only_in_case(spark, tmp_path):
    folder = str(tmp_path / "decision_messages.parquet")
    os.mkdir(folder)
    spark.createDataFrame([], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    assert stream_jobs.ingest_inferred_decisions(spark, str(tmp_path)).columns == [*DECISION_FIELDS, "channel"]
    write_topic_file(spark, folder, "a.parquet", [(DECISION_TOPIC, 0, 0, None, '{"amount":"1","Amount":"2"}'), (DECISION_TOPIC, 0, 1, None, '{"AMOUNT":3,"channel":"web"}')])
    found = stream_jobs.ingest_inferred_decisions(spark, str(tmp_path)).select("amount", "channel").collect()
    assert sorted(map(tuple, found), key=str) == [("1", None), (None, "web")]
    assert found_text_fields(spark.createDataFrame([('{"b":1,"a":2}',)], "t string"), "t").columns == ["a", "b"]
