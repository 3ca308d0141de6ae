"""Trigger envelopes: JSON bodies whose 'records' object maps a name to a list of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swipecheck.functions.json_fields import is_object
from swipecheck.functions.payloads import decode_base64_text
from swipecheck.operators.messages import parse_request_text
from swipecheck.schemas import TXN_FIELDS

# One carried record: its base64 key and value.
RECORD_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
RECORD_KEY = ["event_id", "record_key", "record_pos"]


def flatten_with_envelope_flags(events: DataFrame) -> DataFrame:
    """One row per carried record, plus one flagged row per envelope that is not a JSON object.

    Record rows carry their base64 key and value as
    written and a null ``envelope_error``; a body that is not a JSON object
    gives a single row with ``envelope_error`` 'bad_envelope' and null record
    columns.  Empty lists and objects without 'records' give no row.
    """
    schema = T.StructType([T.StructField("records", T.MapType(T.StringType(), T.ArrayType(RECORD_SCHEMA)))])
    flagged = events.select("event_id", "body", is_object(F.col("body")).alias("_ok"))
    records = F.from_json(F.when(F.col("_ok"), F.col("body")), schema).getField("records")
    env = flagged.select("event_id", "_ok", records.alias("_records"))
    lists = env.select(
        "event_id", "_ok", F.explode_outer("_records").alias("record_key", "recs")
    )
    rows = lists.select("event_id", "_ok", "record_key", F.posexplode_outer("recs").alias("record_pos", "r"))
    return rows.where(~F.col("_ok") | F.col("record_pos").isNotNull()).select(
        "event_id",
        "record_key",
        "record_pos",
        F.col("r.key").alias("key_b64"),
        F.col("r.value").alias("value_b64"),
        F.when(~F.col("_ok"), F.lit("bad_envelope")).alias("envelope_error"),
    )


def envelope_errors(flat: DataFrame) -> DataFrame:
    """Of flattened envelopes, those whose body is not a JSON object, flagged 'bad_envelope'."""
    return flat.where(F.col("envelope_error").isNotNull()).select("event_id", F.col("envelope_error").alias("error"))


def carried_records(flat: DataFrame) -> DataFrame:
    """Of flattened envelopes, one row per carried record, with its base64 key and value as written."""
    return flat.where(F.col("envelope_error").isNull()).select(*RECORD_KEY, "key_b64", "value_b64")


def decode_payloads(records: DataFrame) -> DataFrame:
    """Base64 values to UTF-8 text; 'bad_payload' when absent, not base64 or not UTF-8."""
    payload = decode_base64_text(F.col("value_b64"))
    return records.select(*RECORD_KEY, payload.alias("payload")).withColumn(
        "error", F.when(F.col("payload").isNull(), F.lit("bad_payload"))
    )


def delivered_requests(events: DataFrame) -> DataFrame:
    """Requests carried by envelopes: 7 fields and error per record.

    Envelopes that are not JSON objects come through as one row each with
    error 'bad_envelope' and a null record key, so one pass over the bodies
    serves both the records and the flagged envelopes.
    """
    flat = flatten_with_envelope_flags(events)
    payload = decode_base64_text(F.col("value_b64"))
    decoded = flat.select(
        *RECORD_KEY,
        payload.alias("payload"),
        F.coalesce("envelope_error", F.when(payload.isNull(), F.lit("bad_payload"))).alias("_decode_error"),
    )
    parsed = parse_request_text(decoded, "payload", RECORD_KEY + ["_decode_error"])
    bad = F.col("_decode_error").isNotNull()
    return parsed.select(
        *RECORD_KEY,
        *[F.when(~bad, F.col(c)).alias(c) for c in TXN_FIELDS],
        F.coalesce("_decode_error", "error").alias("error"),
    )
