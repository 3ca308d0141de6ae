"""Message values: parsing requests and decisions, envelopes, delimited lines, words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipecheck.functions.delimited import join_fields, split_fields
from swipecheck.functions.json_fields import is_flat, is_object, quote_numbers, select_object_fields, typed_fields, utf8_text
from swipecheck.operators.history import request_error
from swipecheck.schemas import CLICK_FIELDS, DECISION_FIELDS, SHORT_TXN_FIELDS, TXN_FIELDS

POSITION = ["partition", "offset"]


def message_values(messages: DataFrame) -> DataFrame:
    """Each message's value as text; the key is dropped."""
    return messages.select("topic", "partition", "offset", F.col("value").cast("string").alias("value_text"))


def parse_request_text(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Parse JSON request text in column ``text`` into the 7 fields plus ``error``.

    'bad_json' when the text is null or not a JSON object; 'missing_field'
    when user_id, amount, transaction_type or vendor is null; 'bad_amount' when
    the amount is not a plain amount.  ``raw_value`` keeps the original text.
    """
    df = select_object_fields(df, text, TXN_FIELDS, keep)
    error = F.when(~F.col("_is_object"), F.lit("bad_json")).otherwise(request_error())
    return df.select(*keep, *TXN_FIELDS, error.alias("error"), F.col("_t").alias("raw_value"))


def parse_requests(messages: DataFrame, keep: list[str] = POSITION) -> DataFrame:
    """Scoring request messages (UTF-8 JSON values) into the 7 fields plus ``error``."""
    df = messages.select(*keep, utf8_text("value").alias("_text"), F.col("value").cast("string").alias("_raw"))
    # Values that are not UTF-8 keep their bytes as text for whoever looks into them.
    return parse_request_text(df, "_text", [*keep, "_raw"]).withColumn("raw_value", F.col("_raw")).drop("_raw")


def parse_decisions(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decision messages whose value is a JSON object, as the 8 decision fields."""
    keep = keep or []
    df = messages.select(*keep, utf8_text("value").alias("_text"))
    parsed = select_object_fields(df, "_text", DECISION_FIELDS, keep)
    return parsed.where("_is_object").select(*keep, *DECISION_FIELDS)


def flagged_decisions(messages: DataFrame, keep: list[str]) -> DataFrame:
    """All decision messages as the 8 decision fields, with ``_is_object`` and, where that is false, ``raw_value``."""
    raw = F.col("value").cast("string")
    parsed = select_object_fields(messages.select(*keep, utf8_text("value").alias("_text"), raw.alias("_raw")), "_text", DECISION_FIELDS, [*keep, "_raw"])
    return parsed.select(*keep, *DECISION_FIELDS, "_is_object", F.when(~F.col("_is_object"), F.col("_raw")).alias("raw_value"))


def quarantine_requests(parsed: DataFrame) -> DataFrame:
    """Requests that cannot be decided, with reason and original text."""
    return parsed.where(F.col("error").isNotNull()).select(
        "partition", "offset", "error", "raw_value"
    )


def encode_envelopes(parsed: DataFrame) -> DataFrame:
    """Wrap each transaction in a one-record produce envelope (JSON text)."""
    record = F.struct(F.struct(*TXN_FIELDS).alias("value"))
    env = F.to_json(F.struct(F.array(record).alias("records")), {"ignoreNullFields": "false"})
    return parsed.select("partition", "offset", env.alias("envelope"))


def unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    """Produce envelopes back to bare records, one row per element of 'records'."""
    schema = "struct<records: array<struct<value: struct<" + ", ".join(f"{c}: string" for c in TXN_FIELDS) + ">>>>"
    parsed = envelopes.select("partition", "offset", F.from_json("envelope", schema).alias("e"))
    return parsed.select("partition", "offset", F.posexplode("e.records").alias("record_pos", "r")).select(
        "partition", "offset", "record_pos", *[F.col("r.value." + c).alias(c) for c in TXN_FIELDS]
    )


def json_to_delimited(messages: DataFrame) -> DataFrame:
    """A JSON object of scalars to one comma-joined line of its values, in document order."""
    text = F.col("_t")
    objects = messages.select("partition", "offset", utf8_text("value").alias("_t")).where(is_object(text) & is_flat(text))
    line = F.array_join(F.map_values(F.from_json(quote_numbers(text), "map<string,string>")), ",", "")
    return objects.select("partition", "offset", line.alias("line"))


def infer_object_schema(messages: DataFrame) -> DataFrame:
    """Field names and types of the JSON objects among message values.

    'string' when any object holds a string there or the field is only null;
    else 'bigint' when every value is an integer, 'double' when all are numbers,
    'boolean' when all are booleans, 'string' for other mixes.
    """
    text = F.col("_t")
    objects = messages.select(utf8_text("value").alias("_t")).where(is_object(text))
    fields = objects.select(F.explode(typed_fields(text)).alias("_f")).select(F.expr("substring(_f.key, 2)").alias("field"), F.col("_f.value").alias("val"))
    typed = fields.select(
        "field",
        F.coalesce(F.col("val").startswith("s"), F.lit(False)).alias("is_str"),
        F.col("val").isNotNull().alias("nonnull"),
        F.col("val").rlike("^n-?[0-9]+$").alias("is_int"),
        F.col("val").startswith("n").alias("is_num"),
        F.col("val").isin("true", "false").alias("is_bool"),
    )
    agg = typed.groupBy("field").agg(
        F.count(F.lit(1)).alias("objects_with_field"),
        F.count_if("is_str").alias("strs"),
        F.count_if("nonnull").alias("nonnull"),
        F.count_if(F.col("nonnull") & F.col("is_int")).alias("ints"),
        F.count_if(F.col("nonnull") & F.col("is_num")).alias("nums"),
        F.count_if(F.col("nonnull") & F.col("is_bool")).alias("bools"),
    )
    dtype = (
        F.when((F.col("strs") > 0) | (F.col("nonnull") == 0), "string")
        .when(F.col("ints") == F.col("nonnull"), "bigint")
        .when(F.col("nums") == F.col("nonnull"), "double")
        .when(F.col("bools") == F.col("nonnull"), "boolean")
        .otherwise("string")
    )
    return agg.select("field", dtype.alias("data_type"), "objects_with_field")


def parse_short_txns(messages: DataFrame, keep: list[str] = POSITION) -> DataFrame:
    """Short transactions split on commas into 4 untrimmed string columns."""
    df = messages.where(F.col("value").isNotNull())
    cols, error = split_fields(F.col("value").cast("string"), SHORT_TXN_FIELDS)
    return df.select(*keep, *cols, error.alias("error"))


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Click lines split on commas into recordtime, eventid, url, ip."""
    df = messages.where(F.col("value").isNotNull())
    cols, error = split_fields(F.col("value").cast("string"), CLICK_FIELDS)
    return df.select("partition", "offset", *cols, error.alias("error"))


def format_delimited(short_txns: DataFrame) -> DataFrame:
    """Parsed short transactions back to keyed comma-joined messages."""
    return short_txns.select("partition", "offset", "key", join_fields(SHORT_TXN_FIELDS).alias("value"))


def word_counts(messages: DataFrame) -> DataFrame:
    """Tokens split at every single space (empty tokens included), counted exactly."""
    words = messages.where(F.col("value").isNotNull()).select(
        F.explode(F.split(F.col("value").cast("string"), " ", -1)).alias("word")
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (key, value): the first delivery and the number of copies."""
    first = F.min(F.struct("partition", "offset", "timestamp"))
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
        .select("_f.partition", "_f.offset", "key", "value", "_f.timestamp", "copies")
    )
