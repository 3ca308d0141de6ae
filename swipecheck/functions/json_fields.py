"""Reading JSON message values into string columns.

A value counts as an object only if the text holds exactly one, in strict JSON.  Numbers keep the text they were
written with: they are put in quotes before the fields are read, so no parser rewrites ``1.50`` as ``1.5``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading JSON whitespace, then the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
_OBJECT_END = r"\}[ \t\n\r]*\z"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Strings and other text without digits, then a number outside any string.
_BARE_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9\-]++)*+)(-?[0-9][0-9.eE+\-]*+)'
# Every bare number follows one of these marks; text inside strings may look so, too.
_MAY_HOLD_NUMBER = r"[:,\[][ \t\r\n]*-?[0-9]"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def utf8_text(value: Column | str) -> Column:
    """Message bytes as text; null when null or not valid UTF-8."""
    c = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(c.cast("string"))


def quote_numbers(text: Column) -> Column:
    """Valid JSON text with every number turned into a string of the same characters."""
    return F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')


def _read_objects(text: Column, fields: list[str]) -> Column:
    """The values in ``text`` as an array of structs; null where the text is not strict JSON."""
    schema = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in fields]))
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, _STRICT)


def _single_object(text: Column, read: Column) -> Column:
    shaped = text.rlike(_OBJECT_START) & text.rlike(_OBJECT_END)
    return F.coalesce(shaped & (F.size(read) == 1) & read[0].isNotNull(), F.lit(False))


def is_object(text: Column) -> Column:
    """True if the text is one strict JSON object and nothing else; false for null."""
    return _single_object(text, _read_objects(text, ["_"]))


def is_flat(text: Column) -> Column:
    """Whether a JSON object holds no objects or lists."""
    return F.regexp_replace(text, _STRING, "").rlike(r"^[^{\[]*\{[^{\[]*$")


def typed_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as an array of ``key`` and ``value``, each with its kind in front.

    ``s`` stands before strings and all keys, ``n`` before numbers, which stay as written; other values have no mark.  Of a
    repeated field the last value counts.
    """
    marked = F.regexp_replace(F.regexp_replace(text, _STRING, '"s$1"'), _BARE_NUMBER, '$1"n$2"')
    entries = F.map_entries(F.from_json(marked, "map<string,string>"))
    later = lambda i: F.transform(F.slice(entries, i + 2, F.size(entries)), lambda other: other["key"])
    return F.filter(entries, lambda entry, i: ~F.array_contains(later(i), entry["key"]))


def parse_object(text: Column) -> Column:
    """The variant of a JSON object, or null for anything that is not one."""
    return F.when(is_object(text), F.try_parse_json(text))


def select_object_fields(df: DataFrame, text: str, names: list[str], keep: list[str]) -> DataFrame:
    """Parse the JSON object text in column ``text`` into ``names`` plus ``_is_object``.

    Strings come back unchanged, numbers as written, booleans as ``true`` or ``false``; an absent field or JSON null
    gives null, and a repeated key its last value.  Each step is its own projection, so that parses run once per row.  Only
    texts that may hold numbers are read again, with these in quotes.
    """
    t, first = F.col("_t"), F.col("_first")
    read = df.select(*keep, F.col(text).alias("_t")).select(*keep, "_t", _read_objects(t, names).alias("_first"))
    flagged = read.select(*keep, "_t", "_first", _single_object(t, first).alias("_is_object"))
    again = F.when(F.col("_is_object") & t.rlike(_MAY_HOLD_NUMBER), quote_numbers(t))
    fields = F.when(F.col("_is_object"), F.coalesce(F.get(_read_objects(again, names), F.lit(0)), first[0]))
    parsed = flagged.select(*keep, "_t", "_is_object", fields.alias("_p"))
    return parsed.select(*keep, "_t", "_is_object", *[F.col("_p").getField(n).alias(n) for n in names])


def parse_json_records(df: DataFrame, column: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """JSON object text in ``column`` to declared string columns plus a ``_corrupt`` flag.

    A value that is not a JSON object gives null fields with ``_corrupt`` true and
    keeps its original text in ``_raw``.
    """
    keep = keep or []
    out = select_object_fields(df, column, fields, keep)
    return out.select(*keep, F.col("_t").alias("_raw"), (~F.col("_is_object")).alias("_corrupt"), *fields)


def _variant_type_to_ddl(t: str) -> str:
    """Turn a variant schema string (OBJECT<a: STRING, ...>) into Spark DDL types; field names stay as they are."""
    t = re.sub(r"(^|: |<)OBJECT<", r"\1STRUCT<", t)
    return re.sub(r"(: |<)(?:VOID|VARIANT)(?=[,>])", r"\1STRING", t)


def infer_json_records(df: DataFrame, column: str) -> DataFrame:
    """Parse JSON object text in ``column`` into columns with a schema inferred from the data.

    The schema is merged across all rows by a distributed aggregate
    (``schema_of_variant_agg``); only the resulting schema string reaches the
    driver.  Fields come out in alphabetical order, so append the result to a
    table by column name.
    """
    text = F.col(column)
    v = parse_object(text)
    schema = df.select(F.schema_of_variant_agg(v).alias("s")).first()["s"]
    if schema is None or not schema.startswith("OBJECT<"):
        return df.select(F.lit(None).alias("_empty")).where(F.lit(False))
    ddl = _variant_type_to_ddl(schema)
    parsed = df.select(v.isNotNull().alias("_ok"), F.from_json(text, ddl).alias("_r"))
    return parsed.where("_ok").select("_r.*")


def found_text_fields(df: DataFrame, column: str) -> DataFrame:
    """JSON object text in ``column`` to one string column per top-level field found in any row, numbers as written.

    Only the distinct field names reach the driver: they become columns, in alphabetical order.  Names that differ only
    in case need ``spark.sql.caseSensitive``.  Objects without any field give rows of one null column, ``_empty``.
    """
    text = F.col(column)
    names = df.where(is_object(text)).select(F.explode(F.json_object_keys(text)).alias("name")).distinct()
    fields = sorted(row["name"] for row in names.collect()) or ["_empty"]
    return select_object_fields(df, column, fields, []).where("_is_object").select(*[F.col(f"`{f.replace('`', '``')}`") for f in fields])
