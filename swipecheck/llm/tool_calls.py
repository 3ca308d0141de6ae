"""Link tool calls to their results and write each exchange as canonical JSON for training."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipecheck.llm.batches import map_texts
from swipecheck.session import materialize

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
    "integer": int, "number": (int, float),
}


_NUMBER = (int, float)
#: Keywords that compare a value with a limit: the type they apply to and what must hold.
_LIMITS = {
    "minimum": (_NUMBER, lambda value, limit: value >= limit),
    "maximum": (_NUMBER, lambda value, limit: value <= limit),
    "exclusiveMinimum": (_NUMBER, lambda value, limit: value > limit),
    "exclusiveMaximum": (_NUMBER, lambda value, limit: value < limit),
    "minLength": (str, lambda value, limit: len(value) >= limit),
    "maxLength": (str, lambda value, limit: len(value) <= limit),
    "pattern": (str, lambda value, pattern: re.search(pattern, value) is not None),
    "minItems": (list, lambda value, limit: len(value) >= limit),
    "maxItems": (list, lambda value, limit: len(value) <= limit),
}
_CHECKED = {"type", "enum", "const", "anyOf", "required", "properties", "additionalProperties", "items", *_LIMITS}
_NOTES = {"title", "description", "default", "examples", "format", "deprecated", "readOnly", "writeOnly", "$schema", "$id", "$comment"}


def _is(value, kind: str) -> bool:
    return isinstance(value, _TYPES.get(kind, ())) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_problems(value, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema; keywords that are not checked here are problems too, except mere notes."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    problems = [f"{at}: not in enum"] if "enum" in schema and value not in schema["enum"] else []
    problems += [f"{at}: {keyword} is not supported" for keyword in sorted(schema.keys() - _CHECKED - _NOTES)]
    if isinstance(schema.get("additionalProperties"), dict):
        problems.append(f"{at}: additionalProperties with a schema is not supported")
    if "const" in schema and (value != schema["const"] or isinstance(value, bool) != isinstance(schema["const"], bool)):
        problems.append(f"{at}: not const")
    for keyword, (kind, holds) in _LIMITS.items():
        if keyword in schema and isinstance(value, kind) and not isinstance(value, bool) and not holds(value, schema[keyword]):
            problems.append(f"{at}: breaks {keyword}")
    if "anyOf" in schema and all(schema_problems(value, choice, at) for choice in schema["anyOf"]):
        problems.append(f"{at}: fits none of anyOf")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        problems += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            problems += [f"{at}.{name}: unknown" for name in sorted(value.keys() - known.keys())]
        for name in sorted(value.keys() & known.keys()):
            problems += schema_problems(value[name], known[name], f"{at}.{name}")
    if isinstance(value, list) and "items" in schema:
        for number, item in enumerate(value):
            problems += schema_problems(item, schema["items"], f"{at}[{number}]")
    return problems


def canonical_json(value) -> str:
    """JSON with sorted keys and no spaces, so that equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


def strict_json(text: str):
    """The value of JSON text; ``ValueError`` where it is not JSON, cannot be written as UTF-8 or is nested too deeply."""
    try:
        value = json.loads(text, parse_constant=_no_constant)
        canonical_json(value).encode()
    except RecursionError:
        raise ValueError("nested too deeply") from None
    return value


@lru_cache(maxsize=1024)
def _parsed_schema(schema: str) -> dict:
    parsed = strict_json(schema)
    if isinstance(parsed, bool):  # these schemas accept everything and nothing
        return {} if parsed else {"anyOf": []}
    if not isinstance(parsed, dict):
        raise TypeError("a schema is an object")
    return parsed


def _format(call_id: str, name: str | None, arguments: str | None, schema: str | None, result: str | None) -> tuple[str, list[str]]:
    try:
        parsed = strict_json(arguments or "")
    except ValueError:
        parsed, problems = arguments, ["$: not JSON"]
    else:
        try:
            problems = schema_problems(parsed, _parsed_schema(schema)) if schema else ["unknown tool"]
        except (ValueError, TypeError, AttributeError, re.error, RecursionError):
            problems = ["the tool's schema is not valid"]
    return canonical_json({"id": call_id, "name": name, "arguments": parsed, "result": result}), problems


def call_levels(calls: DataFrame) -> DataFrame:
    """Topological level of each call: 0 without an earlier call, else one more than the call it follows.

    ``calls`` has ``conv_id``, ``call_id`` (unique in it) and ``after_id``.  Each round doubles the distance looked back,
    so a chain of n calls takes log n rounds.  A call that follows an unknown one starts at level 0; calls on a circle,
    or behind one, have a null level.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("after_id"))
    known = calls.join(ids, ["conv_id", "after_id"], "left_semi").select("conv_id", "call_id", "after_id", F.lit(1).cast("bigint").alias("level"))
    rest = calls.join(known.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_anti")
    current = materialize(known.unionByName(rest.select("conv_id", "call_id", F.lit(None).cast("string").alias("after_id"), F.lit(0).cast("bigint").alias("level"))), "call-levels")
    reach, total = 1, current.count()
    while reach <= total and not current.where("after_id is not null").isEmpty():
        back = current.select("conv_id", F.col("call_id").alias("after_id"), F.col("after_id").alias("next"), F.col("level").alias("more"))
        stepped = current.join(back, ["conv_id", "after_id"], "left")
        level = F.col("level") + F.coalesce("more", F.lit(0))
        current = materialize(stepped.select("conv_id", "call_id", F.col("next").alias("after_id"), level.alias("level")), "call-levels")
        reach *= 2
    return current.select("conv_id", "call_id", F.when(F.col("after_id").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call with its result, its place in the order of calls, and its canonical JSON.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``after_id``, the call whose
    result it builds on, if any.  ``results``: ``conv_id``, ``turn``, ``call_id``, ``content``.  ``schemas``: ``name`` (unique)
    and ``schema`` (JSON schema text).  Calls or results repeated under one id count once, the earliest turn first.
    Returns ``conv_id``, ``level``, ``turn``, ``call_id``, ``n_results``, ``problems`` and ``json``: ordered by level and
    turn, every call comes after the one it builds on.  ``problems`` is empty for a call fit for training.  Calls without an
    id cannot be linked and are left out, like results without a call.
    """
    first = F.min(F.struct("turn", "name", "arguments", "after_id")).alias("call")
    calls = materialize(calls.where("call_id is not null and conv_id is not null").groupBy("conv_id", "call_id").agg(first).select("conv_id", "call_id", "call.*"), "calls")
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"), F.count(F.lit(1)).alias("n_results"))
    linked = calls.join(answers, ["conv_id", "call_id"], "left").join(schemas.select("name", "schema"), "name", "left")
    linked = linked.join(call_levels(calls), ["conv_id", "call_id"])
    rows = linked.select(
        "conv_id", "level", "turn", "call_id", F.coalesce("n_results", F.lit(0)).cast("bigint").alias("n_results"),
        "name", F.col("arguments").alias("text"), "schema", F.col("answer.content").alias("result"),
    )

    def run(batch: pa.RecordBatch) -> dict:
        columns = [batch.column(c).to_pylist() for c in ("call_id", "name", "text", "schema", "result", "level", "n_results")]
        texts, problems = [], []
        for call_id, name, arguments, schema, result, level, n_results in zip(*columns):
            text, found = _format(call_id, name, arguments, schema, result)
            texts.append(text)
            problems.append(found + ["circular order"] * (level is None) + ["no result"] * (not n_results))
        kept = {c: batch.column(c) for c in ("conv_id", "level", "turn", "call_id", "n_results")}
        return {**kept, "problems": pa.array(problems, pa.list_(pa.string())), "json": pa.array(texts, pa.string())}

    types = dict(rows.dtypes)
    schema = f"conv_id {types['conv_id']}, level bigint, turn {types['turn']}, call_id string, n_results bigint, problems array<string>, json string"
    return map_texts(rows, run, schema)
