"""Scoring against a history that changes while requests come in: published decisions join it, or replace rows of it.

Rows with one transaction id are versions of the same purchase, and each counts from the moment it is written until the
next one is.  A user's profile is therefore a sum of changes over time, and counts can also fall.  All changes and all requests
are sorted by user and time and cut into chunks of equal size, wherever users begin and end.  A chunk starts from the
summed changes of the same user in earlier chunks and replays its own rows, so a user with a third of all rows is spread over
many tasks.

Ties between equally frequent values go to the one seen first among the versions that count at the time.  Version *i* of
a value, in writing order, is the first seen from its start or from the end of all earlier ones, whichever is later, until it
ends.  These moments are changes like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.functions.amounts import amount_value
from swipecheck.operators import history as hist
from swipecheck.operators.ordering import with_positions
from swipecheck.operators.scoring import DEFAULT_RULES, ScoringRules, decide_columns
from swipecheck.session import materialize

#: Times before the first and after the last message, in microseconds.
ALWAYS, NEVER = -(1 << 62), 1 << 62
_FIELDS = ["transaction_id", "user_id", "transaction_type", "vendor", "amount"]
_PROFILED = "partition int, offset bigint, transaction_id string, user_id string, amount string, purchases bigint, total_amount decimal(38,2), category_rank int, vendor_rank int, error string"


def versions(history: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every version of every transaction that can build a profile, with when it counts.

    ``written`` orders versions as they were written, history rows first; ``start`` and ``end`` are the times after which a
    request sees the version and no longer sees it.
    """
    zero = F.lit(0).cast("bigint")
    stored = hist.current_rows(history.select(*_FIELDS, "seq")).select(*_FIELDS, F.lit(ALWAYS).alias("start"), F.array(zero, "seq", zero, zero).alias("written"))
    time = F.unix_micros("timestamp")
    position = F.array(F.lit(1).cast("bigint"), time, F.col("partition").cast("bigint"), F.col("offset").cast("bigint"))
    published = decisions.where(F.col("transaction_id").isNotNull()).select(*_FIELDS, time.alias("start"), position.alias("written"))
    following = F.lead("start", 1, NEVER).over(Window.partitionBy("transaction_id").orderBy("written"))
    timed = stored.unionByName(published).withColumn("end", following)
    return timed.where((F.col("start") < F.col("end")) & hist.request_error().isNull()).withColumn("value", amount_value("amount"))


def profile_changes(rows: DataFrame) -> DataFrame:
    """Changes of each user's categories (``kind`` c) and vendors (v): purchases, amount and first seen version, by ``time``."""
    values = F.array(F.struct(F.lit("c").alias("kind"), F.col("transaction_type").alias("name")), F.struct(F.lit("v").alias("kind"), F.col("vendor").alias("name")))
    each = rows.select("user_id", F.explode(values).alias("_v"), "start", "end", "written", "value").select("user_id", "_v.*", "start", "end", "written", "value")
    key = ["user_id", "kind", "name"]
    steps = F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("n"), F.col("value").alias("amount")), F.struct(F.col("end").alias("time"), F.lit(-1).alias("n"), (-F.col("value")).alias("amount")))
    counted = each.select(*key, F.explode(steps).alias("_s")).select(*key, "_s.*").where(F.col("time") < NEVER)
    # No version after the first that never ends can become the first seen one, so of those only that one is compared.
    lasting = each.where(F.col("end") == NEVER).groupBy(*key).agg(F.min(F.struct("written", "start")).alias("_l"))
    replaced = each.where(F.col("end") < NEVER).select(*key, "start", "end", "written").join(lasting, key, "left")
    replaced = replaced.where(F.col("_l").isNull() | (F.col("written") < F.col("_l.written"))).drop("_l")
    early = replaced.unionByName(lasting.select(*key, "_l.start", F.lit(NEVER).alias("end"), "_l.written"))
    ended = F.coalesce(F.max("end").over(Window.partitionBy(*key).orderBy("written").rowsBetween(Window.unboundedPreceding, -1)), F.lit(ALWAYS))
    first = early.select(*key, "end", "written", F.greatest("start", ended).alias("time")).where(F.col("time") < F.col("end"))
    first = first.select(*key, "time", F.lit(0).alias("n"), F.lit(0).cast("decimal(18,2)").alias("amount"), F.col("written").alias("first"))
    changes = counted.withColumn("first", F.lit(None).cast("array<bigint>")).unionByName(first)
    return changes.groupBy(*key, "time").agg(F.sum("n").alias("n"), F.sum("amount").cast("decimal(38,2)").alias("amount"), F.max("first").alias("first"))


def _carried(timeline: DataFrame) -> DataFrame:
    """For each chunk that begins inside a user's rows, one change per value with what earlier chunks add up to."""
    key = ["user_id", "kind", "name"]
    last = timeline.groupBy("user_id").agg(F.min("chunk").alias("_from"), F.max("chunk").alias("_to")).where("_from < _to")
    sums = timeline.where("kind is not null").groupBy(*key, "chunk").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max_by("first", F.when(F.col("first").isNotNull(), F.col("time"))).alias("first"))
    so_far = Window.partitionBy(*key).orderBy("chunk")
    running = sums.join(last, "user_id").select(
        *key, F.sum("n").over(so_far).alias("n"), F.sum("amount").over(so_far).cast("decimal(38,2)").alias("amount"),
        F.last("first", ignorenulls=True).over(so_far).alias("first"), (F.col("chunk") + 1).alias("_next"), F.lead("chunk").over(so_far).alias("_until"), "_to",
    )
    spans = running.withColumn("_until", F.coalesce("_until", "_to")).where(F.col("_next") <= F.col("_until"))
    return spans.withColumn("chunk", F.explode(F.sequence("_next", "_until"))).drop("_next", "_until", "_to")


class LiveProfile:
    """One user's purchases and amount, and purchases and first seen version of each category and vendor."""

    def __init__(self) -> None:
        self.purchases, self.total = 0, Decimal(0)
        self.values: dict[str, dict[str, tuple[int, list[int]]]] = {"c": {}, "v": {}}

    def change(self, kind: str, name: str, n: int, amount: Decimal, first: list[int] | None) -> None:
        before, seen = self.values[kind].pop(name, (0, []))
        if before + n:
            self.values[kind][name] = before + n, first or seen
        if kind == "c":
            self.purchases += n
            self.total += amount

    def rank(self, kind: str, name: str) -> int | None:
        """1 and the values ahead: those with more purchases, or as many and seen earlier."""
        if name not in self.values[kind]:
            return None
        own, seen = self.values[kind][name]
        return 1 + sum(n > own or n == own and (first, other) < (seen, name) for other, (n, first) in self.values[kind].items())


def _replay(chunk: pa.Table) -> Iterator[tuple]:
    user, profile = None, LiveProfile()
    for row in chunk.sort_by("position").to_pylist():
        if row["user_id"] != user:
            user, profile = row["user_id"], LiveProfile()
        if row["kind"] is not None:
            profile.change(row["kind"], row["name"], row["n"], row["amount"], row["first"])
        else:
            request = row["request"]
            ranks = profile.rank("c", request["transaction_type"]), profile.rank("v", request["vendor"])
            yield request["partition"], request["offset"], request["transaction_id"], user, request["amount"], profile.purchases, profile.total, *ranks, None


def profiles_at_request(requests: DataFrame, changes: DataFrame, chunk_rows: int = 20_000) -> DataFrame:
    """Each request with its user's purchases, total and ranks as the changes before its ``timestamp`` leave them."""
    asked = requests.select("user_id", F.unix_micros("timestamp").alias("time"), F.struct("partition", "offset", "transaction_id", "amount", "transaction_type", "vendor").alias("request"))
    both = changes.unionByName(asked, allowMissingColumns=True)
    # Requests sort before changes of the same moment, which they do not see yet.
    order = ["user_id", "time", F.col("kind").asc_nulls_first(), "name", "request.partition", "request.offset"]
    timeline = with_positions(both, order).withColumn("chunk", F.floor((F.col("position") - 1) / chunk_rows))
    start = _carried(timeline).withColumn("position", F.lit(0).cast("bigint"))
    schema = pa.schema([
        ("partition", pa.int32()), ("offset", pa.int64()), ("transaction_id", pa.string()), ("user_id", pa.string()), ("amount", pa.string()),
        ("purchases", pa.int64()), ("total_amount", pa.decimal128(38, 2)), ("category_rank", pa.int32()), ("vendor_rank", pa.int32()), ("error", pa.string()),
    ])

    def replayed(chunk: pa.Table) -> pa.Table:
        columns = list(zip(*_replay(chunk))) or [[]] * len(schema)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return timeline.unionByName(start, allowMissingColumns=True).groupBy("chunk").applyInArrow(replayed, _PROFILED)


def decide_with_live_history(requests: DataFrame, history: DataFrame, decisions: DataFrame, rules: ScoringRules = DEFAULT_RULES, chunk_rows: int = 20_000) -> DataFrame:
    """Decide each request against ``history`` and the ``decisions`` published before it.

    ``requests`` are parsed messages with ``timestamp`` and ``error``, ``decisions`` parsed decision messages with
    ``timestamp``, ``partition`` and ``offset``.  A decision counts from just after its timestamp and replaces the stored row
    or earlier decision with its transaction id, also where it cannot build a profile itself.  Requests never join the
    history; those with an error come back undecided.
    """
    requests = materialize(requests.select("partition", "offset", "timestamp", *_FIELDS, "error"), "requests")
    changes = profile_changes(materialize(versions(history, decisions), "versions"))
    profiled = profiles_at_request(requests.where(F.col("error").isNull()), changes, chunk_rows)
    failed = requests.where(F.col("error").isNotNull()).select("partition", "offset", "transaction_id", "user_id", "amount", "error")
    decided = decide_columns(profiled.unionByName(failed, allowMissingColumns=True), rules)
    return decided.select("partition", "offset", "transaction_id", "user_id", "score", "approval_status", "error")
