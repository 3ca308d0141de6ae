"""Streaming jobs; each takes a streaming DataFrame of topic messages and output folders."""

from __future__ import annotations

import json
from decimal import Decimal
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from swipecheck.functions.json_fields import infer_json_records
from swipecheck.operators import history as hist
from swipecheck.operators import messages as msg
from swipecheck.operators import profiles as prof
from swipecheck.operators import scoring
from swipecheck.operators.scoring import DEFAULT_RULES, ScoringRules
from swipecheck.schemas import CLICK_FIELDS, DECISION_FIELDS, DECISION_TOPIC, SHORT_TXN_FIELDS
from swipecheck.session import dropping_intermediates, folder_exists, materialize, scratch_path
from swipecheck.sources import catalog, csv_files
from swipecheck.sources.topics import write_kafka
from swipecheck.streaming.keyed_store import KeyedStore
from swipecheck.streaming.profile_store import ProfileStore
from swipecheck.streaming.sinks import finish, run_to_end, start_to_end, write_batch

# --- Loading topics into tables -------------------------------------------------


def ingest_decisions(
    stream: DataFrame, table: str, location: str, quarantine: str, checkpoint: str
) -> None:
    """Append each non-empty micro-batch of decision messages to the decision table by name.

    Values that are not JSON objects go to ``quarantine`` with their partition
    and offset.  The table is partitioned by batch id and each batch
    overwrites its own partition, so replays do not duplicate rows.
    """
    spark = stream.sparkSession
    cols = ", ".join(f"`{c}` string" for c in DECISION_FIELDS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, batch_id bigint) USING parquet "
        f"PARTITIONED BY (batch_id) LOCATION '{location}'"
    )
    catalog.recover_partitions(spark, table, location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = msg.flagged_decisions(batch, ["partition", "offset"]).persist()
        catalog.overwrite_partition(parsed.where("_is_object"), table, "batch_id", batch_id, DECISION_FIELDS)
        write_batch(parsed.where("not _is_object").select("partition", "offset", "raw_value"), quarantine, batch_id)
        parsed.unpersist()

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def ingest_text_table(
    stream: DataFrame, table: str, location: str, checkpoint: str, recreate: bool = True
) -> None:
    """Insert each non-empty batch of clicks into a four-column text table by position.

    A fresh start (``recreate``) drops and recreates the table empty; a restart
    from ``checkpoint`` passes ``recreate=False`` and keeps what earlier batches wrote.
    """
    spark = stream.sparkSession
    cols = ", ".join(f"`{c}` string" for c in CLICK_FIELDS)
    if recreate:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, batch_id bigint) USING csv{catalog.EXACT_TEXT_TABLE_OPTIONS} "
        f"PARTITIONED BY (batch_id) LOCATION '{location}'"
    )
    if not recreate:
        catalog.recover_partitions(spark, table, location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        catalog.overwrite_partition(msg.parse_clicks(batch), table, "batch_id", batch_id, CLICK_FIELDS)

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def ingest_overwrite(
    stream: DataFrame, table: str, location: str, checkpoint: str, recreate: bool = True
) -> None:
    """Each non-empty micro-batch of short transactions replaces an external table's rows.

    A fresh start (``recreate``) defines the table anew; a restart keeps it.
    """
    if recreate:
        catalog.recreate_table(stream.sparkSession, table, SHORT_TXN_FIELDS, "parquet", location)
    else:
        catalog.create_table_if_missing(stream.sparkSession, table, SHORT_TXN_FIELDS, "parquet", location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        catalog.overwrite_by_position(msg.parse_short_txns(batch).select(*SHORT_TXN_FIELDS), table)

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def ingest_inferred_json(
    stream: DataFrame, folder: str, checkpoint: str, records: Callable[[DataFrame, str], DataFrame] = infer_json_records
) -> None:
    """Load JSON object messages with a schema inferred from each non-empty micro-batch.

    Each batch is written to its own partition; read the folder with
    ``mergeSchema`` so batches with different fields line up by name.  ``records``
    turns the messages' text into columns: typed ones, or text with ``found_text_fields``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Field names that differ only in case are different fields; the stream has a session of its own.
        batch.sparkSession.conf.set("spark.sql.caseSensitive", True)
        text = batch.select(F.col("value").cast("string").alias("_t"))
        write_batch(records(text, "_t"), folder, batch_id)

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def preview_stream(stream: DataFrame, rows: int = 20, interval: str = "5 seconds"):
    """Print the first rows of every micro-batch to the console, as a smoke view of a topic."""
    return (
        stream.writeStream.format("console")
        .option("numRows", rows)
        .option("truncate", False)
        .trigger(processingTime=interval)
        .start()
    )


def log_decisions(stream: DataFrame, log: str, checkpoint: str) -> None:
    """Append each micro-batch of parsed decisions, with their position, to a decision log.

    A replayed micro-batch overwrites its own partition of the log, so the log
    never holds a message twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.parse_decisions(batch, keep=["timestamp", "partition", "offset"])
        write_batch(parsed.where(F.col("transaction_id").isNotNull()), log, batch_id)

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def current_items(log: DataFrame) -> DataFrame:
    """The key-value view of a decision log: per transaction id the latest (timestamp, partition, offset)."""
    latest = hist.latest_per_key(log.drop("batch_id"), "transaction_id", ["timestamp", "partition", "offset"])
    return latest.select(*DECISION_FIELDS, "partition", "offset")


# --- Screening ------------------------------------------------------------------


def profiles_for_users(history: DataFrame, users: DataFrame) -> DataFrame:
    """Scoring profiles of ``users`` only.

    The history is cut to the transactions that ever belonged to these users
    before it is reduced to current rows, so a correction that moved a
    transaction to another user is still seen.
    """
    touched = history.join(users, "user_id", "left_semi").select("transaction_id").distinct()
    rows = hist.profile_rows(history.join(touched, "transaction_id", "left_semi"))
    return prof.scoring_profiles_from_rows(rows.join(users, "user_id", "left_semi"))


def publish_to_folder(folder: str) -> Callable[[DataFrame, int], None]:
    """A publisher that writes each batch's decision messages to a file-backed topic folder."""

    def publish(records: DataFrame, batch_id: int) -> None:
        write_batch(records.withColumn("topic", F.lit(DECISION_TOPIC)), folder, batch_id)

    return publish


def publish_to_kafka(bootstrap_servers: str, topic: str = DECISION_TOPIC) -> Callable[[DataFrame, int], None]:
    """A publisher that sends each batch's decision messages to Kafka (needs the Kafka connector)."""

    def publish(records: DataFrame, batch_id: int) -> None:
        write_kafka(records, bootstrap_servers, topic)

    return publish


def screen_requests(
    stream: DataFrame,
    read_history: Callable[[], DataFrame],
    decisions: str,
    decision_topic: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> None:
    """Decide each micro-batch of requests against the history as it stands, and publish.

    ``read_history`` is called per batch, so rows appended to the history
    between batches are seen.  Bad requests are kept with an error and no
    decision.  ``decision_topic`` is a folder for a file-backed topic or a
    publisher such as ``publish_to_kafka(...)``; it receives (key, value)
    messages, one per decided request.
    """
    publish = publish_to_folder(decision_topic) if isinstance(decision_topic, str) else decision_topic

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.parse_requests(batch).drop("raw_value").persist()
        users = parsed.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        decided = scoring.decide(parsed, profiles_for_users(read_history(), users), rules)
        write_batch(decided, decisions, batch_id)
        out = batch.sparkSession.read.parquet(f"{decisions}/batch_id={batch_id}")
        publish(scoring.decision_records(out).select("key", "value"), batch_id)
        parsed.unpersist()

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def screen_beside_history(
    requests: DataFrame, history: DataFrame, store: ProfileStore, decisions: str, decision_topic: str | Callable[[DataFrame, int], None],
    checkpoint: str, rules: ScoringRules = DEFAULT_RULES,
) -> None:
    """Decide requests against a history that grows meanwhile, without reading it again for each micro-batch.

    ``history`` is a stream of appended rows beside that of ``requests``.  A micro-batch first takes its new rows into the
    stored profiles, corrections included, and then decides its requests against the profiles of their users.
    """
    publish = publish_to_folder(decision_topic) if isinstance(decision_topic, str) else decision_topic
    row, request = F.struct(*history.columns), F.struct(*requests.columns)
    both = history.select(row.alias("row")).unionByName(requests.select(request.alias("request")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every use of the batch reads both streams again, so the parsed requests are stored.
        with dropping_intermediates(batch.sparkSession):
            appended = batch.where("row is not null").select("row.*")
            if appended.head(1):  # history comes first in the batch; isEmpty() would look through all requests too
                store.add(appended, batch_id)
            parsed = materialize(msg.parse_requests(batch.where("request is not null").select("request.*")).drop("raw_value"), "requests")
            users = parsed.where(F.col("user_id").isNotNull()).select("user_id").distinct()
            write_batch(scoring.decide(parsed, store.scoring_profiles(users), rules), decisions, batch_id)
        out = batch.sparkSession.read.parquet(f"{decisions}/batch_id={batch_id}")
        publish(scoring.decision_records(out).select("key", "value"), batch_id)

    run_to_end(both.writeStream.foreachBatch(handle), checkpoint)


# --- Stateful screening ---------------------------------------------------------

# Order keys of profile rows: history rows use their seq; streamed requests are
# placed after every history row by adding this offset to an arrival counter.
STREAM_ORDER_BASE = 1 << 62

# Users share a group of state, since every group costs some milliseconds in each micro-batch; each keeps a profile of their own.
STATE_GROUPS = 4096
STATE_SCHEMA = "profiles map<string,string>"
OUTPUT_SCHEMA = (
    "partition int, offset bigint, transaction_id string, user_id string, "
    "score double, approval_status string, error string"
)


def profile_seed(history: DataFrame) -> DataFrame:
    """Per user: purchases, total, and per category / vendor the count and first seq.

    One chain over one scan: each profile row yields a category and a vendor
    entry, entries are counted per (user, kind, value) with map-side partial
    aggregation, then packed per user.  The result is one compact JSON text per
    user, the form in which the streaming state keeps profiles too.
    """
    prows = hist.profile_rows(history)
    entries = prows.select(
        "user_id",
        "amount_value",
        "seq",
        F.explode(
            F.array(
                F.struct(F.lit("c").alias("kind"), F.col("transaction_type").alias("value")),
                F.struct(F.lit("v").alias("kind"), F.col("vendor").alias("value")),
            )
        ).alias("e"),
    ).select("user_id", "amount_value", "seq", "e.kind", "e.value")
    counted = entries.groupBy("user_id", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_value").alias("s"), F.min("seq").alias("f")
    )
    is_cat = F.col("kind") == "c"

    def items(kind: str):
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("value", "n", "f"))))

    per_user = counted.groupBy("user_id").agg(
        F.sum(F.when(is_cat, F.col("n"))).cast("bigint").alias("purchases"),
        F.sum(F.when(is_cat, F.col("s"))).cast("decimal(38,2)").alias("total_amount"),
        items("c").alias("c"),
        items("v").alias("v"),
    )
    body = F.to_json(
        F.struct(
            "purchases",
            "total_amount",
            F.col("c.value").alias("cat_names"),
            F.col("c.n").alias("cat_counts"),
            F.col("c.f").alias("cat_first"),
            F.col("v.value").alias("ven_names"),
            F.col("v.n").alias("ven_counts"),
            F.col("v.f").alias("ven_first"),
        )
    )
    return per_user.select("user_id", body.alias("seed"))


class _Ranking:
    """One user's categories (or vendors) by rank: most purchases first, then first seen.

    First-seen keys are unique per value, so they settle every tie.
    """

    def __init__(self, names: list[str], counts: list[int], firsts: list[int]):
        self.items = sorted(([-n, first, name] for name, n, first in zip(names, counts, firsts)))
        self.places = {item[2]: i for i, item in enumerate(self.items)}

    def rank(self, value: str) -> int | None:
        place = self.places.get(value)
        return None if place is None else place + 1

    def add(self, value: str, order_key: int) -> None:
        """Count one more purchase and move the value ahead of those it overtakes."""
        items, places = self.items, self.places
        at = places.get(value)
        if at is None:
            at = len(items)
            items.append([0, order_key, value])
        item = items[at]
        item[0] -= 1
        while at and item < items[at - 1]:
            items[at] = items[at - 1]
            places[items[at][2]] = at
            at -= 1
        items[at] = item
        places[value] = at

    def columns(self) -> tuple[list[str], list[int], list[int]]:
        return [i[2] for i in self.items], [-i[0] for i in self.items], [i[1] for i in self.items]


class _Profile:
    """One user's profile, read from its JSON text and written back as such."""

    def __init__(self, text: str | None):
        p = json.loads(text, parse_float=Decimal) if text else {}
        self.purchases = p.get("purchases", 0)
        self.total = Decimal(p.get("total_amount", 0))
        self.arrivals = p.get("arrivals", 0)
        self.categories = _Ranking(*(p.get(k, []) for k in ("cat_names", "cat_counts", "cat_first")))
        self.vendors = _Ranking(*(p.get(k, []) for k in ("ven_names", "ven_counts", "ven_first")))

    def text(self) -> str:
        p = {"purchases": self.purchases, "total_amount": str(self.total), "arrivals": self.arrivals}
        p["cat_names"], p["cat_counts"], p["cat_first"] = self.categories.columns()
        p["ven_names"], p["ven_counts"], p["ven_first"] = self.vendors.columns()
        return json.dumps(p, ensure_ascii=False, separators=(",", ":"))

    def score(self, category: str, vendor: str, amount: Decimal, rules: ScoringRules) -> float:
        points = 0.0
        if (rank := self.categories.rank(category)) is not None:
            points += rules.category_seen_points + rules.category_rank_points / rules.category_rank_decay ** (rank - 1)
        if (rank := self.vendors.rank(vendor)) is not None:
            points += rules.vendor_seen_points + rules.vendor_rank_points / rules.vendor_rank_decay ** (rank - 1)
        spent, usual = amount * self.purchases, rules.usual_amount_ratio * self.total
        if (self.total > 0 and spent < usual) or (self.total < 0 and spent > usual):
            points += rules.usual_amount_points
        return points

    def add(self, category: str, vendor: str, amount: Decimal) -> None:
        self.arrivals += 1
        self.categories.add(category, STREAM_ORDER_BASE + self.arrivals)
        self.vendors.add(vendor, STREAM_ORDER_BASE + self.arrivals)
        self.purchases += 1
        self.total += amount


def _decide_with_state(rules: ScoringRules):
    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = dict(state.get[0]) if state.exists else {}
        requests = []
        for rows in batches:
            is_seed = rows["seed"].notna()
            for user, seed in zip(rows.loc[is_seed, "user_id"], rows.loc[is_seed, "seed"]):
                kept.setdefault(user, seed)  # a profile that has already grown stays
            requests.append(rows.loc[~is_seed].drop(columns="seed"))
        rows = pd.concat(requests, ignore_index=True).sort_values(["partition", "offset"], kind="stable")
        profiles: dict[str, _Profile] = {}
        scores: list[float | None] = []
        for user, category, vendor, text, error in zip(*(rows[c] for c in ("user_id", "transaction_type", "vendor", "amount", "error"))):
            if error is not None:
                scores.append(None)
                continue
            profile = profiles.get(user)
            if profile is None:
                profile = profiles[user] = _Profile(kept.get(user))
            amount = Decimal(text)
            scores.append(profile.score(category, vendor, amount, rules))
            profile.add(category, vendor, amount)
        kept.update((user, profile.text()) for user, profile in profiles.items())
        state.update((kept,))
        yield rows[["partition", "offset", "transaction_id", "user_id", "error"]].assign(
            score=[None if s is None else round(s, 6) for s in scores],
            approval_status=[None if s is None else "APPROVED" if s >= rules.threshold else "REJECTED" for s in scores],
        )

    return fold


def stateful_decide(
    stream: DataFrame, seed: DataFrame, rules: ScoringRules = DEFAULT_RULES, groups: int = STATE_GROUPS
) -> DataFrame:
    """Decide requests against per-user profiles kept as streaming state.

    The profiles of ``seed`` (see ``profile_seed``) are a second stream, so each enters the state once, in the first
    micro-batch, and not with every request.  After a restart, users keep the profiles that the state holds already.
    A user's profile grows with every decided request, taken in (partition, offset) order.  Requests with an error are
    returned undecided and never enter the state.

    A micro-batch rewrites the state of each of the ``groups`` that it touches.  Take more of them for small micro-batches
    and many users; the number must stay the same for a checkpoint.
    """
    text = F.lit(None).cast("string")
    fields = ["transaction_id", "transaction_type", "vendor", "amount", "error"]
    # Requests with an error pass through too, dealt to all groups: to filter either kind would parse each message several times.
    dealt = F.when(F.col("error").isNull(), F.xxhash64("user_id")).otherwise(F.xxhash64("partition", "offset"))
    requests = msg.parse_requests(stream).select("user_id", "partition", "offset", *fields, text.alias("seed"), dealt.alias("_hash"))
    folder = scratch_path(stream.sparkSession, "seed-profiles")  # a new one for each start, so the stream reads it by pattern
    seed.write.parquet(folder)
    profiles = stream.sparkSession.readStream.schema(seed.schema).parquet(folder + "/part-*").select(
        "user_id", F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"),
        *[text.alias(c) for c in fields], "seed", F.xxhash64("user_id").alias("_hash"),
    )
    rows = requests.unionByName(profiles).withColumn("_group", F.pmod("_hash", F.lit(groups))).drop("_hash")
    return rows.groupBy("_group").applyInPandasWithState(
        _decide_with_state(rules), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


# --- Per-batch and running statistics -------------------------------------------


def batch_word_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Word counts of each micro-batch on its own, tagged with the batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(msg.word_counts(batch), out, batch_id)

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def batch_stats(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Records and non-empty source partitions per topic in each micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stats = batch.groupBy("topic").agg(
            F.count(F.lit(1)).alias("records"), F.count_distinct("partition").alias("partitions")
        )
        write_batch(stats, out, batch_id)

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


def status_user_counts(stream: DataFrame) -> DataFrame:
    """Running decision counts per (approval_status, user_id), kept as streaming state."""
    parsed = msg.parse_decisions(stream)
    return parsed.groupBy("approval_status", "user_id").agg(F.count(F.lit(1)).alias("decisions"))


def running_status_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Update running counts as each micro-batch arrives; every batch writes its changed keys."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_to_end(status_user_counts(stream).writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def status_counts_from_updates(updates: DataFrame) -> DataFrame:
    """Current counts per status from the written updates: the latest row per key wins."""
    latest = hist.latest_per_key(
        updates.withColumn("_key", F.struct("approval_status", "user_id")), "_key", ["batch_id"]
    )
    return latest.groupBy("approval_status").agg(
        F.sum("decisions").cast("bigint").alias("decisions"), F.count("user_id").alias("users")
    )


def dedupe_requests(stream: DataFrame, wait: str = "1 day") -> DataFrame:
    """Drop redelivered requests (same key and value bytes) that arrive within ``wait`` of the first copy.

    The wait is measured on arrival (the micro-batch's processing time), not on
    the producer's timestamp, so a message that arrives late is still kept;
    only copies are dropped.  State holds one entry per distinct message seen
    within the wait.
    """
    arrived = stream.withColumn("_arrived", F.current_timestamp())
    return arrived.withWatermark("_arrived", wait).dropDuplicatesWithinWatermark(["key", "value"]).drop("_arrived")


# --- From requests, files and clicks to tables --------------------------------------


def screen_to_store(
    stream: DataFrame, profiles: DataFrame, store: KeyedStore, decided: str, decision_topic: str, quarantine: str, checkpoint: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> None:
    """Decide requests against fixed ``profiles``, publish the decisions and keep the latest one of each transaction.

    Each micro-batch's decisions are stored under ``decided`` first.  From there they are published, one message each, and enter
    ``store``; requests with an error go to ``quarantine`` with reason and original text.  All of them are written per
    micro-batch, so a replay repeats nothing.  ``store`` holds the decision fields, ``timestamp``, ``partition`` and ``offset``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(scoring.decide(msg.parse_requests(batch, ["partition", "offset", "timestamp"]), profiles, rules), decided, batch_id)
        rows = batch.sparkSession.read.parquet(f"{decided}/batch_id={batch_id}")
        publish_to_folder(decision_topic)(scoring.decision_records(rows).select("key", "value"), batch_id)
        write_batch(msg.quarantine_requests(rows), quarantine, batch_id)
        store.upsert(rows.where(F.col("error").isNull()), batch_id)

    run_to_end(stream.writeStream.foreachBatch(handle), checkpoint)


# A file of up to this many bytes is read as one text, and the profiles of its users fit into every task.
SMALL_FILE = 4 << 20


def screen_files(landed: DataFrame, profiles: DataFrame, decided: str, checkpoint: str, rules: ScoringRules = DEFAULT_RULES) -> None:
    """Decide transaction files as they land; ``landed`` is a stream of ``landing_files``, one file per micro-batch."""
    finish([start_screening(landed, profiles, decided, checkpoint, rules)])


def start_screening(
    landed: DataFrame, profiles: DataFrame, decided: str, checkpoint: str, rules: ScoringRules = DEFAULT_RULES
) -> StreamingQuery:
    """Start ``screen_files`` without waiting for its end, so that several landing folders are screened side by side.

    The stream names the files, and each micro-batch reads the lines of its own; a long file is read over all executors.
    Only the profiles of a file's users are joined to its rows, so that the other ones are neither shuffled nor sorted.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("file_name", "path", "length").collect()  # one, as the stream delivers them
        small = sum(f["length"] for f in files) <= SMALL_FILE
        read = csv_files.short_file_lines if small else csv_files.numbered_lines
        lines = [read(spark, f["path"]).withColumn("file_name", F.lit(f["file_name"])) for f in files]
        rows = csv_files.parse_transaction_lines(reduce(DataFrame.unionByName, lines))
        found = profiles.join(rows.select("user_id").distinct(), "user_id", "left_semi")
        rows = rows.withColumn("error", csv_files.file_row_error())
        write_batch(scoring.decide(rows, F.broadcast(found) if small else found, rules), decided, batch_id)

    return start_to_end(landed.writeStream.foreachBatch(handle), checkpoint)


def query_offset_batches(
    messages: DataFrame, plan: str, query: Callable[[DataFrame], DataFrame], out: str, checkpoint: str, size: int = 1000
) -> None:
    """Run ``query`` over messages in micro-batches cut by offset: batch *b* holds the offsets from ``size`` * *b* on.

    How the topic is split into files plays no part.  The ranges that the topic reaches by now are added to ``plan``, one small
    file each, and streamed from there; each micro-batch reads its own range of ``messages``.  Ranges without messages give
    no output and keep their number.  A last range that is still filling up counts as complete, so call this when it is.
    """
    spark = messages.sparkSession
    known = spark.read.schema("batch bigint").parquet(plan).agg(F.max("batch")).first()[0] if folder_exists(spark, plan) else None
    last = messages.agg(F.max("offset")).first()[0]
    start, stop = 0 if known is None else known + 1, 0 if last is None else last // size + 1
    if known is None or start < stop:
        # Every range is a row of its own partition, and so of its own file.
        spark.range(start, stop, numPartitions=max(1, stop - start)).select(F.col("id").alias("batch")).write.mode("append").parquet(plan)

    def handle(batch: DataFrame, _: int) -> None:
        for row in batch.collect():  # one range, as the stream delivers them
            low = row["batch"] * size
            part = messages.where(F.col("offset").between(low, low + size - 1))
            if not part.isEmpty():
                write_batch(query(part), out, row["batch"])

    ranges = spark.readStream.schema("batch bigint").option("maxFilesPerTrigger", 1).parquet(plan)
    run_to_end(ranges.writeStream.foreachBatch(handle), checkpoint)
