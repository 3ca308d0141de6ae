"""Streaming jobs run over file-backed topics until everything available is processed.

Each job reads its topic's Parquet files from ``base_dir`` as a stream from the
earliest file, writes to a new folder under the checkpoint root and returns
the final sink as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipecheck.functions.json_fields import found_text_fields
from swipecheck.plans import common
from swipecheck.schemas import CLICK_FIELDS, CLICK_TOPIC, DECISION_FIELDS, DECISION_TOPIC, REQUEST_TOPIC, SHORT_TXN_TOPIC, TEXT_TOPIC, TXN_FIELDS
from swipecheck.operators import messages as msg
from swipecheck.operators.history import profile_rows
from swipecheck.operators.profiles import scoring_profiles_from_rows
from swipecheck.session import folder_exists, materialize, scratch_path
from swipecheck.sources import catalog
from swipecheck.sources.csv_files import landing_files
from swipecheck.sources.topics import stream_topic_files
from swipecheck.streaming import jobs
from swipecheck.streaming.incident_store import IncidentStore, track_incidents
from swipecheck.streaming.keyed_store import KeyedStore
from swipecheck.streaming.profile_store import ProfileStore
from swipecheck.streaming.sinks import finish, read_batches, run_to_end


def topic_stream(
    spark: SparkSession, base_dir: str, table: str, topics: list[str] | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one stored message table, a file or a folder of files, as a topic from its earliest file.

    Without ``max_files_per_trigger`` a micro-batch takes every file there is.  Set it for the stateful job in
    production: the requests that one user sends within a micro-batch share a task.
    """
    # A stream source refuses the path of a single file but takes a pattern that matches it.
    path = f"{base_dir.rstrip('/')}/{table}.parque[t]"
    return stream_topic_files(spark, path, topics=topics, max_files_per_trigger=max_files_per_trigger)


def history_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the rows appended to the stored history, from its earliest file."""
    return spark.readStream.schema(common.history(spark, base_dir).schema).parquet(f"{base_dir.rstrip('/')}/txn_history.parque[t]")


def _table_name(prefix: str, folder: str) -> str:
    return prefix + "_" + folder.rsplit("-", 1)[1]


def ingest_decision_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the decision topic into the decision table, one micro-batch at a time."""
    root = scratch_path(spark, "ingest_decisions")
    table = _table_name("decisions", root)
    jobs.ingest_decisions(
        topic_stream(spark, base_dir, "decision_messages", [DECISION_TOPIC]),
        table, root + "/table", root + "/quarantine", root + "/checkpoint",
    )
    return spark.table(table).select(*DECISION_FIELDS)


def ingest_inferred_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the decision topic into a table whose columns are the fields found in the messages, all as text."""
    root = scratch_path(spark, "inferred_decisions")
    topic = topic_stream(spark, base_dir, "decision_messages", [DECISION_TOPIC])
    jobs.ingest_inferred_json(topic, root + "/table", root + "/checkpoint", found_text_fields)
    exact = spark.newSession()  # keeps apart names that differ only in case
    exact.conf.set("spark.sql.caseSensitive", True)
    columns = [*DECISION_FIELDS, "channel"]
    if not folder_exists(spark, root + "/table"):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    table = exact.read.option("mergeSchema", True).parquet(root + "/table")
    missing = F.lit(None).cast("string")
    return table.select(*[F.col(c) if c in table.columns else missing.alias(c) for c in columns])


def ingest_click_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load click lines into a freshly recreated four-column text table."""
    root = scratch_path(spark, "ingest_clicks")
    table = _table_name("clicks", root)
    jobs.ingest_text_table(
        topic_stream(spark, base_dir, "line_messages", [CLICK_TOPIC]), table, root + "/table", root + "/checkpoint"
    )
    return spark.table(table).select(*CLICK_FIELDS)


def ingest_short_txn_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short transactions into an external table that each non-empty micro-batch replaces."""
    root = scratch_path(spark, "ingest_short_txns")
    table = _table_name("short_txns", root)
    jobs.ingest_overwrite(
        topic_stream(spark, base_dir, "line_messages", [SHORT_TXN_TOPIC]), table, root + "/table", root + "/checkpoint"
    )
    return spark.table(table)


def screen_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide streamed requests against the history as it stands at each micro-batch and publish the decisions."""
    root = scratch_path(spark, "screen_requests")
    jobs.screen_beside_history(
        topic_stream(spark, base_dir, "request_messages", [REQUEST_TOPIC]),
        history_stream(spark, base_dir), ProfileStore(spark, root + "/profiles", buckets=8),
        root + "/decided", root + "/decision_topic", root + "/checkpoint",
    )
    return read_batches(spark, root + "/decided").select(
        "partition", "offset", *TXN_FIELDS, "score", "approval_status", "error"
    )


def stateful_stream_decide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decide streamed requests against per-user profiles held as streaming state."""
    root = scratch_path(spark, "stateful_decide")
    seed = jobs.profile_seed(common.history(spark, base_dir))
    decided = jobs.stateful_decide(topic_stream(spark, base_dir, "request_messages", [REQUEST_TOPIC]), seed)
    run_to_end(decided.writeStream.format("parquet").option("path", root + "/decided").outputMode("append"), root + "/checkpoint")
    return spark.read.parquet(root + "/decided")


def stream_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of each micro-batch of the text topic (batch_id, word, n)."""
    root = scratch_path(spark, "word_counts")
    jobs.batch_word_counts(topic_stream(spark, base_dir, "line_messages", [TEXT_TOPIC]), root + "/out", root + "/checkpoint")
    return read_batches(spark, root + "/out", keep_batch_id=True).select("batch_id", "word", "n")


def stream_batch_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and non-empty partitions per topic in each micro-batch of the line topics."""
    root = scratch_path(spark, "batch_stats")
    jobs.batch_stats(topic_stream(spark, base_dir, "line_messages"), root + "/out", root + "/checkpoint")
    return read_batches(spark, root + "/out", keep_batch_id=True).select("batch_id", "topic", "records", "partitions")


def stream_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of decisions and distinct users per approval status."""
    root = scratch_path(spark, "status_counts")
    jobs.running_status_counts(
        topic_stream(spark, base_dir, "decision_messages", [DECISION_TOPIC]), root + "/updates", root + "/checkpoint"
    )
    return jobs.status_counts_from_updates(read_batches(spark, root + "/updates", keep_batch_id=True))


def stream_dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request topic without redelivered copies that arrive within a day of the first."""
    root = scratch_path(spark, "dedupe_requests")
    deduped = jobs.dedupe_requests(topic_stream(spark, base_dir, "request_messages", [REQUEST_TOPIC]))
    run_to_end(deduped.writeStream.format("parquet").option("path", root + "/out").outputMode("append"), root + "/checkpoint")
    return spark.read.parquet(root + "/out").select("key", "value", "topic", "partition", "offset", "timestamp")


WRITTEN = ["timestamp", "partition", "offset"]


def screen_to_decision_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream requests into the decision table: one row per transaction id, the latest decided request winning."""
    root = scratch_path(spark, "screened_decisions")
    schema = StructType.fromDDL(", ".join(f"{c} string" for c in DECISION_FIELDS) + ", timestamp timestamp, partition int, offset bigint")
    store = KeyedStore(spark, root + "/items", schema, "transaction_id", WRITTEN)
    jobs.screen_to_store(
        topic_stream(spark, base_dir, "request_messages", [REQUEST_TOPIC]),
        materialize(common.scoring_profiles(spark, base_dir), "profiles"),
        store, root + "/decided", root + "/decision_topic", root + "/quarantine", root + "/checkpoint",
    )
    return store.items().select(*DECISION_FIELDS)


def screen_landed_files(spark: SparkSession, patterns: list[str], history: DataFrame) -> DataFrame:
    """Decide the transaction files under ``patterns`` as they land against ``history``, one micro-batch per file.

    Each pattern is a stream of its own and a file must match one only.  The streams run side by side, since most of a
    short file's time is the fixed cost of its micro-batch.
    """
    root = scratch_path(spark, "screened_files")
    profiles = materialize(scoring_profiles_from_rows(profile_rows(history)), "profiles")
    finish([
        jobs.start_screening(landing_files(spark, pattern), profiles, f"{root}/decided/folder={i}", f"{root}/checkpoint-{i}")
        for i, pattern in enumerate(patterns)
    ])
    return read_batches(spark, root + "/decided").select("file_name", "line_no", "transaction_id", "user_id", "score", "approval_status", "error")


def mapped_decision_store(spark: SparkSession, base_dir: str, mapping: str | None = None) -> DataFrame:
    """Store decisions under mapped attribute names, one item per transaction id, and read them back as a table.

    ``mapping`` is written ``column:attribute,column:attribute``; by default every decision column keeps its name.
    """
    names = catalog.parse_mapping(mapping or ",".join(f"{c}:{c}" for c in DECISION_FIELDS))
    decisions = msg.parse_decisions(common.table(spark, base_dir, "decision_messages"), WRITTEN)
    store = write_mapped(spark, decisions, names, scratch_path(spark, "mapped_decisions"))
    return catalog.mapped_table(store.items(), names)


def write_mapped(spark: SparkSession, decisions: DataFrame, names: dict[str, str], folder: str, batch_id: int = 0) -> KeyedStore:
    """Upsert ``decisions`` into the store under ``folder``, whose items carry the attribute names of ``names``."""
    items = materialize(catalog.unmapped(decisions.withColumn("_written", F.struct(*WRITTEN)), names | {"_written": "_written"}), "mapped-items")
    store = KeyedStore(spark, folder, items.schema, names["transaction_id"], ["_written"])
    store.upsert(items, batch_id)
    return store


def query_click_batches(spark: SparkSession, base_dir: str, sql: str = "SELECT * FROM csmessages", size: int = 1000) -> DataFrame:
    """Run ``sql`` over the clicks (view ``csmessages``) of each micro-batch of ``size`` offsets, tagged with its number."""
    root = scratch_path(spark, "click_batches")

    def query(batch: DataFrame) -> DataFrame:
        return catalog.query_batch(msg.parse_clicks(batch).select(*CLICK_FIELDS), "csmessages", sql)

    jobs.query_offset_batches(
        common.click_messages(spark, base_dir).where(F.col("value").isNotNull()), root + "/plan", query, root + "/out", root + "/checkpoint", size
    )
    rows = read_batches(spark, root + "/out", keep_batch_id=True)
    return rows.select(F.col("batch_id").cast("bigint"), *[c for c in rows.columns if c != "batch_id"])


def track_rejection_incidents(spark: SparkSession, base_dir: str, gap: str = "1 hour") -> DataFrame:
    """Group each user's rejected transactions, at most ``gap`` apart, into incidents while decisions stream in."""
    root = scratch_path(spark, "incidents")
    store = IncidentStore(spark, root + "/store", gap, buckets=8)
    track_incidents(topic_stream(spark, base_dir, "decision_messages", [DECISION_TOPIC]), store, root + "/checkpoint")
    return store.incidents()


TRACK_REJECTION_INCIDENTS_SQL = f"""
WITH {common.DECISION_TABLE_SQL},
last AS (
  SELECT * FROM decisions WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
r AS (
  SELECT *, CASE WHEN "timestamp" <= lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS new
  FROM last WHERE user_id IS NOT NULL AND approval_status = 'REJECTED'
),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS incident FROM r)
SELECT user_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS rejections,
  coalesce(sum(CASE WHEN regexp_full_match(amount, {common.AMOUNT_REGEX_SQL}) THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS amount_total,
  count(DISTINCT vendor) AS vendors
FROM n GROUP BY user_id, incident
"""
