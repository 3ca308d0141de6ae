"""Incidents of rejected transactions, kept current while decisions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipecheck.operators import messages as msg
from swipecheck.operators.incidents import rejection_incidents
from swipecheck.session import folder_exists, materialize
from swipecheck.streaming.keyed_store import KeyedStore
from swipecheck.streaming.sinks import read_batches, run_to_end, write_batch

_WRITTEN = ["timestamp", "partition", "offset"]
_FIELDS = ["transaction_id", "user_id", "amount", "vendor", "approval_status"]
INCIDENT = ["user_id", "started_at", "ended_at", "rejections", "amount_total", "vendors"]


class IncidentStore:
    """Latest decision of each transaction and the incidents they make up, under ``folder``.

    A micro-batch works out anew the incidents of the users whose decisions it changes.  ``latest`` notes for each user the
    micro-batch that did so last; incidents from earlier ones no longer count.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: str = "1 hour", buckets: int = 32):
        self.spark, self.folder, self.gap = spark, folder, gap
        decision = StructType.fromDDL(", ".join(f"{c} string" for c in _FIELDS) + ", timestamp timestamp, partition int, offset bigint")
        self.decisions = KeyedStore(spark, folder + "/decisions", decision, "transaction_id", _WRITTEN, buckets)
        self.latest = KeyedStore(spark, folder + "/latest", StructType.fromDDL("user_id string, batch_id bigint"), "user_id", ["batch_id"], buckets)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Take in decision messages, in any order and with copies; only the latest batch may come again."""
        new = msg.parse_decisions(messages, _WRITTEN).where(F.col("transaction_id").isNotNull()).select(*_FIELDS, *_WRITTEN)
        new = materialize(new, "new-decisions")
        users = new.select("user_id").unionByName(self.decisions.lookup(new, batch_id).select("user_id")).where(F.col("user_id").isNotNull()).distinct()
        users = materialize(users.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "changed-users")
        self.decisions.upsert(new, batch_id)
        theirs = self.decisions.items().join(users, "user_id", "left_semi")
        write_batch(rejection_incidents(theirs, self.gap), self.folder + "/incidents", batch_id)
        self.latest.upsert(users, batch_id)

    def incidents(self) -> DataFrame:
        """All incidents as the decisions so far leave them."""
        if not folder_exists(self.spark, self.folder + "/incidents"):
            return rejection_incidents(self.decisions.items(), self.gap)
        written = read_batches(self.spark, self.folder + "/incidents", keep_batch_id=True)
        return written.join(self.latest.items(), ["user_id", "batch_id"], "left_semi").select(*INCIDENT)


def track_incidents(decisions: DataFrame, store: IncidentStore, checkpoint: str) -> None:
    """Add the messages of a decision stream to ``store``, one micro-batch at a time."""
    run_to_end(decisions.writeStream.foreachBatch(lambda batch, batch_id: store.add(batch, batch_id)), checkpoint)
