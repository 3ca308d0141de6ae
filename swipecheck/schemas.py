"""Column lists and schemas shared by the jobs."""

from pyspark.sql import types as T

# The seven transaction fields, in wire order.
TXN_FIELDS = [
    "transaction_id",
    "user_id",
    "card_number",
    "amount",
    "description",
    "transaction_type",
    "vendor",
]

# A published decision: the transaction plus its status.
DECISION_FIELDS = TXN_FIELDS + ["approval_status"]

# Column order of the decision report: user first.
REPORT_COLUMNS = [
    "user_id",
    "transaction_id",
    "card_number",
    "amount",
    "description",
    "transaction_type",
    "vendor",
    "approval_status",
]

SHORT_TXN_FIELDS = ["transaction_id", "user_id", "card_number", "amount"]
CLICK_FIELDS = ["recordtime", "eventid", "url", "ip"]

# Fields a request needs before it can be scored.
REQUIRED_FIELDS = ["user_id", "amount", "transaction_type", "vendor"]

TXN_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TXN_FIELDS])
DECISION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DECISION_FIELDS])

# Columns a message-broker source delivers.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(38, 2)

# Topic names used by the service.
REQUEST_TOPIC = "txn-requests"
DECISION_TOPIC = "txn-decisions"
SHORT_TXN_TOPIC = "short-txns"
CLICK_TOPIC = "clicks"
TEXT_TOPIC = "text-lines"
