"""Declared schemas of the inputs and result tables (never inferred)."""

from pyspark.sql import types as T

TRANSACTION_FIELDS = [
    ("transaction_id", T.StringType()),
    ("account_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("merchant", T.StringType()),
    ("merchant_category", T.StringType()),
    ("ts", T.LongType()),
    ("location_country", T.StringType()),
    ("location_city", T.StringType()),
    ("ip_address", T.StringType()),
    ("device_id", T.StringType()),
    ("card_type", T.StringType()),
    ("is_online", T.BooleanType()),
]
TRANSACTION_COLUMNS = [n for n, _ in TRANSACTION_FIELDS]
STRING_FIELDS = [n for n, t in TRANSACTION_FIELDS if isinstance(t, T.StringType)]

TRANSACTION = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])

# The wire payload is read leniently: numbers arrive as JSON numbers or as
# quoted text, so everything but the boolean is first taken as text.
WIRE_PAYLOAD = T.StructType(
    [
        T.StructField(n, T.BooleanType() if n == "is_online" else T.StringType(), True)
        for n in TRANSACTION_COLUMNS
    ]
)

WIRE = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

TYPED_TRANSACTION = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("arrival_ms", T.LongType())]
    + list(TRANSACTION.fields)
)

ALERT_COLUMNS = [
    "fraud_id", "transaction_id", "account_id", "amount", "currency", "merchant",
    "fraud_type", "fraud_reason", "detected_at", "risk_score", "original_ts",
]
FRAUD_RECORDS = T.StructType([
    T.StructField("fraud_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("fraud_reason", T.StringType()),
    T.StructField("detected_at", T.StringType()),
    T.StructField("risk_score", T.IntegerType()),
    T.StructField("original_ts", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

CLEAN_COLUMNS = [
    "transaction_id", "account_id", "amount", "currency", "merchant",
    "merchant_category", "location_country", "card_type", "is_online",
    "processed_at", "ts",
]
VALID_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("location_country", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("is_online", T.BooleanType()),
    T.StructField("processed_at", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

PRODUCE_LOG = T.StructType([
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("instance", T.StringType()),
    T.StructField("tx_type", T.StringType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("is_error", T.BooleanType()),
    T.StructField("queue_depth", T.LongType()),
])

COUNTER_SAMPLES = T.StructType([
    T.StructField("instance", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("sample_ms", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

# Column widths of the result tables, in characters.
ALERT_WIDTHS = {
    "transaction_id": 36, "account_id": 100, "currency": 10, "merchant": 255,
    "fraud_type": 50, "detected_at": 50,
}
CLEAN_WIDTHS = {
    "transaction_id": 36, "account_id": 100, "currency": 10, "merchant": 255,
    "merchant_category": 100, "location_country": 10, "card_type": 20,
    "processed_at": 50,
}
