"""Column lists and schemas of the project's records.

Schemas are fixed and never inferred.  Card numbers and zip codes are text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen columns of a labelled transaction, in file order.
TRANSACTION_COLUMNS = [
    "cc_num", "first", "last", "trans_num", "trans_date", "trans_time", "unix_time",
    "category", "merchant", "amt", "merch_lat", "merch_long", "is_fraud",
]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("trans_date", T.StringType()),
    T.StructField("trans_time", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.DoubleType()),
])

# The twelve columns of the cardholder list, in file order.  ``dob`` is read
# as text: it is midnight at a local offset, and only its written date counts.
CARDHOLDER_COLUMNS = [
    "cc_num", "first", "last", "gender", "street", "city", "state", "zip",
    "lat", "long", "job", "dob",
]

CARDHOLDER_SCHEMA = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.StringType()),
])

# The eleven columns stored per enriched transaction.
ENRICHED_COLUMNS = [
    "cc_num", "trans_num", "trans_time", "category", "merchant", "amt",
    "merch_lat", "merch_long", "distance", "age", "is_fraud",
]

# The model's inputs, in vector order, and the label.
MODEL_COLUMNS = ["cc_num", "category", "merchant", "distance", "amt", "age"]
TRAINING_COLUMNS = MODEL_COLUMNS + ["is_fraud"]

# Columns a broker source delivers (the Kafka source schema).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Fields read from a transaction message.  Every value travels as text.
DECODED_COLUMNS = [
    "cc_num", "trans_num", "trans_time", "category", "merchant", "amt",
    "merch_lat", "merch_long",
]

# Columns of an alert: the enriched row, the predicted label and the nested
# merchant location.  No model working column leaks into it.
ALERT_COLUMNS = [
    "cc_num", "trans_num", "trans_time", "category", "merchant", "amt",
    "distance", "age", "is_fraud", "merch_location",
]

# Table names of the store written by the import job.
CUSTOMER_TABLE = "customer"
FRAUD_TABLE = "fraud_transaction"
NON_FRAUD_TABLE = "non_fraud_transaction"
