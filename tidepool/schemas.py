"""Record schemas of the streams and tables the jobs read and write."""

from pyspark.sql import types as T

# Stream envelope: one record of a sharded stream.
ENVELOPE = T.StructType([
    T.StructField("partition_key", T.StringType()),
    T.StructField("shard_id", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Trade as the producer sends it; the field order is also the JSON key order.
TRADE_FIELDS = ["tickerSymbol", "tradeType", "price", "quantity", "id"]
TRADE_SIDES = ["BUY", "SELL"]
# Quote payload keys (upper case, case-sensitive).
QUOTE_FIELDS = ["TICKER_SYMBOL", "SECTOR", "CHANGE", "PRICE"]


# Taxi trip: field name -> Spark type, in the trip record's declared order.
TRIP_FIELD_TYPES = [
    ("vendor_id", "int"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("ratecode_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("trip_id", "bigint"),
    ("type", "string"),
    ("padding", "string"),
]
TRIP_FIELDS = [n for n, _ in TRIP_FIELD_TYPES]
# Keys a trip payload must hold; padding alone is optional.
TRIP_REQUIRED = [n for n in TRIP_FIELDS if n != "padding"]
# Fields the trip JSON export writes, in order (payment_type and padding are left out).
TRIP_EXPORT_FIELDS = [n for n in TRIP_FIELDS if n not in ("payment_type", "padding")]

# Delivery batch as handed to a record transform.
DELIVERY_RECORD = T.StructType([
    T.StructField("recordId", T.StringType()),
    T.StructField("approximateArrivalTimestamp", T.LongType()),
    T.StructField("kinesisRecordMetadata", T.StructType([
        T.StructField("sequenceNumber", T.StringType()),
        T.StructField("subsequenceNumber", T.StringType()),
        T.StructField("partitionKey", T.StringType()),
        T.StructField("shardId", T.StringType()),
        T.StructField("approximateArrivalTimestamp", T.LongType()),
    ])),
    T.StructField("data", T.StringType()),
])
