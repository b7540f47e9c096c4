"""Declared schemas of the landed tables and of the engine's own frames.

Every reader passes one of these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

BAR = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume_from", T.DoubleType()),
        T.StructField("volume_to", T.DoubleType()),
    ]
)

COIN_LISTING = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("coins", T.MapType(T.StringType(), T.StringType())),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("history_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("bars", T.ArrayType(BAR)),
    ]
)

# Shape shared by the three landed logs (ticks, moments, volatility results).
LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

SERVING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("volatility", T.FloatType()),
    ]
)

LANDINGS = T.StructType([*LOG.fields, T.StructField("landing", T.IntegerType())])

COUNT_PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("id", T.StringType()),
    ]
)

TABLES = {
    "coin_listing": COIN_LISTING,
    "price_history": PRICE_HISTORY,
    "tick_log": LOG,
    "moments_log": LOG,
    "volatility_log": LOG,
    "tick_landings": LANDINGS,
    "serving_coins": SERVING,
    "count_probes": COUNT_PROBES,
}

# Engine frames.
TICKS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)

MOMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("price_sum", T.DoubleType()),
        T.StructField("price_sum_sq", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
