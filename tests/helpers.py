"""Small builders of landed-table rows for tests."""

from __future__ import annotations

import datetime

from volatica import schemas

T0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def log_df(spark, records):
    """Log rows from ``(seq, key, value)`` tuples; ``ts`` rises with ``seq``."""
    rows = [(seq, 0, key, value, T0 + datetime.timedelta(minutes=seq)) for seq, key, value in records]
    return spark.createDataFrame(rows, schemas.LOG)


def tick_log(spark, prices, key="A", start=0):
    """A tick log of one key, prices written as the JVM prints doubles."""
    return log_df(spark, [(start + i, key, repr_price(p)) for i, p in enumerate(prices)])


def repr_price(p) -> str:
    return p if isinstance(p, str) else repr(float(p))
