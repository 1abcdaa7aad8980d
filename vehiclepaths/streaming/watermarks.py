"""Watermark helpers that support event times at the Unix epoch.

Spark initializes every watermark to 1970-01-01 and drops rows at or before it, but receivers with an
unset clock report exactly that timestamp. Streams therefore watermark on event time plus 2,000 years.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vehiclepaths.defaults import DAY_S

WATERMARK_COLUMN = "stream_clock"
WATERMARK_OFFSET_S = 2000 * 365 * DAY_S


def with_watermark(df: DataFrame, event_time_s: Column, lateness_s: int) -> DataFrame:
    """Add `WATERMARK_COLUMN` by offsetting `event_time_s` (epoch seconds), and set the watermark on it."""
    shifted_ts = F.timestamp_seconds(
        F.greatest(event_time_s + WATERMARK_OFFSET_S, F.lit(1))
    )
    return df.withColumn(WATERMARK_COLUMN, shifted_ts).withWatermark(
        WATERMARK_COLUMN, f"{lateness_s} seconds"
    )


def first_watermark_s(query: StreamingQuery) -> int | None:
    """Return the watermark of a query's first batch in epoch seconds, or None if it was not yet set."""
    shifted_watermark_s = int(
        datetime.fromisoformat(
            query.recentProgress[0].eventTime["watermark"]
        ).timestamp()
    )
    return shifted_watermark_s - WATERMARK_OFFSET_S if shifted_watermark_s else None
