"""Continuous counts of late deliveries per rounded zone, for a live coverage map.

A native streaming aggregation: Spark keeps the running count and delay sum per zone in
its state store, checkpointed with the query. No watermark is set, because late rows
must count no matter how late they are; the state is bounded by the number of zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.timecols import seconds_between


def late_zone_aggregate(events: DataFrame, minutes: int = 5, digits: int = 3) -> DataFrame:
    """Running (zone, count, delay sum) over a stream of raw rows."""
    delay = seconds_between(F.col("event_time"), F.col("received_at"))
    late = events.select(
        F.round("latitude", digits).alias("zone_lat"),
        F.round("longitude", digits).alias("zone_lon"),
        delay.alias("delay_seconds"),
    ).where(F.col("delay_seconds") > minutes * 60)
    return late.groupBy("zone_lat", "zone_lon").agg(
        F.count(F.lit(1)).alias("total_delayed_events"),
        F.sum("delay_seconds").alias("delay_sum"),
    )


def start_late_zone_counts(
    events: DataFrame, output_path: str, checkpoint: str, trigger_available_now: bool = True
) -> StreamingQuery:
    """Maintain the zone table at ``output_path`` (rewritten with every update)."""

    def publish(counts: DataFrame, epoch: int) -> None:
        counts.select(
            "zone_lat",
            "zone_lon",
            "total_delayed_events",
            (F.col("delay_sum") / F.col("total_delayed_events")).alias("average_delay_seconds"),
        ).write.mode("overwrite").parquet(output_path)

    writer = (
        late_zone_aggregate(events)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
