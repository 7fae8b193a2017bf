"""As-of counts: for each probe row, the events of the same key strictly before its time.

Exact and balanced when one key holds most events:

* events are counted per (key, time bucket) with partial aggregation, and a
  running sum over one key's buckets (a few thousand rows even for the
  busiest key) gives the events of all earlier buckets;
* inside a probe's own bucket, probes and events are interleaved by time,
  probes first on ties, and a running count gives the events strictly before.

No probe is ever paired with the events of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_before(probes: DataFrame, events: DataFrame, probe_id: str, key: str, probe_ts: str, event_ts: str,
                 name: str = "before", bucket: str = "hour") -> DataFrame:
    """``probes`` plus ``name``: events with the same ``key`` and an earlier time (0 for NULL keys or times)."""
    c = (probes.select(probe_id, key, F.col(probe_ts).alias("_ts"))
         .withColumn("_tb", F.date_trunc(bucket, "_ts")))
    e = (events.where(F.col(key).isNotNull() & F.col(event_ts).isNotNull())
         .select(key, F.col(event_ts).alias("_ts")).withColumn("_tb", F.date_trunc(bucket, "_ts")))
    per_bucket = e.groupBy(key, "_tb").agg(F.count(F.lit(1)).alias("_n"))
    marks = c.where(F.col(key).isNotNull() & F.col("_ts").isNotNull()).select(key, "_tb").distinct()
    timeline = (marks.select(key, "_tb", F.lit(0).cast("long").alias("_n"), F.lit(0).alias("_kind"))
                .unionByName(per_bucket.select(key, "_tb", "_n", F.lit(1).alias("_kind"))))
    upto = Window.partitionBy(key).orderBy("_tb", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    earlier = (timeline.withColumn("_earlier", F.sum("_n").over(upto)).where(F.col("_kind") == 0)
               .select(key, "_tb", "_earlier"))
    inside = (c.where(F.col("_ts").isNotNull()).select(probe_id, key, "_tb", "_ts", F.lit(0).alias("_is_event"))
              .unionByName(e.select(F.lit(None).cast(probes.schema[probe_id].dataType).alias(probe_id), key, "_tb",
                                    "_ts", F.lit(1).alias("_is_event"))))
    w = Window.partitionBy(key, "_tb").orderBy("_ts", "_is_event").rowsBetween(Window.unboundedPreceding, 0)
    same = (inside.withColumn("_same", F.sum("_is_event").over(w)).where(F.col("_is_event") == 0)
            .select(probe_id, "_same"))
    counts = (c.join(earlier, [key, "_tb"], "left").join(same, probe_id, "left")
              .select(probe_id, F.when(F.col(key).isNull() | F.col("_ts").isNull(), F.lit(0))
                      .otherwise(F.coalesce("_earlier", F.lit(0)) + F.coalesce("_same", F.lit(0)))
                      .cast("long").alias(name)))
    return probes.join(counts, probe_id, "left")
