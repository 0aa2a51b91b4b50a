"""How late messages arrive, to size the streaming watermark.

A message's lateness is its append time on the topic minus its event time.
Rows later than the watermark delay would be dropped by a time-bounded
stateful operator, so the share above the delay tells whether the delay is
wide enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..model import TOPIC_SCHEMAS
from ..sources.messages import decode

#: Watermark delay the first-seen user state declares (milliseconds).
DEFAULT_DELAY_MS = 120_000


def message_lateness(messages: DataFrame, delay_ms: int = DEFAULT_DELAY_MS,
                     accuracy: int = 10_000) -> DataFrame:
    """Per topic and UTC event day: messages, messages later than ``delay_ms``,
    their share, and the median and 99th percentile of lateness in seconds.

    Corrupt messages and messages without an event time are left out.
    """
    frames = []
    for topic, schema in TOPIC_SCHEMAS.items():
        events = decode(messages.filter(F.col("topic") == topic), schema,
                        keep=("partition", "offset", "timestamp"))
        frames.append(events.filter((F.col("corrupt") == 0) & F.col("ts").isNotNull())
                            .select(F.lit(topic).alias("topic"), "ts",
                                    (F.unix_millis("timestamp") - F.col("ts")).alias("_late")))
    rows = reduce(DataFrame.unionByName, frames)
    q = F.percentile_approx(F.col("_late") / 1000.0, [0.5, 0.99], accuracy)
    out = rows.groupBy("topic", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_late") > delay_ms).alias("late_messages"),
        q.alias("_q"))
    return out.select("topic", "day", "messages", "late_messages",
                      (F.col("late_messages") / F.col("messages")).alias("late_share"),
                      F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p99_seconds"))
