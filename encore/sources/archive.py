"""Archive of the topic feed as one headed CSV data set per topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import TOPIC_SCHEMAS
from .csv import read_csv, write_csv
from .messages import decode_topic


def write_topic_archive(messages: DataFrame, out_root: str, batch_id: int | None = None) -> None:
    """Write the decoded, non-corrupt messages of each topic to ``<out_root>/<topic>``.

    With ``batch_id`` they replace what that batch wrote before; without, they are appended.
    """
    batch = "" if batch_id is None else f"/batch_id={batch_id}"
    for topic, schema in TOPIC_SCHEMAS.items():
        decoded = decode_topic(messages, topic).filter(F.col("corrupt") == 0)
        write_csv(decoded.select(*schema.fieldNames()), f"{out_root.rstrip('/')}/{topic}{batch}",
                  mode="overwrite" if batch else "append")


def archived_rows(spark, out_root: str) -> DataFrame:
    """Rows held by each topic's data set, read back with the topic's schema."""
    counts = []
    for topic, schema in TOPIC_SCHEMAS.items():
        back = read_csv(spark, f"{out_root.rstrip('/')}/{topic}", schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows_written"))
                          .select(F.lit(topic).alias("topic"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def archive_topics(messages: DataFrame, out_root: str) -> DataFrame:
    """Split a four-topic feed into one headed CSV data set per topic.

    Corrupt messages are dropped.  Returns, for every topic, the rows
    written, counted by reading the data set back with its schema.
    """
    write_topic_archive(messages, out_root)
    return archived_rows(messages.sparkSession, out_root)


