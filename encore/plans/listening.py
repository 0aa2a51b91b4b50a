"""How many users listen at the same time, and which artists suit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MS_PER_DAY, floor_div, utc_day
from ..operators.filters import identified_events, timed_listens, with_time
from ..operators.first_row import first_by
from ..session import cut_lineage

#: Microseconds of a slot in which listeners are counted on their own; slots divide the day.
SLOT = 600 * 1_000_000


def concurrent_listeners(listens: DataFrame) -> DataFrame:
    """Per UTC day: the most users listening at one moment, the first such moment, and the mean over the day.

    A listen plays from its time until its duration has passed; a user with several at
    once counts once. Each listen is cut at the borders of short slots, so that neither a
    busy day nor a user with very many listens has to be sorted in one task.
    """
    heard = first_by(timed_listens(with_time(listens)), ["sessionId", "itemInSession"],
                     ["ts", "userId", "artist", "song", "duration"], ["ts", "userId", "duration"])
    start = F.col("ts") * 1000
    played = identified_events(heard).select("userId", start.alias("start"), (
        start + F.round(F.col("duration") * 1_000_000).cast("long")).alias("end")).filter("end > start")
    cut = played.withColumn("slot", F.explode(F.sequence(floor_div("start", SLOT), floor_div(F.col("end") - 1, SLOT))))
    # Times count from the start of their slot.
    parts = cut.select("userId", "slot", F.greatest(F.col("start") - F.col("slot") * SLOT, F.lit(0)).alias("start"),
                       F.least(F.col("end") - F.col("slot") * SLOT, F.lit(SLOT)).alias("end"))
    before = Window.partitionBy("userId", "slot").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    alone = parts.withColumn("start", F.greatest("start", F.max("end").over(before))).filter("end > start")
    changes = alone.select("slot", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c")).groupBy("slot", "c.at").agg(
            F.sum("c.change").alias("change"))
    counted = changes.withColumn("listeners", F.sum("change").over(Window.partitionBy("slot").orderBy("at")))
    moment = ((F.col("slot") * SLOT + F.col("at")) / 1000).cast("long")
    days = counted.groupBy(utc_day(F.col("slot") * (SLOT // 1000)).alias("day")).agg(
        F.max(F.struct("listeners", (-moment).alias("back"))).alias("peak"),
        F.sum(-F.col("change") * F.col("at")).alias("played"))
    return days.select("day", F.col("peak.listeners").alias("peak_listeners"), (-F.col("peak.back")).alias("peak_ts"),
                       (F.col("played") / (MS_PER_DAY * 1000.0)).alias("avg_listeners"))


def numbered_artists(heard: DataFrame, least_fans: int) -> DataFrame:
    """Artists with at least ``least_fans`` listeners: ``artist``, ``fans`` and a ``number`` that grows with the name.

    The rows are stored, since each further use must see the same numbers.
    """
    fans = heard.groupBy("artist").agg(F.count("*").alias("fans")).filter(F.col("fans") >= least_fans)
    return cut_lineage(fans.orderBy("artist").withColumn("number", F.monotonically_increasing_id()))


def similar_artists(likes: DataFrame, fans: DataFrame, least_common: int = 3, best: int = 10) -> DataFrame:
    """For each artist the ``best`` most similar ones: the numbers ``artist`` and ``other``.

    ``likes`` has one row per ``userId`` and ``artist`` (a number), ``fans`` the listeners
    of each ``number``. Similarity is the share of common listeners among those of either;
    artists with fewer than ``least_common`` have none. There are far more pairs of artists
    within users than of anything else, so a pair is counted by two numbers alone.
    """
    # Few bytes of likes make very many pairs, so the users are dealt to all cores whatever their size.
    dealt = likes.repartition(4 * likes.sparkSession.sparkContext.defaultParallelism, "userId")
    pairs = dealt.join(dealt.select("userId", F.col("artist").alias("other")), "userId")
    common = pairs.filter(F.col("artist") < F.col("other")).groupBy("artist", "other").agg(
        F.count("*").alias("common")).filter(F.col("common") >= least_common)
    for name, count in (("artist", "own"), ("other", "others")):
        common = common.join(fans.select(F.col("number").alias(name), F.col("fans").alias(count)), name)
    likeness = F.col("common") / (F.col("own") + F.col("others") - F.col("common"))
    both = common.select(F.explode(F.array(
        F.struct("artist", "other", likeness.alias("likeness")),
        F.struct(F.col("other").alias("artist"), F.col("artist").alias("other"), likeness.alias("likeness")))).alias(
            "pair")).select("pair.*")
    place = F.row_number().over(Window.partitionBy("artist").orderBy(F.desc("likeness"), "other"))
    return both.withColumn("place", place).filter(F.col("place") <= best).select("artist", "other")


def recommended_artists(listens: DataFrame, best: int = 10, least_common: int = 3) -> DataFrame:
    """For each user the ``best`` artists that most of the user's artists suggest and the user hasn't heard."""
    heard = identified_events(listens).filter(F.col("artist").isNotNull()).select("userId", "artist").distinct()
    # Artists with too few listeners are similar to none, so they neither suggest nor are suggested.
    artists = numbered_artists(heard, least_common)
    likes = cut_lineage(heard.join(artists, "artist").select("userId", F.col("number").alias("artist")))
    suggested = likes.join(similar_artists(likes, artists, least_common), "artist").groupBy(
        "userId", F.col("other").alias("artist")).agg(F.count("*").alias("score"))
    new = suggested.join(likes, ["userId", "artist"], "left_anti").withColumnRenamed("artist", "number").join(
        artists, "number")
    rank = F.row_number().over(Window.partitionBy("userId").orderBy(F.desc("score"), F.desc("fans"), "number"))
    return new.withColumn("rank", rank).filter(F.col("rank") <= best).select("userId", "rank", "artist", "score")
