"""Every version of each reading, with the time it was current.

A report made some time ago used the readings as they stood then. The history
gives them back: ``as_of`` returns the readings that a clean of the topic would
have given at any instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.operators.cleaning import TOPIC_ARRIVAL
from thermolake.operators.validation import tag_messages
from thermolake.schema import HOME, MEASURES, TS

SINCE, UNTIL = "valid_from", "valid_to"


def reading_history(messages: DataFrame) -> DataFrame:
    """One row per version of a reading: its key, ``valid_from``, ``valid_to`` (null for the current one) and measures.

    A valid message becomes current when it is published, unless a message that
    comes later in (partition, offset) order was published before it. Of
    messages published at one instant, the last in that order counts. Versions
    with equal measures that follow each other are one.

    The messages of a reading are sorted once, and every step below uses that
    order, so the topic is shuffled a single time.
    """
    valid = tag_messages(messages).filter(F.col("reason").isNull())
    sent = valid.select(
        HOME, F.col("ts").alias(TS), F.col("published_at").cast("timestamp_ntz").alias(SINCE),
        F.struct(*TOPIC_ARRIVAL).alias("__arrival"), F.struct(*MEASURES).alias("__values"),
    )
    in_time = Window.partitionBy(HOME, TS).orderBy(SINCE, "__arrival")
    latest_before = F.max("__arrival").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    staged = sent.withColumn("__latest", latest_before).withColumn("__next", F.lead(SINCE).over(in_time))
    settled = F.col("__next").isNull() | (F.col("__next") > F.col(SINCE))
    current = staged.filter(settled & (F.col("__latest").isNull() | (F.col("__arrival") > F.col("__latest"))))
    changed = current.withColumn("__before", F.lag("__values").over(in_time)).filter(
        F.col("__before").isNull() | (F.col("__values") != F.col("__before"))
    )
    return changed.withColumn(UNTIL, F.lead(SINCE).over(in_time)).select(HOME, TS, SINCE, UNTIL, "__values.*")


def as_of(history: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """The readings that were current at ``instant``."""
    at = instant if isinstance(instant, Column) else F.lit(instant.isoformat(" ")).cast("timestamp_ntz")
    return history.filter((F.col(SINCE) <= at) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > at))).drop(SINCE, UNTIL)
