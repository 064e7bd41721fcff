"""De-duplication: of message copies and of events delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.times import utc_date
from logwarden.operators.matching import told_apart
from logwarden.schemas import CLEAN_COLUMNS

# Of an event's copies the clean table keeps the one delivered first.
CLEAN_ORDER = ("kafka_ts", "event_ts", "partition", "offset", "ingested_at")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Expressed as ``min_by`` so Spark aggregates partially before the shuffle: a key with very
    many copies reaches its reducer as one row per map task, never as all its copies.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.min_by(packed, ordering).alias("_kept"))
            .select(*keys, "_kept.*").select(*df.columns))


def clean_events(valid: DataFrame, order: Sequence[str] = CLEAN_ORDER, repeated: DataFrame | None = None) -> DataFrame:
    """Batch: one row per ``event_id``, the earliest delivered copy, however far apart copies
    arrived, plus ``event_date``. ``valid`` must carry the ordering columns; of the event
    columns it carries only those ``valid`` has, so a job that reads a few fields shuffles only
    those. With ``repeated``, the stored hashes of event IDs that occur more than once, only the rows
    of such events are shuffled."""
    order = [c for c in order if c in valid.columns]
    if repeated is None:
        kept = keep_first(valid, ["event_id"], order)
    else:
        once, copies = told_apart(valid, ["event_id"], repeated)
        kept = once.unionByName(keep_first(copies, ["event_id"], order))
    kept = kept.withColumn("event_date", utc_date(F.col("event_ts")))
    return kept.select(*[c for c in CLEAN_COLUMNS if c in kept.columns])


def clean_events_stream(valid: DataFrame, watermark: str = "10 minutes", keep: Sequence[str] = ()) -> DataFrame:
    """Stream: each ``event_id`` written at most once while it is within the event-time
    watermark; rows already behind the watermark are dropped. ``keep`` names further columns to carry."""
    kept = (valid.withWatermark("event_ts", watermark)
            .dropDuplicatesWithinWatermark(["event_id"]))
    return kept.withColumn("event_date", utc_date(F.col("event_ts"))).select(*keep, *CLEAN_COLUMNS)
