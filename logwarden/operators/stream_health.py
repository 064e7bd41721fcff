"""Whether the log stream is complete: hosts that fell silent, and rows that a watermark loses as late.

Both put all events in order of time. A window over the whole history, or over a busy host, would be one
task, so events are ordered within short spans and only one row a span is ordered across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.times import hour_floor, minute_floor
from logwarden.schemas import POSITION

_MICROS_PER_MINUTE = 60 * 1_000_000


def longest_silences(events: DataFrame) -> DataFrame:
    """Each host's longest time without an event, and how many events other hosts sent meanwhile.

    Times are broker times (``kafka_ts``), so a host's own clock doesn't matter. The time from a host's last
    event to the newest of all is a silence too, with a null ``silent_until``. Of equally long ones the
    earliest is taken, and one that ended before one that did not. ``events`` are read several times.
    """
    times = (events.filter(F.col("kafka_ts").isNotNull()).groupBy("host", "kafka_ts")
             .agg(F.count(F.lit(1)).alias("n")).withColumn("hour", hour_floor(F.col("kafka_ts"))))
    newest = F.lit(events.agg(F.max("kafka_ts")).first()[0]).cast("timestamp")

    def silence(start: Column, end: Column) -> Column:
        """Ordered by what makes a silence the one to report."""
        start_micros = F.unix_micros(start)
        return F.struct((F.unix_micros(F.coalesce(end, newest)) - start_micros).alias("length"),
                        (-start_micros).alias("earlier"), end.isNotNull().alias("ended"),
                        start.alias("silent_from"), end.alias("silent_until"))

    at = F.col("kafka_ts")
    following = F.lead("kafka_ts").over(Window.partitionBy("host", "hour").orderBy("kafka_ts"))
    hours = (times.filter(F.col("host").isNotNull()).withColumn("following", following)
             .groupBy("host", "hour").agg(
                 F.min("kafka_ts").alias("first"), F.max("kafka_ts").alias("last"),
                 F.max(F.when(F.col("following").isNotNull(), silence(at, F.col("following")))).alias("inside"),
                 F.max(F.when(F.col("n") > 1, silence(at, at))).alias("at_once")))
    next_hour = F.lead("first").over(Window.partitionBy("host").orderBy("hour"))
    longest = (hours.withColumn("next_first", next_hour)
               .withColumn("longest", F.array_max(F.array(
                   "inside", "at_once", silence(F.col("last"), F.col("next_first")))))
               .groupBy("host").agg(F.max("longest").alias("s"), F.max("last").alias("last_seen"))
               .select("host", "s.silent_from", "s.silent_until", "last_seen"))

    # No event of the host itself lies inside its silence, so those of all hosts are counted: how many came
    # before its end, less those up to its start. Both ends are put in order among the events.
    before, event, after = 0, 1, 2
    until = F.coalesce("silent_until", newest)
    ends = longest.select("host", F.explode(F.array(
        F.struct(F.col("silent_from").alias("at"), F.lit(after).alias("place"), F.lit(-1).alias("sign")),
        F.struct(until.alias("at"), F.when(F.col("silent_until").isNull(), after).otherwise(before).alias("place"),
                 F.lit(1).alias("sign")))).alias("e")).select("host", "e.*", F.lit(0).cast("long").alias("n"))
    sent = times.groupBy(F.col("kafka_ts").alias("at")).agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("hour").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, 0)
    placed = (ends.unionByName(sent.withColumn("place", F.lit(event)), allowMissingColumns=True)
              .withColumn("hour", hour_floor(F.col("at"))).withColumn("in_hour", F.sum("n").over(in_order)))
    hourly = times.groupBy("hour").agg(F.sum("n").alias("n"))
    earlier = hourly.select("hour", (F.sum("n").over(Window.orderBy("hour")) - F.col("n")).alias("earlier"))
    elsewhere = (placed.filter(F.col("host").isNotNull()).join(earlier, "hour").groupBy("host")
                 .agg(F.greatest(F.sum(F.col("sign") * (F.col("earlier") + F.col("in_hour"))), F.lit(0))
                      .alias("events_elsewhere")))
    return longest.join(elsewhere, "host").select("host", "silent_from", "silent_until", "events_elsewhere",
                                                  "last_seen")


def watermark_tuning(valid: DataFrame) -> DataFrame:
    """Rows that each stateful table of the stream would lose as late, for every watermark delay in whole
    minutes at which that changes.

    Valid events (with their position) are taken one by one in the order of the broker. ``lost_true_clocks``
    is what would be lost if no event were dated later than its arrival.
    """
    failed_login = (F.col("source") == "auth") & (F.col("outcome") == "failure")
    tables = F.array_compact(F.array(F.lit("events"), F.when(failed_login, F.lit("alerts_bruteforce")),
                                     F.when(F.col("source") == "firewall", F.lit("alerts_portscan"))))
    rows = valid.select(F.explode(tables).alias("table_name"), "kafka_ts", *POSITION, "event_ts",
                        F.least("event_ts", "kafka_ts").alias("true_ts"),
                        minute_floor(F.col("kafka_ts")).alias("minute"))
    earlier_minutes = Window.partitionBy("table_name").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("table_name", "minute").agg(F.max("event_ts").alias("m"), F.max("true_ts").alias("t"))
               .select("table_name", "minute", F.max("m").over(earlier_minutes).alias("m"),
                       F.max("t").over(earlier_minutes).alias("t")))
    earlier_rows = (Window.partitionBy("table_name", "minute").orderBy("kafka_ts", *POSITION)
                    .rowsBetween(Window.unboundedPreceding, -1))
    ordered = (rows.withColumn("in_m", F.max("event_ts").over(earlier_rows))
               .withColumn("in_t", F.max("true_ts").over(earlier_rows)).join(minutes, ["table_name", "minute"]))

    def needed(greatest: Column) -> Column:
        """The least delay that keeps a row. An event is lost behind the watermark, a window's row once the
        watermark reaches the end of its minute."""
        behind = F.unix_micros(greatest) - F.unix_micros("event_ts")
        closed = F.unix_micros(greatest) - F.unix_micros(minute_floor(F.col("event_ts"))) - _MICROS_PER_MINUTE
        delay = (F.when(F.col("table_name") == "events", F.ceil(behind / _MICROS_PER_MINUTE))
                 .otherwise(F.floor(closed / _MICROS_PER_MINUTE) + 1))
        return F.greatest(F.coalesce(delay, F.lit(0)), F.lit(0)).cast("long")

    counts = (ordered.select("table_name", F.explode(F.array(
        F.struct(needed(F.greatest("m", "in_m")).alias("delay_minutes"), F.lit(1).alias("a"), F.lit(0).alias("b")),
        F.struct(needed(F.greatest("t", "in_t")).alias("delay_minutes"), F.lit(0).alias("a"), F.lit(1).alias("b")),
        F.struct(F.lit(0).cast("long").alias("delay_minutes"), F.lit(0).alias("a"), F.lit(0).alias("b")))).alias("d"))
        .groupBy("table_name", "d.delay_minutes").agg(F.sum("d.a").alias("a"), F.sum("d.b").alias("b")))
    longer = (Window.partitionBy("table_name").orderBy(F.col("delay_minutes").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("table_name", "delay_minutes",
                         F.coalesce(F.sum("a").over(longer), F.lit(0)).alias("lost"),
                         F.coalesce(F.sum("b").over(longer), F.lit(0)).alias("lost_true_clocks"))
