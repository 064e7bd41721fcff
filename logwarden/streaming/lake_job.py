"""The streaming security lake.

One query lands the topic into ``bronze/raw_events`` and one decodes each landed message into
``silver/parsed_events``, once. Five more stream from there into ``silver/quarantine``,
``silver/events`` and the three ``gold`` alert tables, reading only the columns they need. Every table
has its own checkpoint, so each resumes on restart without duplicates or gaps, and stateful queries keep
state only until their watermark passes.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwarden.config import DEFAULTS, Settings
from logwarden.operators import dedup, detect
from logwarden.operators.landing import land_messages
from logwarden.operators.publish import encode_messages
from logwarden.operators.quality import checked_messages, quarantine_rows, valid_rows
from logwarden.schemas import CLEAN_EVENTS, LAKE_TABLES, PARSED_EVENTS, POSITION, RAW_EVENTS
from logwarden.session import use_rocksdb_state, use_utc
from logwarden.sources.lake import Lake
from logwarden.sources.topic import start_publishing
from logwarden.streaming.late_rows import LateRows
from logwarden.streaming.sinks import appends_missing, lands_new_positions

DOWNSTREAM = ("quarantine", "events", "alerts_bruteforce", "alerts_portscan", "alerts_sqli")
STATEFUL = ("events", "alerts_bruteforce", "alerts_portscan")
# Tables whose rows appear only once the watermark passes a window: a drain must run the
# batch without new data that moves the watermark, or the last closed windows stay unwritten.
EMIT_ON_WATERMARK = ("alerts_bruteforce", "alerts_portscan")
_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_CHANGE_LOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"


def downstream_frames(parsed: DataFrame, settings: Settings = DEFAULTS,
                      detect_after_dedup: bool = False) -> dict[str, DataFrame]:
    """The five tables derived from a stream (or table) of parsed messages.

    By default the detections read valid events before de-duplication, so a redelivered
    message counts twice. With ``detect_after_dedup`` they read the de-duplicated events
    instead: de-duplication and the windowed aggregation then run as two stateful steps under
    the event-time watermark of the de-duplication.
    """
    valid = valid_rows(parsed)
    clean = dedup.clean_events_stream(valid, settings.dedup_watermark)
    events, watermark = (clean, None) if detect_after_dedup else (valid, settings.detection_watermark)
    requests = dedup.clean_events_stream(valid_rows(parsed, keep=POSITION), settings.dedup_watermark,
                                         keep=POSITION) if detect_after_dedup else valid_rows(parsed, keep=POSITION)
    return {
        "quarantine": quarantine_rows(parsed, keep=POSITION),
        "events": clean,
        "alerts_bruteforce": detect.brute_force(events, settings.brute_force_threshold,
                                                settings.window, watermark=watermark),
        "alerts_portscan": detect.port_scan(events, settings.port_scan_threshold,
                                            settings.window, watermark=watermark),
        "alerts_sqli": detect.sql_injection(requests, keep=(*POSITION, "ingested_at")),
    }


@contextmanager
def _session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that a query started here keeps, while later ones get the old values."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_sink(df: DataFrame, lake: Lake, name: str, *, available_now: bool = False,
               trigger_interval: str = DEFAULTS.trigger_interval, rows_per_file: int = DEFAULTS.rows_per_file,
               state_partitions: int = DEFAULTS.state_partitions) -> StreamingQuery:
    """Append ``df`` to its lake table as a named query with its own checkpoint."""
    writes = lands_new_positions(lake, rows_per_file) if name == "raw_events" else appends_missing(lake, name, rows_per_file)
    writer = df.writeStream.queryName(name).option("checkpointLocation", lake.checkpoint(name)).foreachBatch(writes)
    spark = df.sparkSession
    values = {}
    if name in STATEFUL:
        # Each partition of the state is loaded and committed in every trigger, however few rows it has.
        values[_PARTITIONS] = str(min(state_partitions, int(spark.conf.get(_PARTITIONS))))
    if available_now:
        # A batch without data only evicts state for the other tables; skip it. The next drain would have to
        # replay a change log from the start, as a query that soon stops uploads no snapshot beside it.
        values |= {_NO_DATA_BATCHES: "true" if name in EMIT_ON_WATERMARK else "false", _CHANGE_LOG: "false"}
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger_interval)
    with _session_settings(spark, values):
        return writer.start()


@dataclass
class SecurityLakeJob:
    """The streaming queries over one lake.

    ``source`` builds the message stream (see ``logwarden.sources.topic.read_topic_stream``).
    ``run`` keeps them going on micro-batch triggers; ``drain`` processes what is available and
    stops, each step before the next, so that the later ones see all of its output.
    """

    spark: SparkSession
    lake: Lake
    source: Callable[[], DataFrame]
    settings: Settings = DEFAULTS
    detect_after_dedup: bool = False
    dropped: Counter[str] = field(default_factory=Counter)

    def _start(self, name: str, available_now: bool) -> StreamingQuery:
        return start_sink(self._frame(name), self.lake, name, available_now=available_now,
                          trigger_interval=self.settings.trigger_interval,
                          rows_per_file=self.settings.rows_per_file,
                          state_partitions=self.settings.state_partitions)

    def _frame(self, name: str) -> DataFrame:
        """The stream that a table is written from."""
        limit = self.settings.max_files_per_trigger
        if name == "raw_events":
            return land_messages(self.source())
        if name == "parsed_events":
            return checked_messages(self.lake.read_stream("bronze", "raw_events", RAW_EVENTS, limit))
        parsed = self.lake.read_stream("silver", "parsed_events", PARSED_EVENTS, limit)
        return downstream_frames(parsed, self.settings, self.detect_after_dedup)[name]

    @staticmethod
    def _steps(tables: tuple[str, ...]) -> list[list[str]]:
        """The queries that fill these tables, those that read another's output after it."""
        last = [name for name in DOWNSTREAM if name in tables]
        return [step for step in (["raw_events"] if "raw_events" in tables else [],
                                  ["parsed_events"] if last else [], last) if step]

    def run(self) -> None:
        """Run continuously; when any writer stops or fails, stop the others and re-raise."""
        use_rocksdb_state(use_utc(self.spark))
        self.spark.streams.addListener(late := LateRows())
        queries: list[StreamingQuery] = []
        try:
            for step in self._steps(("raw_events", *DOWNSTREAM)):
                queries += [self._start(name, False) for name in step]
            # Only this job's writers count; the session may have run other streams.
            while all(q.isActive for q in queries):
                time.sleep(1)
        finally:
            for q in queries:
                if q.isActive:
                    q.stop()
            self._count(late, queries)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()

    def drain(self, tables: tuple[str, ...] = ("raw_events", *DOWNSTREAM)) -> None:
        """Process everything available now and stop."""
        use_rocksdb_state(use_utc(self.spark))
        self.spark.streams.addListener(late := LateRows())
        queries: list[StreamingQuery] = []
        try:
            for step in self._steps(tables):
                queries += (started := [self._start(name, True) for name in step])
                for q in started:
                    q.awaitTermination()
        finally:
            self._count(late, queries)

    def _count(self, late: LateRows, queries: list[StreamingQuery]) -> None:
        late.settle([q for q in queries if not q.isActive])
        self.spark.streams.removeListener(late)
        for q in queries:
            self.dropped[q.name] += late.of(q)

    def publish(self, *, folder: str | None = None, bootstrap_servers: str | None = None,
                topic: str | None = None, trigger_interval: str | None = None) -> StreamingQuery:
        """Publish each event once as the clean table gains it, to a topic or a folder. The query has
        its own checkpoint, so it can start later than the others and resumes where it stopped."""
        use_utc(self.spark)
        clean = self.lake.read_stream("silver", "events", CLEAN_EVENTS, self.settings.max_files_per_trigger)
        return start_publishing(encode_messages(clean), self.lake.checkpoint("published_events"),
                                folder=folder, bootstrap_servers=bootstrap_servers, topic=topic,
                                trigger_interval=trigger_interval)

    def table(self, name: str) -> DataFrame:
        layer, schema = LAKE_TABLES[name]
        return self.lake.read(layer, name, schema)

    def dropped_by_watermark(self) -> dict[str, int]:
        """Rows that each stateful query dropped as late, over all runs of this job."""
        return {name: self.dropped[name] for name in STATEFUL}
