"""The layers derived from one set of landed messages: raw, parsed, quarantine, valid, clean
and the alerts, each a lazy DataFrame.

In an exported topic, rows with the same topic, partition and offset are identical copies.
Such copies are removed as late as possible: every layer keeps only a slice of the messages
(quarantined rows, one log source, injections), and that slice is de-duplicated after it is
taken, so the shuffle that removes copies moves the slice rather than every raw message. The
clean events need no separate step: their de-duplication on ``event_id`` already keeps one copy.

In a re-landed archive, rows of one position can differ (a later landing may hold other bytes),
so the earliest landing of each position is chosen first, before any rule looks at the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.config import DEFAULTS
from logwarden.functions.signatures import is_injection
from logwarden.operators import alerts, dedup, detect
from logwarden.operators.landing import land_messages
from logwarden.operators.matching import repeated_hashes
from logwarden.operators.parsing import parse_events, parse_landed
from logwarden.operators.quality import checked_messages, classify, quarantine_rows, valid_rows
from logwarden.schemas import (BRUTE_FORCE_FIELDS, INJECTION_FIELDS, PORT_SCAN_FIELDS, POSITION,
                               QUARANTINE_COLUMNS, RAW_EVENTS, RULE_FIELDS, VALID_COLUMNS)
from logwarden.session import materialize

RAW_COLUMNS = [f.name for f in RAW_EVENTS.fields]


class MessageLayers:
    """Layers over landed rows.

    ``positions_unique`` is false when the rows may repeat a position as identical copies
    (an exported topic); those are removed per slice. It is true for a table already holding
    one row per position.
    """

    def __init__(self, landed: DataFrame, positions_unique: bool = False):
        self.landed = landed.select(*RAW_COLUMNS)
        self.positions_unique = positions_unique
        self._classified: DataFrame | None = None

    def parsed_once(self, fields: tuple[str, ...] | None = None) -> MessageLayers:
        """These layers over parsed rows written as a table, for jobs that build several layers; with
        ``fields``, only those and the rule fields. Only rejected rows keep their text."""
        kept = MessageLayers(self.landed, self.positions_unique)
        kept._classified = materialize(checked_messages(self.landed, fields), "classified")
        return kept

    @classmethod
    def from_messages(cls, messages: DataFrame, ingested_at: Column | None = None):
        return cls(land_messages(messages, ingested_at), positions_unique=False)

    @classmethod
    def from_archive(cls, archive: DataFrame):
        """A raw archive in which a position may have been landed more than once; the earliest
        landing stands for the message."""
        earliest = dedup.keep_first(archive.select(*RAW_COLUMNS), POSITION, ["ingested_at"])
        return cls(earliest, positions_unique=True)

    def one_per_position(self, df: DataFrame) -> DataFrame:
        return df if self.positions_unique else df.dropDuplicates(POSITION)

    def _distinct_on(self):
        return None if self.positions_unique else POSITION

    # -- message layers ------------------------------------------------------------------------
    def raw(self) -> DataFrame:
        """One landed row per position."""
        return self.one_per_position(self.landed)

    def parsed(self) -> DataFrame:
        return parse_events(self.raw())

    def classified_fields(self, fields: tuple[str, ...] | None = None) -> DataFrame:
        """Parsed rows with their rejection reason and position, copies included, decoding
        ``fields`` besides the rule fields (all fields when None)."""
        if self._classified is not None:
            return self._classified
        return classify(parse_landed(self.landed, fields=fields))

    def quarantine(self) -> DataFrame:
        rows = quarantine_rows(self.classified_fields(RULE_FIELDS), keep=POSITION)
        return self.one_per_position(rows).select(*QUARANTINE_COLUMNS)

    def valid_with_positions(self, fields: tuple[str, ...] | None = None) -> DataFrame:
        """Valid rows with their position; copies of a position are still present."""
        return valid_rows(self.classified_fields(fields), keep=POSITION)

    def valid_events(self, fields: tuple[str, ...] | None = None) -> DataFrame:
        """One row per valid message; with ``fields``, only those payload fields (and the rule
        fields) are decoded and carried."""
        rows = self.one_per_position(self.valid_with_positions(fields))
        return rows.select(*[c for c in VALID_COLUMNS if c in rows.columns])

    def clean_events(self, fields: tuple[str, ...] | None = None) -> DataFrame:
        """One row per event ID; with ``fields``, only those payload fields (and the rule
        fields) are decoded and shuffled. Messages parsed once are cheap to read twice, so there the
        repeated IDs are looked up first."""
        valid = self.valid_with_positions(fields)
        repeated = (None if self._classified is None
                    else materialize(repeated_hashes(["event_id"], valid), "repeated-events"))
        return dedup.clean_events(valid, repeated=repeated)

    def counts(self) -> DataFrame:
        """Rows received, positions landed, quarantined, valid and clean, in one pass over one
        parse, reduced to one row per position first (its copies are identical)."""
        ok = F.col("rejection_reason").isNull()
        positions = self.classified_fields(RULE_FIELDS).groupBy(*POSITION).agg(
            F.count(F.lit(1)).alias("rows"), F.min(F.when(ok, F.col("event_id"))).alias("valid_id"))
        out = positions.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("input_rows"),
            F.count(F.lit(1)).alias("landed"),
            F.count_if(F.col("valid_id").isNull()).alias("quarantined"),
            F.count("valid_id").alias("valid"),
            F.count_distinct("valid_id").alias("clean"))
        return out.withColumn("redelivered", F.col("valid") - F.col("clean"))

    # -- detections ----------------------------------------------------------------------------
    def brute_force(self, threshold: int = DEFAULTS.brute_force_threshold,
                    events: DataFrame | None = None) -> DataFrame:
        """Over the valid events, or over ``events`` (such as clean events) when given."""
        if events is not None:
            return detect.brute_force(events, threshold)
        return detect.brute_force(self.valid_with_positions(BRUTE_FORCE_FIELDS), threshold,
                                  distinct_on=self._distinct_on())

    def port_scan(self, threshold: int = DEFAULTS.port_scan_threshold, exact: bool = True,
                  events: DataFrame | None = None) -> DataFrame:
        if events is not None:
            return detect.port_scan(events, threshold, exact=exact)
        return detect.port_scan(self.valid_with_positions(PORT_SCAN_FIELDS), threshold,
                                exact=exact, distinct_on=self._distinct_on())

    def sql_injection(self, events: DataFrame | None = None) -> DataFrame:
        if events is not None:
            return detect.sql_injection(events)
        return detect.sql_injection(self.valid_with_positions(INJECTION_FIELDS),
                                    distinct_on=self._distinct_on())

    def detection_rows(self) -> DataFrame:
        """Valid rows any detection looks at (auth failures, firewall flows, web injections),
        one per position, with the fields the three detections read. A job running all three
        writes this frame once and feeds them from it, so the messages are parsed once; Spark
        would not share the work by itself, since each detection prunes different columns."""
        wanted = (((F.col("source") == "auth") & (F.col("outcome") == "failure"))
                  | (F.col("source") == "firewall")
                  | ((F.col("source") == "web") & is_injection(F.col("http_path"))))
        fields = tuple(dict.fromkeys(BRUTE_FORCE_FIELDS + PORT_SCAN_FIELDS + INJECTION_FIELDS))
        return self.one_per_position(self.valid_with_positions(fields).filter(wanted))

    def alert_facts(self, events: DataFrame | None = None) -> DataFrame:
        """Facts built from this input's own detections rather than stored alert tables, over
        ``events`` (such as a written :meth:`detection_rows`) or the detection rows."""
        rows = self.detection_rows() if events is None else events
        return alerts.alert_facts(alerts.stage_brute_force(self.brute_force(events=rows)),
                                  alerts.stage_port_scan(self.port_scan(events=rows)),
                                  alerts.stage_sql_injection(self.sql_injection(events=rows)))
