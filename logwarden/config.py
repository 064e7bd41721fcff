"""Settings of the detections, the streaming job and the scheduled checks, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Tunable values. Every operator takes the one it needs as an argument with the same default."""

    brute_force_threshold: int = 10
    port_scan_threshold: int = 20
    window: str = "1 minute"
    dedup_watermark: str = "10 minutes"
    detection_watermark: str = "2 minutes"
    trigger_interval: str = "10 seconds"
    freshness_limit_minutes: int = 15
    report_lookback: str = "1 hour"
    latest_alerts_k: int = 50
    table_format: str = "parquet"
    # Streaming rate limits (None: take everything available) and size of the clean table's files.
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    rows_per_file: int = 1_000_000
    # Partitions of a stream's state, at most; one or two for each core. Fixed when a stream first starts.
    state_partitions: int = 16


DEFAULTS = Settings()

# Log sources a valid event may come from; anything else is quarantined.
VALID_SOURCES = ("auth", "firewall", "web")

# Values the data assertions accept.
ACCEPTED_SEVERITIES = ("critical", "high", "medium", "low")
ACCEPTED_ALERT_TYPES = ("brute_force", "port_scan", "sql_injection")
