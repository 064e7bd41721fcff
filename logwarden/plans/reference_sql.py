"""DuckDB SQL that states independently what the batch jobs compute, over the source tables
registered as views under their names (``log_messages``, ``landed_messages``,
``alerts_bruteforce``, ``alerts_portscan``, ``alerts_sqli``). The tests run each statement and
compare it with the Spark job. Timestamps come out as UTC ``TIMESTAMP`` values.

Regular expressions spell out ASCII letter cases and the whitespace set (space, tab, CR, LF,
FF, VT), because DuckDB's engine folds Unicode case and its ``\\s`` lacks VT.
"""

from __future__ import annotations

_WS = r"[ \t\r\n\f\v]"


def _ci(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


# The four injection signatures, written for DuckDB.
INJECTION_REGEX = "|".join([
    f"'{_WS}*{_ci('or')}{_WS}*'?1'?{_WS}*={_WS}*'?1",
    f"{_ci('union')}{_WS}+{_ci('select')}",
    "--",
    f";{_WS}*{_ci('drop')}{_WS}+{_ci('table')}",
]).replace("'", "''")

_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _int_field(name: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(j->>'$.{name}' AS {sql_type}) END AS {name}")


def _layers(messages: str) -> str:
    """CTEs from landed rows ``messages`` (topic, partition, offset, kafka_ts, raw_json) to
    ``classified``, ``valid`` and ``clean``."""
    strings = ["event_id", "ts", "source", "host", "src_ip", "dst_ip", "user", "outcome",
               "http_method", "http_path", "user_agent"]
    fields = ",\n    ".join([f"j->>'$.{n}' AS \"{n}\"" for n in strings]
                            + [_int_field("dst_port", "INTEGER"),
                               _int_field("http_status", "INTEGER"),
                               _int_field("bytes", "BIGINT")])
    return f"""
landed AS ({messages}),
objects AS (
  SELECT *, CASE WHEN raw_json IS NOT NULL AND json_valid(raw_json)
                      AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM landed),
fields AS (
  SELECT topic, "partition", "offset", kafka_ts, raw_json,
    {fields}
  FROM objects),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '{_ISO}') THEN timezone('UTC', TRY_CAST(
      CASE WHEN regexp_matches(ts, '{_ZONE}') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ))
    END AS event_ts
  FROM fields),
classified AS (
  SELECT *, CASE WHEN event_id IS NULL THEN 'missing_event_id'
                 WHEN event_ts IS NULL THEN 'unparseable_timestamp'
                 WHEN src_ip IS NULL THEN 'missing_src_ip'
                 WHEN source IS NULL OR source NOT IN ('auth', 'firewall', 'web')
                   THEN 'unknown_source' END AS rejection_reason
  FROM timed),
valid AS (SELECT * FROM classified WHERE rejection_reason IS NULL),
clean AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY kafka_ts, event_ts, "partition", "offset") = 1)"""


# Topic messages, one landed row per position (copies are identical).
_TOPIC = """SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS kafka_ts,
         try(decode(value)) AS raw_json
  FROM log_messages"""

# The raw archive, the earliest landing of each position standing for it.
_ARCHIVE = """SELECT topic, "partition", "offset", timezone('UTC', kafka_ts) AS kafka_ts, raw_json
  FROM landed_messages
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingested_at) = 1"""


def _detections(events: str) -> str:
    """CTEs ``bf``, ``ps`` and ``sqli``: the three detections over ``events``."""
    return f"""
bf AS (
  SELECT date_trunc('minute', event_ts) AS window_start,
         date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end, src_ip,
         count(*) AS failed_attempts, count(DISTINCT "user") AS distinct_users,
         coalesce(list_sort(list(DISTINCT "user") FILTER (WHERE "user" IS NOT NULL)), [])
           AS targeted_users,
         'brute_force' AS alert_type,
         CASE WHEN count(*) >= 30 THEN 'critical' ELSE 'high' END AS severity
  FROM {events} WHERE source = 'auth' AND outcome = 'failure'
  GROUP BY 1, 2, 3 HAVING count(*) >= 10),
ps AS (
  SELECT date_trunc('minute', event_ts) AS window_start,
         date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end, src_ip,
         count(DISTINCT dst_port) AS distinct_ports, count(*) AS connection_attempts,
         coalesce(list_sort(list(DISTINCT dst_ip) FILTER (WHERE dst_ip IS NOT NULL)), [])
           AS target_hosts,
         'port_scan' AS alert_type,
         CASE WHEN count(DISTINCT dst_port) >= 40 THEN 'high' ELSE 'medium' END AS severity
  FROM {events} WHERE source = 'firewall'
  GROUP BY 1, 2, 3 HAVING count(DISTINCT dst_port) >= 20),
sqli AS (
  SELECT event_ts, src_ip, host, http_method, http_path, http_status, user_agent,
         'sql_injection' AS alert_type,
         CASE WHEN http_status = 200 THEN 'high' ELSE 'medium' END AS severity
  FROM {events}
  WHERE source = 'web' AND http_path IS NOT NULL
    AND regexp_matches(http_path, '{INJECTION_REGEX}'))"""


def _ts_text(col: str) -> str:
    return (f"(strftime({col}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({col}) % 1000000 <> 0 "
            f"THEN '.' || rtrim(lpad(CAST(epoch_us({col}) % 1000000 AS VARCHAR), 6, '0'), '0') "
            f"ELSE '' END)")


def _marts(bf: str, ps: str, sqli: str) -> str:
    """CTEs ``staged``, ``facts`` and ``actors`` over three alert relations with UTC times."""
    return f"""
stg_bf AS (
  SELECT window_start AS detected_at, src_ip, alert_type, severity,
         CAST(failed_attempts AS BIGINT) AS event_count,
         'failed logins: ' || failed_attempts || ', users targeted: ' || distinct_users
           AS evidence
  FROM {bf}),
stg_ps AS (
  SELECT window_start AS detected_at, src_ip, alert_type, severity,
         CAST(connection_attempts AS BIGINT) AS event_count,
         'distinct ports probed: ' || distinct_ports AS evidence
  FROM {ps}),
stg_sqli AS (
  SELECT event_ts AS detected_at, src_ip, alert_type, severity, CAST(1 AS BIGINT) AS event_count,
         http_method || ' ' || http_path || ' -> ' || http_status AS evidence
  FROM {sqli}),
staged AS (SELECT * FROM stg_bf UNION ALL SELECT * FROM stg_ps UNION ALL SELECT * FROM stg_sqli),
facts AS (
  SELECT md5(alert_type || src_ip || {_ts_text('detected_at')} || evidence) AS alert_id,
         detected_at, src_ip, alert_type, severity, event_count, evidence,
         CAST(CASE severity WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2
              ELSE 1 END AS INTEGER) AS severity_rank
  FROM staged),
actors AS (
  SELECT src_ip, count(*) AS total_alerts,
         count(DISTINCT alert_type) AS attack_techniques,
         coalesce(list_sort(list(DISTINCT alert_type) FILTER (WHERE alert_type IS NOT NULL)), [])
           AS alert_types,
         min(detected_at) AS first_seen, max(detected_at) AS last_seen,
         CAST(sum(severity_rank) * count(DISTINCT alert_type) AS BIGINT) AS risk_score
  FROM facts GROUP BY src_ip)"""


_STORED = f"""
bf_utc AS (SELECT * REPLACE (timezone('UTC', window_start) AS window_start,
                             timezone('UTC', window_end) AS window_end) FROM alerts_bruteforce),
ps_utc AS (SELECT * REPLACE (timezone('UTC', window_start) AS window_start,
                             timezone('UTC', window_end) AS window_end) FROM alerts_portscan),
sqli_utc AS (SELECT * REPLACE (timezone('UTC', event_ts) AS event_ts) FROM alerts_sqli),
feed AS (
  SELECT window_start AS detected_at, src_ip, alert_type, severity FROM bf_utc
  UNION ALL SELECT window_start, src_ip, alert_type, severity FROM ps_utc
  UNION ALL SELECT event_ts, src_ip, alert_type, severity FROM sqli_utc),
{_marts('bf_utc', 'ps_utc', 'sqli_utc')}"""

_BF_COLS = ("window_start, window_end, src_ip, failed_attempts, distinct_users, targeted_users, "
            "alert_type, severity")
_PS_COLS = ("window_start, window_end, src_ip, distinct_ports, connection_attempts, target_hosts, "
            "alert_type, severity")

SIGNATURE_MATCHES_SQL = f"""WITH {_layers(_TOPIC)}
SELECT http_path, coalesce(regexp_matches(http_path, '{INJECTION_REGEX}'), false) AS is_injection
FROM (SELECT DISTINCT http_path FROM valid WHERE source = 'web')"""

BRUTE_FORCE_ALERTS_SQL = f"WITH {_layers(_TOPIC)}, {_detections('valid')}\nSELECT {_BF_COLS} FROM bf"
PORT_SCAN_ALERTS_SQL = f"WITH {_layers(_TOPIC)}, {_detections('valid')}\nSELECT {_PS_COLS} FROM ps"
INJECTION_ALERTS_SQL = f"WITH {_layers(_TOPIC)}, {_detections('valid')}\nSELECT * FROM sqli"

DETECTIONS_ON_CLEAN_EVENTS_SQL = f"""WITH {_layers(_TOPIC)}, {_detections('clean')}
SELECT window_start AS detected_at, src_ip, alert_type, severity,
       CAST(failed_attempts AS BIGINT) AS event_count FROM bf
UNION ALL SELECT window_start, src_ip, alert_type, severity, connection_attempts FROM ps
UNION ALL SELECT event_ts, src_ip, alert_type, severity, CAST(1 AS BIGINT) FROM sqli"""

INGEST_COUNTS_SQL = f"""WITH {_layers(_TOPIC)}
SELECT (SELECT count(*) FROM log_messages) AS input_rows,
       (SELECT count(*) FROM landed) AS landed,
       (SELECT count(*) FROM classified WHERE rejection_reason IS NOT NULL) AS quarantined,
       (SELECT count(*) FROM valid) AS valid,
       (SELECT count(*) FROM clean) AS clean,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM clean) AS redelivered"""

QUARANTINE_BY_REASON_SQL = f"""WITH {_layers(_TOPIC)}
SELECT rejection_reason, count(*) AS records FROM classified
WHERE rejection_reason IS NOT NULL GROUP BY 1"""

REDELIVERED_EVENTS_SQL = f"""WITH {_layers(_TOPIC)}
SELECT event_id, count(*) AS copies, min(kafka_ts) AS first_kafka_ts,
       max(kafka_ts) AS last_kafka_ts,
       (epoch_us(max(kafka_ts)) - epoch_us(min(kafka_ts))) / 1e6 AS spread_seconds
FROM valid GROUP BY event_id HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = f"""WITH {_layers(_TOPIC)}
SELECT event_id, source, src_ip, event_ts, kafka_ts,
       (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1e6 AS delay_seconds
FROM valid WHERE epoch_us(kafka_ts) - epoch_us(event_ts) > 600000000"""

MINUTE_VOLUME_SQL = f"""WITH {_layers(_TOPIC)}
SELECT date_trunc('minute', event_ts) AS minute, source, count(*) AS events
FROM clean GROUP BY 1, 2"""

MINUTE_VOLUME_PIVOT_SQL = f"""WITH {_layers(_TOPIC)},
volume AS (SELECT date_trunc('minute', event_ts) AS minute, source, count(*) AS events
           FROM clean GROUP BY 1, 2)
SELECT minute,
       CAST(sum(events) FILTER (WHERE source = 'auth') AS BIGINT) AS auth,
       CAST(sum(events) FILTER (WHERE source = 'firewall') AS BIGINT) AS firewall,
       CAST(sum(events) FILTER (WHERE source = 'web') AS BIGINT) AS web
FROM volume GROUP BY minute"""

OVERVIEW_COUNTS_SQL = f"""WITH {_layers(_TOPIC)}, {_STORED}
SELECT (SELECT count(*) FROM clean) AS events,
       (SELECT count(DISTINCT src_ip) FROM clean) AS unique_source_ips,
       (SELECT count(*) FROM classified WHERE rejection_reason IS NOT NULL) AS quarantined,
       (SELECT count(*) FROM feed) AS alerts"""

MESSAGES_TO_THREAT_ACTORS_SQL = f"""WITH {_layers(_TOPIC)}, {_detections('valid')},
{_marts('bf', 'ps', 'sqli')}
SELECT * FROM actors"""

STAGED_BRUTE_FORCE_SQL = f"WITH {_STORED}\nSELECT * FROM stg_bf"
STAGED_PORT_SCAN_SQL = f"WITH {_STORED}\nSELECT * FROM stg_ps"
STAGED_INJECTION_SQL = f"WITH {_STORED}\nSELECT * FROM stg_sqli"
ALERT_FEED_SQL = f"WITH {_STORED}\nSELECT * FROM feed"
ALERT_FACTS_SQL = f"WITH {_STORED}\nSELECT * FROM facts"
ALERTS_DAILY_SQL = f"""WITH {_STORED}
SELECT CAST(detected_at AS DATE) AS alert_date, alert_type, severity, count(*) AS alert_count,
       count(DISTINCT src_ip) AS distinct_attackers
FROM facts GROUP BY 1, 2, 3"""
THREAT_ACTORS_SQL = f"WITH {_STORED}\nSELECT * FROM actors"
RISK_RANKING_SQL = f"""WITH {_STORED}
SELECT row_number() OVER (ORDER BY risk_score DESC, src_ip ASC NULLS LAST) AS position, *
FROM actors"""
ALERTS_BY_TYPE_SQL = f"WITH {_STORED}\nSELECT alert_type, count(*) AS alerts FROM feed GROUP BY 1"
ALERTS_BY_SEVERITY_SQL = f"WITH {_STORED}\nSELECT severity, count(*) AS alerts FROM feed GROUP BY 1"
LATEST_ALERTS_SQL = f"""WITH {_STORED}
SELECT row_number() OVER (ORDER BY detected_at DESC, src_ip ASC NULLS LAST,
                          alert_type ASC NULLS LAST, severity ASC NULLS LAST) AS position, *
FROM (SELECT * FROM feed ORDER BY detected_at DESC, src_ip ASC NULLS LAST,
      alert_type ASC NULLS LAST, severity ASC NULLS LAST LIMIT 50)"""
RECENT_CRITICAL_ALERTS_SQL = f"""WITH {_STORED}
SELECT alert_type, src_ip, evidence, detected_at FROM facts
WHERE severity = 'critical' AND detected_at >= timezone('UTC', now()) - INTERVAL 1 HOUR"""


def _check(model: str, column: str, test: str, failures: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, "
            f"CAST(({failures}) AS BIGINT) AS failures")


_SEV = "('critical', 'high', 'medium', 'low')"
_TYPES = "('brute_force', 'port_scan', 'sql_injection')"
_CHECKS = []
for _rel, _model in (("stg_bf", "stg_alerts_bruteforce"), ("stg_ps", "stg_alerts_portscan"),
                     ("stg_sqli", "stg_alerts_sqli")):
    _CHECKS += [
        _check(_model, "detected_at", "not_null",
               f"SELECT count(*) FROM {_rel} WHERE detected_at IS NULL"),
        _check(_model, "src_ip", "not_null", f"SELECT count(*) FROM {_rel} WHERE src_ip IS NULL"),
        _check(_model, "severity", "accepted_values",
               f"SELECT count(DISTINCT severity) FROM {_rel} WHERE severity NOT IN {_SEV}"),
    ]
_CHECKS += [
    _check("fct_security_alerts", "alert_id", "not_null",
           "SELECT count(*) FROM facts WHERE alert_id IS NULL"),
    _check("fct_security_alerts", "alert_id", "unique",
           "SELECT count(*) FROM (SELECT alert_id FROM facts WHERE alert_id IS NOT NULL "
           "GROUP BY 1 HAVING count(*) > 1)"),
    _check("fct_security_alerts", "alert_type", "accepted_values",
           f"SELECT count(DISTINCT alert_type) FROM facts WHERE alert_type NOT IN {_TYPES}"),
    _check("dim_threat_actors", "src_ip", "not_null",
           "SELECT count(*) FROM actors WHERE src_ip IS NULL"),
    _check("dim_threat_actors", "src_ip", "unique",
           "SELECT count(*) FROM (SELECT src_ip FROM actors WHERE src_ip IS NOT NULL "
           "GROUP BY 1 HAVING count(*) > 1)"),
]
ALERT_QUALITY_CHECKS_SQL = (f"WITH {_STORED}\nSELECT *, failures = 0 AS passed FROM (\n"
                            + "\nUNION ALL ".join(_CHECKS) + ")")

REPLAY_TABLE_COUNTS_SQL = f"""WITH {_layers(_ARCHIVE)}, {_detections('valid')}
SELECT 'clean_events' AS table_name, (SELECT count(*) FROM clean) AS row_count
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM classified WHERE rejection_reason IS NOT NULL)
UNION ALL SELECT 'alerts_bruteforce', (SELECT count(*) FROM bf)
UNION ALL SELECT 'alerts_portscan', (SELECT count(*) FROM ps)
UNION ALL SELECT 'alerts_sqli', (SELECT count(*) FROM sqli)"""

# Windows a stream has closed once it has read everything: the watermark trails the newest
# event time of the detection's own rows by two minutes.
_CLOSED = """window_end <= (SELECT max(event_ts) - INTERVAL 2 MINUTE FROM valid
                           WHERE {cond})"""
STREAM_BRUTE_FORCE_SQL = (f"WITH {_layers(_TOPIC)}, {_detections('valid')}\nSELECT {_BF_COLS} FROM bf WHERE "
                          + _CLOSED.format(cond="source = 'auth' AND outcome = 'failure'"))
STREAM_PORT_SCAN_SQL = (f"WITH {_layers(_TOPIC)}, {_detections('valid')}\nSELECT {_PS_COLS} FROM ps WHERE "
                        + _CLOSED.format(cond="source = 'firewall'"))
STREAM_LAKE_COUNTS_SQL = f"""WITH {_layers(_TOPIC)}, {_detections('valid')}
SELECT 'raw_events' AS table_name, (SELECT count(*) FROM landed) AS row_count
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM classified WHERE rejection_reason IS NOT NULL)
UNION ALL SELECT 'events', (SELECT count(*) FROM clean)
UNION ALL SELECT 'alerts_bruteforce', (SELECT count(*) FROM bf WHERE
  {_CLOSED.format(cond="source = 'auth' AND outcome = 'failure'")})
UNION ALL SELECT 'alerts_portscan', (SELECT count(*) FROM ps WHERE
  {_CLOSED.format(cond="source = 'firewall'")})
UNION ALL SELECT 'alerts_sqli', (SELECT count(*) FROM sqli)"""
STREAMED_ALERT_FACTS_SQL = f"""WITH {_layers(_TOPIC)}, {_detections('valid')},
bf_closed AS (SELECT * FROM bf WHERE {_CLOSED.format(cond="source = 'auth' AND outcome = 'failure'")}),
ps_closed AS (SELECT * FROM ps WHERE {_CLOSED.format(cond="source = 'firewall'")}),
{_marts('bf_closed', 'ps_closed', 'sqli')}
SELECT * FROM facts"""

# The message layers, every column except the landing time, which is the time a job runs.
# These keep the raw text, so they decode bytes that are not UTF-8 with U+FFFD replacement via
# ``utf8_replace(blob)``, which DuckDB lacks and the caller registers (Python's
# ``bytes.decode("utf-8", "replace")``). The statements above only need whether text decodes.
_TOPIC_TEXT = _TOPIC.replace("try(decode(value))", "utf8_replace(value)")

PARSED_EVENTS_SQL = f"""WITH {_layers(_TOPIC_TEXT)}
SELECT raw_json, kafka_ts, event_id, ts, source, host, src_ip, dst_ip, dst_port, "user", outcome,
       http_method, http_path, http_status, user_agent, bytes, event_ts
FROM timed"""
QUARANTINED_MESSAGES_SQL = f"""WITH {_layers(_TOPIC_TEXT)}
SELECT raw_json, kafka_ts, rejection_reason FROM classified WHERE rejection_reason IS NOT NULL"""
VALID_EVENTS_SQL = f"""WITH {_layers(_TOPIC_TEXT)}
SELECT kafka_ts, event_id, source, host, src_ip, dst_ip, dst_port, "user", outcome, http_method,
       http_path, http_status, user_agent, bytes, event_ts
FROM valid"""
CLEAN_EVENTS_SQL = f"""WITH {_layers(_TOPIC_TEXT)}
SELECT kafka_ts, event_id, source, host, src_ip, dst_ip, dst_port, "user", outcome, http_method,
       http_path, http_status, user_agent, bytes, event_ts, CAST(event_ts AS DATE) AS event_date
FROM clean"""

ALERTS_HOURLY_SQL = f"""WITH {_STORED}
SELECT date_trunc('hour', detected_at) AS alert_hour, alert_type, severity,
       count(*) AS alert_count, count(DISTINCT src_ip) AS distinct_attackers
FROM facts GROUP BY 1, 2, 3"""

LANDING_PROGRESS_SQL = f"""WITH {_layers(_TOPIC)}
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       max(kafka_ts) AS latest_kafka_ts
FROM landed GROUP BY 1, 2"""

COMPROMISED_LOGINS_SQL = f"""WITH {_layers(_TOPIC)},
failures AS (SELECT *, date_trunc('minute', event_ts) AS window_start FROM valid
             WHERE source = 'auth' AND outcome = 'failure'),
raised AS (SELECT src_ip, window_start, count(*) AS failed_attempts FROM failures
           GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT c.event_id, c.event_ts, c.host, c.src_ip, c."user", r.window_start, r.failed_attempts
FROM clean c JOIN raised r ON c.src_ip = r.src_ip
WHERE c.source = 'auth' AND c.outcome = 'success' AND c.event_ts < r.window_start + INTERVAL 1 HOUR
  AND c.event_ts > (SELECT min(f.event_ts) FROM failures f WHERE f.src_ip = r.src_ip
                    AND f.window_start = r.window_start AND f."user" = c."user")
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY r.window_start DESC) = 1"""

ALERT_INCIDENTS_SQL = f"""WITH {_STORED},
spaced AS (SELECT *, coalesce(detected_at > lag(detected_at) OVER (PARTITION BY src_ip ORDER BY detected_at)
                              + INTERVAL 1 HOUR, true) AS opens FROM facts),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY src_ip ORDER BY detected_at) AS incident
             FROM spaced)
SELECT src_ip, min(detected_at) AS started_at, max(detected_at) AS ended_at, count(*) AS total_alerts,
       coalesce(list_sort(list(DISTINCT alert_type) FILTER (WHERE alert_type IS NOT NULL)), []) AS alert_types,
       max(severity_rank) AS severity_rank
FROM numbered GROUP BY src_ip, incident"""

ATTACK_TARGETS_SQL = f"""WITH {_STORED},
named AS (
  SELECT 'user' AS target_type, unnest(list_distinct(targeted_users)) AS target, src_ip,
         window_start AS seen FROM bf_utc
  UNION ALL SELECT 'address', unnest(list_distinct(target_hosts)), src_ip, window_start FROM ps_utc
  UNION ALL SELECT 'host', host, src_ip, event_ts FROM sqli_utc)
SELECT target_type, target, count(*) AS total_alerts, count(DISTINCT src_ip) AS distinct_attackers,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM named WHERE target IS NOT NULL GROUP BY 1, 2"""

THRESHOLD_TUNING_SQL = f"""WITH {_layers(_TOPIC)},
counted AS (
  SELECT 'brute_force' AS alert_type, src_ip, count(*) AS n FROM valid
  WHERE source = 'auth' AND outcome = 'failure' GROUP BY src_ip, date_trunc('minute', event_ts)
  UNION ALL
  SELECT 'port_scan', src_ip, count(DISTINCT dst_port) FROM valid
  WHERE source = 'firewall' GROUP BY src_ip, date_trunc('minute', event_ts)),
steps AS (SELECT DISTINCT alert_type, n AS threshold FROM counted WHERE n > 0)
SELECT s.alert_type, s.threshold, count(*) AS alerts, count(DISTINCT c.src_ip) AS attackers
FROM steps s JOIN counted c ON c.alert_type = s.alert_type AND c.n >= s.threshold GROUP BY 1, 2"""

_LOGINS = """source = 'auth' AND outcome = 'success'"""

COMPROMISED_ACCOUNT_ACCESS_SQL = COMPROMISED_LOGINS_SQL.replace("\nSELECT c.event_id", ",\nfallen AS (SELECT c.event_id", 1) + f"""),
accounts AS (SELECT "user", min(event_ts) AS compromised_at FROM fallen GROUP BY 1)
SELECT c."user", c.host, c.src_ip, a.compromised_at, count(*) AS logins, min(c.event_ts) AS first_login,
       max(c.event_ts) AS last_login,
       EXISTS (SELECT 1 FROM fallen f WHERE f."user" = c."user" AND f.src_ip = c.src_ip) AS attacker_address
FROM clean c JOIN accounts a ON c."user" = a."user"
WHERE {_LOGINS} AND c.event_ts >= a.compromised_at GROUP BY ALL"""

# The period before, as a query of its own, as its steps have the same names.
_LOGINS_BEFORE = f"""SELECT * FROM (WITH {_layers(_ARCHIVE)} SELECT "user", host FROM clean WHERE {_LOGINS}
  AND "user" IS NOT NULL AND host IS NOT NULL)"""

NEW_HOST_LOGINS_SQL = f"""WITH before AS ({_LOGINS_BEFORE}), {_layers(_TOPIC)}
SELECT "user", host, min(event_ts) AS first_login, count(*) AS logins, list_sort(list(DISTINCT src_ip)) AS src_ips,
       (SELECT list_sort(list(DISTINCT b.host)) FROM before b WHERE b."user" = c."user") AS usual_hosts
FROM clean c WHERE {_LOGINS} AND "user" IN (SELECT "user" FROM before) AND host IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM before b WHERE b."user" = c."user" AND b.host = c.host)
GROUP BY "user", host"""

RETURNING_ATTACKERS_SQL = f"""WITH {_layers(_TOPIC)}, {_STORED}
SELECT c.src_ip, c.source, c.host, a.risk_score, a.last_seen, count(*) AS events,
       min(c.event_ts) AS first_event_ts, max(c.event_ts) AS last_event_ts
FROM clean c JOIN actors a ON c.src_ip = a.src_ip AND c.event_ts > a.last_seen GROUP BY ALL"""

SLOW_PORT_SCANS_SQL = f"""WITH {_layers(_TOPIC)},
flows AS (SELECT *, CAST(event_ts AS DATE) AS day FROM clean WHERE source = 'firewall'),
busiest AS (SELECT day, src_ip, max(ports) AS ports FROM (
  SELECT day, src_ip, count(DISTINCT dst_port) AS ports FROM flows
  GROUP BY day, src_ip, date_trunc('minute', event_ts)) GROUP BY 1, 2)
SELECT f.day, f.src_ip, count(DISTINCT dst_port) AS distinct_ports, b.ports AS busiest_minute_ports,
       count(*) AS connection_attempts,
       coalesce(list_sort(list(DISTINCT dst_ip) FILTER (WHERE dst_ip IS NOT NULL)), []) AS target_hosts
FROM flows f JOIN busiest b ON f.day = b.day AND f.src_ip = b.src_ip WHERE b.ports < 20
GROUP BY f.day, f.src_ip, b.ports HAVING count(DISTINCT dst_port) >= 20"""

LONGEST_SILENCES_SQL = f"""WITH {_layers(_TOPIC)},
gaps AS (SELECT host, kafka_ts AS silent_from,
                lead(kafka_ts) OVER (PARTITION BY host ORDER BY kafka_ts) AS silent_until,
                max(kafka_ts) OVER (PARTITION BY host) AS last_seen
         FROM clean WHERE host IS NOT NULL),
longest AS (SELECT * FROM gaps QUALIFY row_number() OVER (PARTITION BY host ORDER BY
  coalesce(silent_until, (SELECT max(kafka_ts) FROM clean)) - silent_from DESC, silent_from,
  silent_until IS NULL) = 1)
SELECT host, silent_from, silent_until, (SELECT count(*) FROM clean c WHERE c.host IS DISTINCT FROM l.host
         AND c.kafka_ts > l.silent_from AND (l.silent_until IS NULL OR c.kafka_ts < l.silent_until))
         AS events_elsewhere, last_seen
FROM longest l"""

WATERMARK_TUNING_SQL = f"""WITH {_layers(_TOPIC)},
fed AS (SELECT 'events' AS table_name, *, event_ts AS kept_until FROM valid
  UNION ALL SELECT 'alerts_bruteforce', *, date_trunc('minute', event_ts) + INTERVAL 59999999 MICROSECOND
  FROM valid WHERE source = 'auth' AND outcome = 'failure'
  UNION ALL SELECT 'alerts_portscan', *, date_trunc('minute', event_ts) + INTERVAL 59999999 MICROSECOND
  FROM valid WHERE source = 'firewall'),
behind AS (SELECT table_name, epoch_us(max(event_ts) OVER earlier) - epoch_us(kept_until) AS late,
                  epoch_us(max(least(event_ts, kafka_ts)) OVER earlier) - epoch_us(kept_until) AS late_true
           FROM fed WINDOW earlier AS (PARTITION BY table_name ORDER BY kafka_ts, topic, "partition", "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
delays AS (SELECT DISTINCT table_name, unnest([0, CAST(ceil(greatest(late, 0) / 6e7) AS BIGINT),
                                               CAST(ceil(greatest(late_true, 0) / 6e7) AS BIGINT)]) AS delay_minutes
           FROM behind)
SELECT d.table_name, d.delay_minutes, count_if(late > d.delay_minutes * 60000000) AS lost,
       count_if(late_true > d.delay_minutes * 60000000) AS lost_true_clocks
FROM delays d JOIN behind b ON d.table_name = b.table_name
WHERE d.delay_minutes IS NOT NULL GROUP BY 1, 2"""

# Both inputs as one log: of a position the archive's earliest landing, else the topic's message.
_HISTORY = f"""SELECT topic, "partition", "offset", kafka_ts, raw_json FROM (
    SELECT *, 0 AS again FROM ({_ARCHIVE}) UNION ALL BY NAME SELECT *, 1 AS again FROM ({_TOPIC}))
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY again) = 1"""

BACKFILLED_LAKE_SQL = f"""WITH {_layers(_HISTORY)}, {_detections('valid')},
days AS (
  SELECT 'raw_events' AS table_name, kafka_ts AS dated FROM landed
  UNION ALL SELECT 'quarantine', kafka_ts FROM classified WHERE rejection_reason IS NOT NULL
  UNION ALL SELECT 'events', event_ts FROM clean
  UNION ALL SELECT 'alerts_bruteforce', window_start FROM bf
  UNION ALL SELECT 'alerts_portscan', window_start FROM ps
  UNION ALL SELECT 'alerts_sqli', event_ts FROM sqli)
SELECT table_name, CAST(dated AS DATE) AS day, count(*) AS row_count FROM days GROUP BY 1, 2"""
