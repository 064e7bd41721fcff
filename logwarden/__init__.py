"""logwarden: a Spark-native security-log lake.

Raw authentication, firewall and web events arrive as keyed JSON messages. The library lands
them as text, parses and validates them, quarantines bad records with a reason, removes
redelivered copies, and detects brute-force logins, port scans and SQL-injection attempts.
From the alerts it builds a fact table, a daily summary and a risk ranking of attackers,
plus monitoring reports and data-quality and freshness checks.

Every operator takes and returns a DataFrame, so the same code runs on tables and on
Structured Streaming streams.
"""

__version__ = "0.1.0"
