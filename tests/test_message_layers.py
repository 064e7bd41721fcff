"""The message layers against DuckDB on every column but the landing time, and published
messages parsed back, on the given tables."""

import pytest

from logwarden.operators.parsing import parse_landed
from logwarden.plans import reference_sql as sql


def test_text_behind_the_object_makes_a_message_invalid(spark):
    """Texts are made up: each starts with a valid object, and only the first two hold nothing else."""
    good = '{"event_id":"a"}'
    texts = [good, f" {good}\n", f"{good}]", f"{good}] junk [", f'{good}],[{{"event_id":"b"}}', f"{good},{good}", f"{good} x",
             f"[{good}]", f'{good},{{"event_id":"5"}}]']
    rows = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)],
                                 "offset long, raw_json string, kafka_ts timestamp, ingested_at timestamp")
    parsed = parse_landed(rows, keep=("offset",))
    assert [r.event_id for r in parsed.orderBy("offset").collect()] == ["a", "a"] + [None] * 7
    assert parsed._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
