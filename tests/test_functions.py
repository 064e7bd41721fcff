"""Column functions: injection signatures, severities, event-time parsing and text decoding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logwarden.functions import (brute_force_severity, decode_utf8, is_injection,
                                 parse_event_time, port_scan_severity, severity_rank,
                                 sqli_severity, timestamp_text)

# Made-up paths. For each signature, some that match and some that nearly do.
ATTACKS = [
    "/cart?item=7' or '1'='1' -- ", "/cart?item=7' OR 1 = 1", "/cart?item=7'\x0bor\x0b'1'='1",
    "/report?year=2020 union select name from staff", "/report?year=2020 UnIoN\tSeLeCt 1",
    "/profile?name=kim'--", "/notes/part--two",
    "/tags;drop table tags", "/tags; \n DROP \r\n TABLE tags",
]
BENIGN = [
    "/", "/cart?item=7", "/cart?item=7' or 2=2", "/cart?item=for 1=1",
    "/report?topic=union+selection", "/report?topic=unionselect", "/report?x=union%20select%201",
    "/notes/part-two", "/tags;drop-table", "/tags drop table tags",
]


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_signature_matches_attacks_and_spares_benign_paths(spark):
    assert _eval(spark, ATTACKS, is_injection) == [True] * len(ATTACKS)
    assert _eval(spark, BENIGN, is_injection) == [False] * len(BENIGN)


def test_null_path_is_not_an_injection(spark):
    assert _eval(spark, [None], is_injection) == [False]


def test_signature_folds_only_ascii_case(spark):
    # The Kelvin sign folds to "k" only under Unicode case folding; "table" has no "k", so use
    # the long s, which folds to "s" under Unicode rules: "union ſelect" must not match.
    assert _eval(spark, ["/x?q=union ſelect"], is_injection) == [False]


@pytest.mark.parametrize("n,expected", [(10, "high"), (29, "high"), (30, "critical")])
def test_brute_force_severity(spark, n, expected):
    assert _eval(spark, [n], lambda c: brute_force_severity(c, 10), "v long") == [expected]


@pytest.mark.parametrize("n,expected", [(20, "medium"), (39, "medium"), (40, "high")])
def test_port_scan_severity(spark, n, expected):
    assert _eval(spark, [n], lambda c: port_scan_severity(c, 20), "v long") == [expected]


def test_injection_severity(spark):
    assert _eval(spark, [200, 403, None], sqli_severity, "v int") == ["high", "medium", "medium"]


def test_severity_rank(spark):
    got = _eval(spark, ["critical", "high", "medium", "low", None, "HIGH"], severity_rank)
    assert got == [4, 3, 2, 1, 1, 1]


def test_event_time_accepts_iso_8601_forms(spark):
    got = _eval(spark, [
        "2026-12-01T00:00:27.467436+00:00", "2026-12-01T00:00:27.467Z",
        "2026-12-01T02:02:44.872889+01:00", "2026-12-01T00:00:27", "2026-12-01 00:00:27",
        "2026-12-01T00:00:27-05:30",
    ], parse_event_time)
    assert got == [
        dt.datetime(2026, 12, 1, 0, 0, 27, 467436), dt.datetime(2026, 12, 1, 0, 0, 27, 467000),
        dt.datetime(2026, 12, 1, 1, 2, 44, 872889), dt.datetime(2026, 12, 1, 0, 0, 27),
        dt.datetime(2026, 12, 1, 0, 0, 27), dt.datetime(2026, 12, 1, 5, 30, 27),
    ]


def test_event_time_rejects_other_text_without_failing(spark):
    bad = ["garbled-time", "N/A", "12/03/2026 10:00", "", None, "2026", "10:00:00",
           "2026-02-30T00:00:00", " 2026-12-01T00:00:27", "2026-12-01T00:00:27\n"]
    assert _eval(spark, bad, parse_event_time) == [None] * len(bad)


def test_timestamp_text_trims_fraction(spark):
    values = [dt.datetime(2026, 9, 1, 0, 1), dt.datetime(2026, 9, 1, 0, 1, 2, 500000),
              dt.datetime(2026, 9, 1, 0, 1, 2, 123456)]
    got = _eval(spark, values, timestamp_text, "v timestamp")
    assert got == ["2026-09-01 00:01:00", "2026-09-01 00:01:02.5", "2026-09-01 00:01:02.123456"]


def test_decode_replaces_invalid_utf8(spark):
    got = _eval(spark, [bytearray(b"ab\xff\xfec"), bytearray("é".encode()), None], decode_utf8,
                "v binary")
    assert got == [b"ab\xff\xfec".decode("utf-8", "replace"), "é", None]
