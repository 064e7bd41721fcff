"""Streaming: stream equals batch on closed windows, restarts add nothing, late rows are
dropped only by stateful tables and are counted. All events are made up for the tests."""

import datetime as dt
import tempfile
from tests.helpers import  messages_df

T = dt.datetime(2026, 12, 1, 1, 0)


def _write_batch(spark, feed, rows):
    messages_df(spark, rows).coalesce(1).write.mode("append").parquet(feed)


def test_only_rows_with_a_match_are_compared_whole(spark):
    """Rows that the table lacks are written where they are; a batch that is there in part is completed."""
    from logwarden.operators.matching import repeated_hashes, told_apart

    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    new = spark.createDataFrame([(2, None), (3, "c"), (4, "d"), (5, "e"), (5, "e")], "k int, v string")
    alone, others = told_apart(new, ["k", "v"], repeated_hashes(["k", "v"], old, new).cache())
    assert [tuple(r) for r in alone.collect()] == [(4, "d")]
    assert sorted(r.k for r in others.collect()) == [2, 3, 5, 5]
