"""The lake: tables that are replaced together, and empty reads of missing tables."""

import tempfile

from logwarden.schemas import QUARANTINE
from logwarden.sources.lake import Lake, read_or_empty


def test_missing_table_reads_as_empty(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
    df = lake.read("silver", "quarantine", QUARANTINE)
    assert df.count() == 0 and df.schema == QUARANTINE
    assert read_or_empty(spark, f"{lake.root}/nothing", QUARANTINE).count() == 0


def test_replace_switches_all_tables_together(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
    a = spark.range(3).selectExpr("id")
    b = spark.range(5).selectExpr("id")
    lake.replace({("marts", "x"): a, ("marts", "y"): b})
    lake.replace({("marts", "x"): b, ("marts", "y"): a})
    assert lake.read("marts", "x", b.schema).count() == 5
    assert lake.read("marts", "y", a.schema).count() == 3


def test_staged_version_is_invisible_until_published(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
    x, two, seven = ("marts", "x"), spark.range(2), spark.range(7)
    lake.replace({x: two})
    version = lake.stage({x: seven})
    assert lake.read(*x, two.schema).count() == 2
    assert lake.read_staged(*x, version, two.schema).count() == 7
    lake.publish(version, [x])
    assert lake.read(*x, two.schema).count() == 7
    lake.stage({("marts", "y"): two})  # and no version of it is ever published
    assert lake.read("marts", "y", two.schema).count() == 0


def test_views_follow_the_current_versions(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-test-"))
    names = ("seen_x", "seen_y")
    for size in (2, 5):
        lake.replace({("marts", name): spark.range(size) for name in names})
        if size == 2:
            for name in names:
                lake.create_view("marts", name, spark.range(1).schema)
        assert [spark.table(name).count() for name in names] == [size, size]
