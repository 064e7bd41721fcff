"""Severity of each alert kind and the rank the marts use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def brute_force_severity(failed_attempts: Column, threshold: int) -> Column:
    """``critical`` at three times the threshold or more, else ``high``."""
    return F.when(failed_attempts >= F.lit(3 * threshold), "critical").otherwise("high")


def port_scan_severity(distinct_ports: Column, threshold: int) -> Column:
    """``high`` at twice the threshold or more, else ``medium``."""
    return F.when(distinct_ports >= F.lit(2 * threshold), "high").otherwise("medium")


def sqli_severity(http_status: Column) -> Column:
    """``high`` when the request succeeded (status 200); anything else, null included, ``medium``."""
    return F.when(F.coalesce(http_status == 200, F.lit(False)), "high").otherwise("medium")


def severity_rank(severity: Column) -> Column:
    """critical 4, high 3, medium 2, anything else (null included) 1."""
    return (F.when(severity == "critical", 4).when(severity == "high", 3)
            .when(severity == "medium", 2).otherwise(1).cast("int"))
