"""Vendor indicators with planted errors are flagged; row order and copies don't matter."""

import pytest

from tickloom.plans import bar_comparisons


def test_every_bar_of_either_side_has_a_row(spark, odd_dir):
    from tickloom.plans.tick_indicators import tick_bars

    rows = bar_comparisons.vendor_vs_tick_bars(spark, odd_dir)
    n = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    assert n["both"] + n["ticks"] == tick_bars(spark, odd_dir).count()
    vendor = spark.read.parquet(f"{odd_dir}/vendor_bars.parquet").select("stock", "date").distinct().count()
    assert n["both"] + n.get("vendor", 0) == vendor
