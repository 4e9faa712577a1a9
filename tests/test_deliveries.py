"""Recurring jobs: new archives are scored once, and a delivery can be applied again."""

import glob
import os

from pyspark.sql import functions as F

from tickloom.plans import deliveries
from tickloom.plans.features import slot_names
from tickloom.plans.tick_indicators import tick_bars


def plain(df):
    return sorted(map(str, df.collect()))


def test_a_delivery_applied_twice_changes_nothing_and_other_days_stay(spark, odd_dir, scratch):
    path = os.path.join(scratch, "bars")
    deliveries.store_bars(tick_bars(spark, odd_dir), path)
    vendor = spark.read.parquet(f"{odd_dir}/vendor_bars.parquet")
    days = [str(r[0]) for r in spark.read.parquet(path).select("day").distinct().orderBy("day").collect()]
    delivery = vendor.where(F.to_date("date") != F.lit(days[0]))
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/day={days[0]}/*.parquet")}
    once = plain(deliveries.apply_delivery(delivery, path))
    again = deliveries.apply_delivery(delivery, path)
    assert plain(again) == once and before and {p: os.stat(p).st_mtime_ns for p in before} == before
    assert again.where("action != 'inserted'").count() == tick_bars(spark, odd_dir).count()
