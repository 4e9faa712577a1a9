"""Days, hours and minutes are UTC whatever the session time zone is."""

import pytest
from pyspark.sql import functions as F

from tickloom.plans import bar_reports, tick_audits, tick_indicators


def _portable(df):
    """Timestamps as epoch microseconds and dates as text: zone-free values."""
    cols = []
    for name, kind in df.dtypes:
        if kind == "timestamp":
            cols.append(F.unix_micros(name).alias(name))
        elif kind == "date":
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


@pytest.mark.parametrize("job", [tick_audits.late_tick_audit, tick_audits.approx_active_symbols,
                                 bar_reports.bar_gaps, bar_reports.hourly_bars, bar_reports.report_bars,
                                 bar_reports.bar_time_split, tick_indicators.minute_bars_from_ticks])
def test_results_do_not_move_with_the_session_zone(spark, sf_tiny, job):
    utc = _portable(job(spark, sf_tiny)).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = _portable(job(spark, sf_tiny)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(str, utc)) == sorted(map(str, shifted))
