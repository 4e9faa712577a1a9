"""Physical-plan checks: filters and column choices reach the Parquet scan,
and the bar and indicator stages shuffle no more than they must."""

import re

from tickloom.plans import bar_reports, tick_indicators


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange ", plan))


def test_report_start_is_pushed_into_the_scan(spark, sf_small):
    plan = _plan(bar_reports.report_bars(spark, sf_small))
    assert "GreaterThanOrEqual(date,2020-01-01" in plan
    assert "ReadSchema: struct<stock:string,date:timestamp,close:double>" in plan


def test_minute_bars_shuffle_narrow_trades_then_partial_bars(spark, sf_small):
    plan = _plan(tick_indicators.minute_bars_from_ticks(spark, sf_small))
    assert _exchanges(plan) == 2
    final, partial = plan.index("Exchange hashpartitioning(symbol"), plan.index("partial_min_by(price")
    assert final < partial, "trades become partial bars before the second shuffle"
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<tick_id:bigint,symbol:string,ts:timestamp,received_at:timestamp," \
           "price:double,size:bigint>" in plan
