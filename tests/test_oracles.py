"""Each SQL-expressible job against DuckDB SQL that states the same result, on the small
scale and on the odd copy of the tables (nulls, repeats, repeated keys)."""

import pytest

from tickloom.operators.bars import OHLCV_BARS_SQL
from tickloom.plans import bar_comparisons, bar_reports, deliveries, run_reports, tick_audits, tick_indicators
from tests.helpers import assert_frames_match, duckdb_on

CASES = {
    "ohlcv_bars": (tick_indicators.minute_bars_from_ticks, OHLCV_BARS_SQL),
    "typical_price": (tick_indicators.typical_price_by_bar, tick_indicators.TYPICAL_PRICE_SQL),
    "true_range": (tick_indicators.true_range_by_bar, tick_indicators.TRUE_RANGE_SQL),
    "sma": (tick_indicators.simple_moving_averages, tick_indicators.SMA_SQL),
    "bollinger": (tick_indicators.bollinger_bands, tick_indicators.BOLLINGER_SQL),
    "trima": (tick_indicators.triangular_moving_averages, tick_indicators.TRIMA_SQL),
    "apo": (tick_indicators.absolute_price_oscillator, tick_indicators.APO_SQL),
    "ppo": (tick_indicators.percentage_price_oscillator, tick_indicators.PPO_SQL),
    "cci": (tick_indicators.commodity_channel_index, tick_indicators.CCI_SQL),
    "momentum": (tick_indicators.price_momentum, tick_indicators.MOMENTUM_SQL),
    "roc": (tick_indicators.rate_of_change, tick_indicators.ROC_SQL),
    "stoch_fast": (tick_indicators.fast_stochastic, tick_indicators.STOCH_FAST_SQL),
    "stoch_slow": (tick_indicators.slow_stochastic, tick_indicators.STOCH_SLOW_SQL),
    "williams_r": (tick_indicators.williams_percent_r, tick_indicators.WILLIAMS_R_SQL),
    "ultimate_oscillator": (tick_indicators.ultimate_oscillator, tick_indicators.ULTIMATE_OSCILLATOR_SQL),
    "beta": (tick_indicators.rolling_beta, tick_indicators.BETA_SQL),
    "ema": (tick_indicators.exponential_moving_averages, tick_indicators.EMA_SQL),
    "macd": (tick_indicators.macd_lines, tick_indicators.MACD_SQL),
    "rsi": (tick_indicators.relative_strength_index, tick_indicators.RSI_SQL),
    "stoch_rsi": (tick_indicators.stochastic_rsi, tick_indicators.STOCH_RSI_SQL),
    "atr": (tick_indicators.average_true_range, tick_indicators.ATR_SQL),
    "adx": (tick_indicators.average_directional_index, tick_indicators.ADX_SQL),
    "kama": (tick_indicators.kaufman_adaptive_averages, tick_indicators.KAMA_SQL),
    "late_tick_audit": (tick_audits.late_tick_audit, tick_audits.LATE_TICK_AUDIT_SQL),
    "tick_quality_profile": (tick_audits.tick_quality_profile, tick_audits.TICK_QUALITY_PROFILE_SQL),
    "bar_quality_profile": (bar_reports.bar_quality_profile, bar_reports.BAR_QUALITY_PROFILE_SQL),
    "column_profile": (bar_reports.bar_column_profile, bar_reports.COLUMN_PROFILE_SQL),
    "price_describe": (bar_reports.price_summary, bar_reports.PRICE_DESCRIBE_SQL),
    "bar_dedup": (bar_reports.distinct_bar_rows, bar_reports.BAR_DEDUP_SQL),
    "bar_resample": (bar_reports.hourly_bars, bar_reports.BAR_RESAMPLE_SQL),
    "bars_since": (bar_reports.report_bars, bar_reports.BARS_SINCE_SQL),
    "stock_bars": (bar_reports.stock_bars, bar_reports.STOCK_BARS_SQL),
    "exclude_symbols": (bar_reports.stocks_without_indexes, bar_reports.EXCLUDE_SYMBOLS_SQL),
    "trend_series": (bar_reports.trend_series, bar_reports.TREND_SERIES_SQL),
    "close_histogram": (bar_reports.close_histogram, bar_reports.CLOSE_HISTOGRAM_SQL),
    "split_point": (bar_reports.bar_split_point, bar_reports.SPLIT_POINT_SQL),
    "time_split": (bar_reports.bar_time_split, bar_reports.TIME_SPLIT_SQL),
    "feature_columns": (bar_reports.feature_column_list, bar_reports.FEATURE_COLUMNS_SQL),
    "bar_gaps": (bar_reports.bar_gaps, bar_reports.BAR_GAPS_SQL),
    "bar_upsert": (deliveries.bar_upsert, deliveries.BAR_UPSERT_SQL),
    "run_comparison": (run_reports.run_comparison, run_reports.RUN_COMPARISON_SQL),
    "vendor_vs_tick_bars": (bar_comparisons.vendor_vs_tick_bars, bar_comparisons.VENDOR_VS_TICK_BARS_SQL),
    "feature_importances": (run_reports.feature_importances, run_reports.FEATURE_IMPORTANCES_SQL),
    "rank_features": (run_reports.rank_features, run_reports.RANK_FEATURES_SQL),
    "importance_report": (run_reports.importance_report, run_reports.IMPORTANCE_REPORT_SQL),
    "top_features": (run_reports.top_features, run_reports.TOP_FEATURES_SQL),
    "abs_error": (run_reports.forecast_errors, run_reports.ABS_ERROR_SQL),
    "actual_vs_predicted": (run_reports.actual_vs_predicted, run_reports.ACTUAL_VS_PREDICTED_SQL),
    "distinct_symbols": (run_reports.forecast_stocks, run_reports.DISTINCT_SYMBOLS_SQL),
    "regression_metrics": (run_reports.regression_metrics, run_reports.REGRESSION_METRICS_SQL),
    "regression_metrics_by_stock": (run_reports.regression_metrics_by_stock,
                                    run_reports.REGRESSION_METRICS_BY_STOCK_SQL),
    "error_histogram": (run_reports.error_histogram, run_reports.ERROR_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, sf_small, name):
    job, sql = CASES[name]
    assert_frames_match(job(spark, sf_small), duckdb_on(sf_small).execute(sql).df())


ODD_CASES = ["bar_gaps", "vendor_vs_tick_bars", "bar_upsert", "run_comparison", "ohlcv_bars", "sma", "cci", "ema", "stoch_rsi", "adx", "kama", "bar_quality_profile", "column_profile", "price_describe",
             "bar_dedup", "bar_resample", "trend_series", "close_histogram", "regression_metrics",
             "error_histogram", "importance_report", "late_tick_audit", "tick_quality_profile"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_duckdb_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_frames_match(job(spark, odd_dir), duckdb_on(odd_dir).execute(sql).df())
