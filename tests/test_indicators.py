"""Indicator definitions on small hand-checked series, plus properties:
warm-up lengths, ticker independence, prefix stability and ranges."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickloom.functions import windows as win

CLOSES = [10.0, 11.0, 15.0, 12.0, 18.0, 14.0]


def _bars(spark, series: dict[str, list[float]]):
    rows = []
    start = dt.datetime(2020, 1, 2, 9, 30)
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            c = float(c)
            rows.append((sym, start + dt.timedelta(minutes=i), c, c + 1.0, c - 2.0, c, 100.0))
    return spark.createDataFrame(rows, "symbol string, date timestamp, open double, high double, "
                                       "low double, close double, volume double")


def _col(df, name, sym="A"):
    return [r[name] for r in df.where(F.col("symbol") == sym).orderBy("date").collect()]


def _approx(values, expected):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, abs=1e-6)


def test_small_case_windows(spark):
    bars = _bars(spark, {"A": CLOSES})
    _approx(_col(win.sma(bars, (3,)), "sma3"), [None, None, 12, 12.666667, 15, 14.666667])
    _approx(_col(win.momentum(bars, (2,)), "mom2"), [None, None, 5, 1, 3, 2])
    _approx(_col(win.true_range(bars), "trange"), [None, 3, 5, 5, 7, 6])


def _nan_to_none(a):
    return [None if math.isnan(x) else x for x in a]


def _brute_wilder(x, n, start):
    out = [math.nan] * len(x)
    for i in range(start + n - 1, len(x)):
        if i == start + n - 1:
            out[i] = sum(x[start:start + n]) / n
        else:
            out[i] = out[i - 1] + (x[i] - out[i - 1]) / n
    return out


def test_window_indicators_are_per_ticker(spark):
    rng = np.random.default_rng(2)
    a = list(100 + np.cumsum(rng.normal(size=60)))
    b = list(30 + np.cumsum(rng.normal(size=45)))
    both = win.cci(win.stoch_slow(win.bollinger(_bars(spark, {"A": a, "B": b}))))
    alone = win.cci(win.stoch_slow(win.bollinger(_bars(spark, {"A": a}))))
    for name in ("upperband", "slowd", "cci15"):
        assert _col(both, name) == _col(alone, name)
    flat = win.bollinger(_bars(spark, {"F": [5.0] * 25}))
    assert _col(flat, "upperband", "F")[-1] == 5.0


def test_beta_takes_the_return_after_a_zero_price_as_zero(spark):
    x, y = [2.0, 0.0, 4.0, 8.0], [1.0, 2.0, 2.0, 3.0]
    start = dt.datetime(2020, 1, 2, 9, 30)
    bars = spark.createDataFrame(
        [("A", start + dt.timedelta(minutes=i), a, b, a, b, 1.0) for i, (a, b) in enumerate(zip(x, y))],
        "symbol string, date timestamp, open double, high double, low double, close double, volume double")
    # Returns of x are -1, 0 (after the zero) and 1; those of y are 1, 0 and 0.5.
    _approx(_col(win.beta(bars, 3, "close", "open"), "beta"), [None, None, None, -0.25])
