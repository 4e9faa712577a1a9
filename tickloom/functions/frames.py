"""The indicators over a fixed number of bars, for one ticker's arrays of bars.

``windows`` states the same indicators as Spark windows, which suits a few of
them. A job that needs them all passes each ticker's bars once and gets them from
here: a frame's sum is a handful of additions of shifted arrays, in the order in which
Spark adds the rows of a frame, so the values are the same to the last bit.
Values are NaN while an indicator warms up.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np


def _lag(x: np.ndarray, k: int) -> np.ndarray:
    return np.concatenate([np.full(min(k, len(x)), np.nan), x[:max(len(x) - k, 0)]])


def _rows(x: np.ndarray, n: int) -> list[np.ndarray]:
    """The n values of each bar's frame, oldest first."""
    return [_lag(x, k) for k in range(n - 1, -1, -1)]


def _sum(x: np.ndarray, n: int) -> np.ndarray:
    return reduce(np.add, _rows(x, n))


def _mean(x: np.ndarray, n: int) -> np.ndarray:
    return _sum(x, n) / n


def _most(x: np.ndarray, n: int) -> np.ndarray:
    return reduce(np.maximum, _rows(x, n))


def _least(x: np.ndarray, n: int) -> np.ndarray:
    return reduce(np.minimum, _rows(x, n))


def _flat(x: np.ndarray, n: int) -> np.ndarray:
    return _most(x, n) == _least(x, n)


def _covariance(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    x_mean, y_mean, total = (np.zeros(len(x)) for _ in range(3))
    for i, (a, b) in enumerate(zip(_rows(x, n), _rows(y, n)), 1):
        off = a - x_mean
        x_mean, y_mean = x_mean + off / i, y_mean + (b - y_mean) / i
        total = total + off * (b - y_mean)
    return total / n


def _variance(x: np.ndarray, n: int) -> np.ndarray:
    average, total = np.zeros(len(x)), np.zeros(len(x))
    for i, a in enumerate(_rows(x, n), 1):
        off = a - average
        average, total = average + off / i, total + off * (off - off / i)
    return total / n


def _ratio(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    """top / bottom, with 0.0 where the denominator is zero."""
    return np.where(bottom == 0, np.where(np.isnan(top), np.nan, 0.0), top / bottom)


def frame_indicators(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> dict[str, np.ndarray]:
    """All indicators of ``windows.WINDOW_INDICATORS``, for bars in the order of their dates."""
    with np.errstate(invalid="ignore", divide="ignore"):
        before = _lag(close, 1)
        typical = (high + low + close) / 3.0
        floor, top = np.minimum(low, before), np.maximum(high, before)
        out = {"typprice": typical, "trange": top - floor}
        sma = {n: _mean(close, n) for n in (3, 5, 10, 12, 15, 20, 26)}
        out |= {f"sma{n}": sma[n] for n in (5, 10, 15, 20)}
        spread = 2.0 * np.where(_flat(close, 20), 0.0, np.sqrt(_variance(close, 20)))
        out |= {"upperband": sma[20] + spread, "middleband": sma[20], "lowerband": sma[20] - spread}
        out |= {f"trima{n}": _mean(sma[math.ceil(n / 2)], n // 2 + 1) for n in (5, 10, 20)}
        out["apo"] = sma[12] - sma[26]
        out["pro"] = _ratio(100.0 * out["apo"], sma[26])
        for n in (5, 10, 15):
            level = _mean(typical, n)
            off = reduce(np.add, [np.abs(x - level) for x in _rows(typical, n)]) / n
            out[f"cci{n}"] = np.where(_flat(typical, n), 0.0, _ratio(typical - level, 0.015 * off))
        out |= {f"mom{n}": close - _lag(close, n) for n in (10, 15, 20)}
        out |= {f"roc{n}": _ratio(100.0 * (close - _lag(close, n)), _lag(close, n)) for n in (5, 10, 20)}
        most, least = _most(high, 5), _least(low, 5)
        out["fastk"] = _ratio(100.0 * (close - least), most - least)
        out["fastd"] = out["slowk"] = _mean(out["fastk"], 3)
        out["slowd"] = _mean(out["slowk"], 3)
        most, least = _most(high, 14), _least(low, 14)
        out["willr"] = _ratio(-100.0 * (most - close), most - least)
        a, b, c = (_ratio(_sum(close - floor, n), _sum(top - floor, n)) for n in (7, 14, 28))
        out["ultosc"] = 100.0 * (4.0 * a + 2.0 * b + c) / 7.0
        x, y = (np.where(_lag(side, 1) == 0, 0.0, side / _lag(side, 1) - 1.0) for side in (high, low))
        out["beta"] = np.where(_flat(x, 5), 0.0, _ratio(_covariance(x, y, 5), _variance(x, 5)))
    return out


#: Indicators that look back at single bars only; a Spark window gives them at little cost.
LOOKBACKS = ["typprice", "trange", "momentum", "roc"]
#: The columns of all others.
FRAME_COLUMNS = [c for c in frame_indicators(*np.ones((3, 1))) if not c.startswith(("typprice", "trange", "mom", "roc"))]
