"""Technical indicators that finite window frames express natively.

Every indicator takes a bar DataFrame (key, date, open, high, low, close,
...) and returns it with indicator columns appended. Frames count bars, not
elapsed time, and run across sessions. A value that needs more bars than the
ticker has so far is null; after warm-up a zero denominator yields 0.0.

All indicators are assembled by one builder, ``window_indicators``, from
named intermediate columns. Requesting several indicators at once shares
their frames (the 20-bar mean serves SMA20 and the Bollinger middle band;
the 3-bar mean of %K is both fastd and slowk) and evaluates everything in at
most three Window operators over one ``partitionBy(key).orderBy(date)``
spec, so Spark needs a single exchange and sort. The per-ticker partition
is bounded by the calendar (at most one bar per minute), not by how many
trades a hot ticker prints.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RN = "_bar_no"

DEFAULTS = {
    "typprice": (),
    "trange": (),
    "sma": (5, 10, 15, 20),
    "bollinger": (20, 2.0),
    "trima": (5, 10, 20),
    "apo": (12, 26),
    "ppo": (12, 26),
    "cci": (5, 10, 15),
    "momentum": (10, 15, 20),
    "roc": (5, 10, 20),
    "stoch_fast": (5, 3),
    "stoch_slow": (5, 3, 3),
    "williams_r": (14,),
    "ultimate_oscillator": (7, 14, 28),
    "beta": (5, "low", "high"),
}


def bar_window(key: str = "symbol", date: str = "date"):
    return Window.partitionBy(key).orderBy(date)


def frame(n: int, key: str = "symbol", date: str = "date"):
    """The last ``n`` bars, this one included."""
    return bar_window(key, date).rowsBetween(1 - n, 0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, with 0.0 where the denominator is zero."""
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


class _Levels:
    """Named window columns grouped by the level at which they can be computed.

    Columns of one level depend only on earlier levels, so each level is a
    single ``withColumns`` call, i.e. one Window operator (plus a cheap
    projection for the plain expressions of that level).
    """

    def __init__(self, key: str, date: str):
        self.key, self.date = key, date
        self.levels: list[dict[str, Column]] = [{}, {}, {}, {}]
        self.exprs: list[dict[str, Column]] = [{}, {}, {}, {}]

    def win(self, level: int, name: str, expr: Column) -> str:
        self.levels[level].setdefault(name, expr)
        return name

    def expr(self, level: int, name: str, expr: Column) -> str:
        self.exprs[level].setdefault(name, expr)
        return name

    def frame(self, n: int):
        return frame(n, self.key, self.date)

    def lag(self, col: str, k: int) -> str:
        return self.win(0, f"_lag_{col}_{k}", F.lag(col, k).over(bar_window(self.key, self.date)))

    def agg(self, level: int, fn: str, col: str, n: int) -> str:
        func = {"avg": F.avg, "max": F.max, "min": F.min, "sum": F.sum, "sd": F.stddev_pop,
                "list": F.collect_list}[fn]
        return self.win(level, f"_{fn}_{col}_{n}", func(col).over(self.frame(n)))

    def apply(self, bars: DataFrame) -> DataFrame:
        out = bars
        for level in range(4):
            if self.exprs[level]:
                out = out.withColumns(self.exprs[level])
            if self.levels[level]:
                out = out.withColumns(self.levels[level])
        return out


def _ready(n: int) -> Column:
    """True once this is at least the n-th bar of its ticker."""
    return F.col(RN) >= n


def _c(name: str) -> Column:
    return F.col(name)


def window_indicators(bars: DataFrame, wanted: dict[str, tuple] | list[str],
                      key: str = "symbol", date: str = "date") -> DataFrame:
    """Append the requested indicators, sharing frames between them.

    ``wanted`` maps indicator names (see ``DEFAULTS``) to their parameters,
    or lists names to use the default parameters.
    """
    if not isinstance(wanted, dict):
        wanted = {name: DEFAULTS[name] for name in wanted}
    lv = _Levels(key, date)
    lv.win(0, RN, F.row_number().over(bar_window(key, date)))
    out: dict[str, Column] = {}

    def c1() -> Column:
        return _c(lv.lag("close", 1))

    def sma(n: int) -> Column:
        return F.when(_ready(n), _c(lv.agg(0, "avg", "close", n)))

    def fastk(n: int) -> str:
        hh, ll = _c(lv.agg(0, "max", "high", n)), _c(lv.agg(0, "min", "low", n))
        return lv.expr(1, f"_fastk_{n}", F.when(_ready(n), safe_ratio(100.0 * (_c("close") - ll), hh - ll)))

    for name, params in wanted.items():
        if name == "typprice":
            out["typprice"] = (_c("high") + _c("low") + _c("close")) / 3.0
        elif name == "trange":
            out["trange"] = F.when(_ready(2), F.greatest(_c("high"), c1()) - F.least(_c("low"), c1()))
        elif name == "sma":
            for n in params:
                out[f"sma{n}"] = sma(n)
        elif name == "bollinger":
            n, k = params
            mid = _c(lv.agg(0, "avg", "close", n))
            flat = _c(lv.agg(0, "max", "close", n)) == _c(lv.agg(0, "min", "close", n))
            sd = F.when(flat, F.lit(0.0)).otherwise(_c(lv.agg(0, "sd", "close", n)))
            out["upperband"] = F.when(_ready(n), mid + k * sd)
            out["middleband"] = F.when(_ready(n), mid)
            out["lowerband"] = F.when(_ready(n), mid - k * sd)
        elif name == "trima":
            # floor(N/2)+1-bar mean of the ceil(N/2)-bar mean.
            for n in params:
                inner = lv.expr(1, f"_trima_in_{n}", sma(math.ceil(n / 2)))
                outer = lv.agg(1, "avg", inner, n // 2 + 1)
                out[f"trima{n}"] = F.when(_ready(n), _c(outer))
        elif name == "apo":
            fast, slow = params
            out["apo"] = F.when(_ready(slow), sma(fast) - sma(slow))
        elif name == "ppo":
            fast, slow = params
            out["pro"] = F.when(_ready(slow), safe_ratio(100.0 * (sma(fast) - sma(slow)), sma(slow)))
        elif name == "cci":
            # d: mean absolute deviation of the frame's typical prices from
            # the frame mean; a flat frame yields 0.0.
            tp = lv.expr(0, "_tp", (_c("high") + _c("low") + _c("close")) / 3.0)
            for n in params:
                m = _c(lv.agg(0, "avg", tp, n))
                vals = _c(lv.agg(0, "list", tp, n))
                flat = _c(lv.agg(0, "max", tp, n)) == _c(lv.agg(0, "min", tp, n))
                dev = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + F.abs(x - m)) / n
                val = F.when(flat, F.lit(0.0)).otherwise(safe_ratio(_c(tp) - m, 0.015 * dev))
                out[f"cci{n}"] = F.when(_ready(n), val)
        elif name == "momentum":
            for n in params:
                out[f"mom{n}"] = F.when(_ready(n + 1), _c("close") - _c(lv.lag("close", n)))
        elif name == "roc":
            for n in params:
                prev = _c(lv.lag("close", n))
                out[f"roc{n}"] = F.when(_ready(n + 1), safe_ratio(100.0 * (_c("close") - prev), prev))
        elif name == "stoch_fast":
            n, d = params
            k = fastk(n)
            out["fastk"] = _c(k)
            out["fastd"] = F.when(_ready(n + d - 1), _c(lv.agg(1, "avg", k, d)))
        elif name == "stoch_slow":
            n, k_len, d = params
            k = fastk(n)
            slowk = lv.expr(2, f"_slowk_{n}_{k_len}", F.when(_ready(n + k_len - 1), _c(lv.agg(1, "avg", k, k_len))))
            out["slowk"] = _c(slowk)
            out["slowd"] = F.when(_ready(n + k_len + d - 2), _c(lv.agg(2, "avg", slowk, d)))
        elif name == "williams_r":
            (n,) = params
            hh, ll = _c(lv.agg(0, "max", "high", n)), _c(lv.agg(0, "min", "low", n))
            out["willr"] = F.when(_ready(n), safe_ratio(-100.0 * (hh - _c("close")), hh - ll))
        elif name == "ultimate_oscillator":
            # a_n = sum(close - min(low, close[1])) / sum(true range) over n bars.
            low_ref = F.least(_c("low"), c1())
            bp = lv.expr(1, "_bp", F.when(_ready(2), _c("close") - low_ref))
            tr = lv.expr(1, "_tr", F.when(_ready(2), F.greatest(_c("high"), c1()) - low_ref))
            a = [safe_ratio(_c(lv.agg(1, "sum", bp, n)), _c(lv.agg(1, "sum", tr, n))) for n in params]
            out["ultosc"] = F.when(_ready(max(params) + 1), 100.0 * (4.0 * a[0] + 2.0 * a[1] + a[2]) / 7.0)
        elif name == "beta":
            # Least-squares slope of y's one-bar returns on x's over n bars.
            n, y, x = params

            def ret(col: str) -> Column:
                prev = _c(lv.lag(col, 1))
                return F.when(_ready(2), F.when(prev == 0, F.lit(0.0)).otherwise(F.try_divide(_c(col), prev) - 1.0))

            ry, rx = lv.expr(1, f"_ret_{y}", ret(y)), lv.expr(1, f"_ret_{x}", ret(x))
            cov = lv.win(1, f"_cov_{x}_{y}_{n}", F.covar_pop(rx, ry).over(lv.frame(n)))
            var = lv.win(1, f"_var_{x}_{n}", F.var_pop(rx).over(lv.frame(n)))
            flat = _c(lv.agg(1, "max", rx, n)) == _c(lv.agg(1, "min", rx, n))
            out["beta"] = F.when(_ready(n + 1), F.when(flat, F.lit(0.0)).otherwise(safe_ratio(_c(cov), _c(var))))
        else:
            raise ValueError(f"unknown window indicator {name!r}")

    helpers = [c for level in lv.levels + lv.exprs for c in level]
    return lv.apply(bars).withColumns(out).drop(*[h for h in helpers if h not in bars.columns])


def _one(name: str):
    def indicator(bars: DataFrame, *params, key: str = "symbol", date: str = "date") -> DataFrame:
        return window_indicators(bars, {name: tuple(params) or DEFAULTS[name]}, key, date)

    indicator.__name__ = name
    indicator.__doc__ = f"Append the {name} columns (parameters default to {DEFAULTS[name]})."
    return indicator


typical_price = _one("typprice")
true_range = _one("trange")
bollinger = _one("bollinger")
apo = _one("apo")
ppo = _one("ppo")
stoch_fast = _one("stoch_fast")
stoch_slow = _one("stoch_slow")
williams_r = _one("williams_r")
beta = _one("beta")


def sma(bars: DataFrame, periods=DEFAULTS["sma"], key: str = "symbol", date: str = "date") -> DataFrame:
    """smaN: mean of the last N closes."""
    return window_indicators(bars, {"sma": tuple(periods)}, key, date)


def trima(bars: DataFrame, periods=DEFAULTS["trima"], key: str = "symbol", date: str = "date") -> DataFrame:
    """Triangular mean: the floor(N/2)+1-bar mean of the ceil(N/2)-bar mean."""
    return window_indicators(bars, {"trima": tuple(periods)}, key, date)


def cci(bars: DataFrame, periods=DEFAULTS["cci"], key: str = "symbol", date: str = "date") -> DataFrame:
    """Commodity channel index of the typical price over each period."""
    return window_indicators(bars, {"cci": tuple(periods)}, key, date)


def momentum(bars: DataFrame, periods=DEFAULTS["momentum"], key: str = "symbol", date: str = "date") -> DataFrame:
    """momN = close - close[N]."""
    return window_indicators(bars, {"momentum": tuple(periods)}, key, date)


def roc(bars: DataFrame, periods=DEFAULTS["roc"], key: str = "symbol", date: str = "date") -> DataFrame:
    """rocN = 100 * (close - close[N]) / close[N]."""
    return window_indicators(bars, {"roc": tuple(periods)}, key, date)


def ultimate_oscillator(bars: DataFrame, periods=DEFAULTS["ultimate_oscillator"], key: str = "symbol",
                        date: str = "date") -> DataFrame:
    """ultosc = 100 * (4*a7 + 2*a14 + a28) / 7."""
    return window_indicators(bars, {"ultimate_oscillator": tuple(periods)}, key, date)


WINDOW_INDICATORS = list(DEFAULTS)
