"""Indicator jobs over one-minute bars built from the raw trade feed.

Every job reads ``trade_ticks``, builds minute bars with ``ohlcv_bars`` and
returns one row per ticker and bar: ``symbol``, ``date`` and its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import recurrences as rec
from tickloom.functions import windows as win
from tickloom.operators.bars import ohlcv_bars
from tickloom.sources.tables import read_table

BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def tick_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute bars of every ticker in the trade feed."""
    return ohlcv_bars(read_table(spark, base_dir, "trade_ticks"))


def minute_bars_from_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """open/high/low/close/volume/n_trades per ticker and UTC minute."""
    return tick_bars(spark, base_dir).select(*BAR_COLUMNS, "n_trades")


def _windowed(spark, base_dir, fn, cols) -> DataFrame:
    return fn(tick_bars(spark, base_dir)).select("symbol", "date", *cols)


def _recurrent(spark, base_dir, family) -> DataFrame:
    bars = tick_bars(spark, base_dir).select("symbol", "date", "high", "low", "close")
    out = rec.recurrence_indicators(bars, [family], keep=["symbol", "date", "high", "low", "close"])
    return out.select("symbol", "date", *rec.FAMILIES[family])


def typical_price_by_bar(spark, base_dir):
    return _windowed(spark, base_dir, win.typical_price, ["typprice"])


def true_range_by_bar(spark, base_dir):
    return _windowed(spark, base_dir, win.true_range, ["trange"])


def simple_moving_averages(spark, base_dir):
    return _windowed(spark, base_dir, win.sma, ["sma5", "sma10", "sma15", "sma20"])


def bollinger_bands(spark, base_dir):
    return _windowed(spark, base_dir, win.bollinger, ["upperband", "middleband", "lowerband"])


def triangular_moving_averages(spark, base_dir):
    return _windowed(spark, base_dir, win.trima, ["trima5", "trima10", "trima20"])


def absolute_price_oscillator(spark, base_dir):
    return _windowed(spark, base_dir, win.apo, ["apo"])


def percentage_price_oscillator(spark, base_dir):
    return _windowed(spark, base_dir, win.ppo, ["pro"])


def commodity_channel_index(spark, base_dir):
    return _windowed(spark, base_dir, win.cci, ["cci5", "cci10", "cci15"])


def price_momentum(spark, base_dir):
    return _windowed(spark, base_dir, win.momentum, ["mom10", "mom15", "mom20"])


def rate_of_change(spark, base_dir):
    return _windowed(spark, base_dir, win.roc, ["roc5", "roc10", "roc20"])


def fast_stochastic(spark, base_dir):
    return _windowed(spark, base_dir, win.stoch_fast, ["fastk", "fastd"])


def slow_stochastic(spark, base_dir):
    return _windowed(spark, base_dir, win.stoch_slow, ["slowk", "slowd"])


def williams_percent_r(spark, base_dir):
    return _windowed(spark, base_dir, win.williams_r, ["willr"])


def ultimate_oscillator(spark, base_dir):
    return _windowed(spark, base_dir, win.ultimate_oscillator, ["ultosc"])


def rolling_beta(spark, base_dir):
    return _windowed(spark, base_dir, win.beta, ["beta"])


def exponential_moving_averages(spark, base_dir):
    return _recurrent(spark, base_dir, "ema")


def macd_lines(spark, base_dir):
    return _recurrent(spark, base_dir, "macd")


def kaufman_adaptive_averages(spark, base_dir):
    return _recurrent(spark, base_dir, "kama")


def relative_strength_index(spark, base_dir):
    return _recurrent(spark, base_dir, "rsi")


def stochastic_rsi(spark, base_dir):
    return _recurrent(spark, base_dir, "stoch_rsi")


def average_true_range(spark, base_dir):
    return _recurrent(spark, base_dir, "atr")


def average_directional_index(spark, base_dir):
    return _recurrent(spark, base_dir, "adx")


def parabolic_sar(spark, base_dir):
    return _recurrent(spark, base_dir, "sar")


def dominant_cycle_period(spark, base_dir):
    return _recurrent(spark, base_dir, "ht_dcperiod")


def hilbert_trendline(spark, base_dir):
    return _recurrent(spark, base_dir, "ht_trendline")


# DuckDB SQL stating the same results. Every query starts from the same minute bars (first
# delivery of each trade, normalised ticker, UTC minute) numbered per ticker.
_BARS = """
WITH firsts AS (
    SELECT tick_id, upper(trim(symbol)) AS symbol,
           arg_min_null(ts, received_at) AS ts, arg_min_null(price, received_at) AS price,
           arg_min_null(size, received_at) AS size
    FROM trade_ticks GROUP BY tick_id, upper(trim(symbol))
), bars AS (
    SELECT symbol, date_trunc('minute', ts) AS date,
           arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (ts, tick_id)) AS close, CAST(sum(size) AS DOUBLE) AS volume
    FROM firsts GROUP BY symbol, date_trunc('minute', ts)
), b AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS c1,
           lag(high) OVER (PARTITION BY symbol ORDER BY date) AS h1,
           lag(low) OVER (PARTITION BY symbol ORDER BY date) AS l1
    FROM bars
)
"""


def _frame(n: int) -> str:
    return f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


# Typical price of each bar.
TYPICAL_PRICE_SQL = _BARS + "SELECT symbol, date, (high + low + close) / 3.0 AS typprice FROM b"

# True range against the previous close.
TRUE_RANGE_SQL = _BARS + """
SELECT symbol, date,
       CASE WHEN rn >= 2 THEN greatest(high, c1) - least(low, c1) END AS trange
FROM b"""

# Simple moving averages of close.
SMA_SQL = _BARS + f"""
SELECT symbol, date,
       CASE WHEN rn >= 5 THEN avg(close) OVER {_frame(5)} END AS sma5,
       CASE WHEN rn >= 10 THEN avg(close) OVER {_frame(10)} END AS sma10,
       CASE WHEN rn >= 15 THEN avg(close) OVER {_frame(15)} END AS sma15,
       CASE WHEN rn >= 20 THEN avg(close) OVER {_frame(20)} END AS sma20
FROM b"""

# Bollinger bands: 20-bar mean plus/minus two population deviations.
BOLLINGER_SQL = _BARS + f"""
, s AS (
    SELECT symbol, date, rn, avg(close) OVER {_frame(20)} AS m,
           CASE WHEN max(close) OVER {_frame(20)} = min(close) OVER {_frame(20)} THEN 0.0
                ELSE stddev_pop(close) OVER {_frame(20)} END AS sd
    FROM b
)
SELECT symbol, date,
       CASE WHEN rn >= 20 THEN m + 2 * sd END AS upperband,
       CASE WHEN rn >= 20 THEN m END AS middleband,
       CASE WHEN rn >= 20 THEN m - 2 * sd END AS lowerband
FROM s"""

# Triangular moving averages: a mean of means.
TRIMA_SQL = _BARS + f"""
, i AS (
    SELECT symbol, date, rn,
           CASE WHEN rn >= 3 THEN avg(close) OVER {_frame(3)} END AS i5,
           CASE WHEN rn >= 5 THEN avg(close) OVER {_frame(5)} END AS i10,
           CASE WHEN rn >= 10 THEN avg(close) OVER {_frame(10)} END AS i20
    FROM b
)
SELECT symbol, date,
       CASE WHEN rn >= 5 THEN avg(i5) OVER {_frame(3)} END AS trima5,
       CASE WHEN rn >= 10 THEN avg(i10) OVER {_frame(6)} END AS trima10,
       CASE WHEN rn >= 20 THEN avg(i20) OVER {_frame(11)} END AS trima20
FROM i"""

# Absolute price oscillator: 12-bar minus 26-bar mean of close.
APO_SQL = _BARS + f"""
SELECT symbol, date,
       CASE WHEN rn >= 26 THEN avg(close) OVER {_frame(12)} - avg(close) OVER {_frame(26)} END AS apo
FROM b"""

# Percentage price oscillator.
PPO_SQL = _BARS + f"""
, s AS (SELECT symbol, date, rn, avg(close) OVER {_frame(12)} AS f, avg(close) OVER {_frame(26)} AS sl FROM b)
SELECT symbol, date,
       CASE WHEN rn >= 26 THEN CASE WHEN sl = 0 THEN 0.0 ELSE 100.0 * (f - sl) / sl END END AS pro
FROM s"""

# Momentum: change of close over N bars.
MOMENTUM_SQL = _BARS + """
SELECT symbol, date,
       close - lag(close, 10) OVER (PARTITION BY symbol ORDER BY date) AS mom10,
       close - lag(close, 15) OVER (PARTITION BY symbol ORDER BY date) AS mom15,
       close - lag(close, 20) OVER (PARTITION BY symbol ORDER BY date) AS mom20
FROM b"""

# Rate of change of close in percent.
ROC_SQL = _BARS + """
, l AS (
    SELECT symbol, date, close,
           lag(close, 5) OVER (PARTITION BY symbol ORDER BY date) AS p5,
           lag(close, 10) OVER (PARTITION BY symbol ORDER BY date) AS p10,
           lag(close, 20) OVER (PARTITION BY symbol ORDER BY date) AS p20
    FROM b
)
SELECT symbol, date,
       CASE WHEN p5 = 0 THEN 0.0 ELSE 100.0 * (close - p5) / p5 END AS roc5,
       CASE WHEN p10 = 0 THEN 0.0 ELSE 100.0 * (close - p10) / p10 END AS roc10,
       CASE WHEN p20 = 0 THEN 0.0 ELSE 100.0 * (close - p20) / p20 END AS roc20
FROM l"""

_FASTK = f"""
, k AS (
    SELECT symbol, date, rn,
           CASE WHEN rn >= 5 THEN
               CASE WHEN max(high) OVER {_frame(5)} = min(low) OVER {_frame(5)} THEN 0.0
                    ELSE 100.0 * (close - min(low) OVER {_frame(5)})
                         / (max(high) OVER {_frame(5)} - min(low) OVER {_frame(5)}) END
           END AS fastk
    FROM b
)
"""

# Fast stochastic: %K over 5 bars and its 3-bar mean.
STOCH_FAST_SQL = _BARS + _FASTK + f"""
SELECT symbol, date, fastk, CASE WHEN rn >= 7 THEN avg(fastk) OVER {_frame(3)} END AS fastd
FROM k"""

# Slow stochastic: 3-bar mean of %K, then its 3-bar mean.
STOCH_SLOW_SQL = _BARS + _FASTK + f"""
, s AS (SELECT symbol, date, rn, CASE WHEN rn >= 7 THEN avg(fastk) OVER {_frame(3)} END AS slowk FROM k)
SELECT symbol, date, slowk, CASE WHEN rn >= 9 THEN avg(slowk) OVER {_frame(3)} END AS slowd
FROM s"""

# Williams %R over 14 bars.
WILLIAMS_R_SQL = _BARS + f"""
, r AS (SELECT symbol, date, rn, close, max(high) OVER {_frame(14)} AS hh, min(low) OVER {_frame(14)} AS ll FROM b)
SELECT symbol, date,
       CASE WHEN rn >= 14 THEN CASE WHEN hh = ll THEN 0.0 ELSE -100.0 * (hh - close) / (hh - ll) END END AS willr
FROM r"""

# Ultimate oscillator over 7, 14 and 28 bars.
ULTIMATE_OSCILLATOR_SQL = _BARS + f"""
, p AS (
    SELECT symbol, date, rn,
           CASE WHEN rn >= 2 THEN close - least(low, c1) END AS bp,
           CASE WHEN rn >= 2 THEN greatest(high, c1) - least(low, c1) END AS tr
    FROM b
), a AS (
    SELECT symbol, date, rn,
           sum(bp) OVER {_frame(7)} AS b7, sum(tr) OVER {_frame(7)} AS t7,
           sum(bp) OVER {_frame(14)} AS b14, sum(tr) OVER {_frame(14)} AS t14,
           sum(bp) OVER {_frame(28)} AS b28, sum(tr) OVER {_frame(28)} AS t28
    FROM p
)
SELECT symbol, date,
       CASE WHEN rn >= 29 THEN 100.0 * (4 * (CASE WHEN t7 = 0 THEN 0.0 ELSE b7 / t7 END)
                                   + 2 * (CASE WHEN t14 = 0 THEN 0.0 ELSE b14 / t14 END)
                                   + (CASE WHEN t28 = 0 THEN 0.0 ELSE b28 / t28 END)) / 7.0 END AS ultosc
FROM a"""

# Rolling 5-bar beta of the low's returns on the high's returns.
BETA_SQL = _BARS + f"""
, r AS (
    SELECT symbol, date, rn,
           CASE WHEN rn >= 2 THEN CASE WHEN l1 = 0 THEN 0.0 ELSE low / l1 - 1 END END AS ry,
           CASE WHEN rn >= 2 THEN CASE WHEN h1 = 0 THEN 0.0 ELSE high / h1 - 1 END END AS rx
    FROM b
), s AS (
    SELECT symbol, date, rn, covar_pop(ry, rx) OVER {_frame(5)} AS cv, var_pop(rx) OVER {_frame(5)} AS vx,
           max(rx) OVER {_frame(5)} AS mx, min(rx) OVER {_frame(5)} AS mn
    FROM r
)
SELECT symbol, date,
       CASE WHEN rn >= 6 THEN CASE WHEN mx = mn OR vx = 0 THEN 0.0 ELSE cv / vx END END AS beta
FROM s"""

# Commodity channel index of the typical price.
CCI_SQL = _BARS + f"""
, t AS (SELECT symbol, date, rn, (high + low + close) / 3.0 AS tp FROM b),
m AS (
    SELECT symbol, date, rn, tp,
           avg(tp) OVER {_frame(5)} AS m5, list(tp) OVER {_frame(5)} AS v5,
           max(tp) OVER {_frame(5)} = min(tp) OVER {_frame(5)} AS f5,
           avg(tp) OVER {_frame(10)} AS m10, list(tp) OVER {_frame(10)} AS v10,
           max(tp) OVER {_frame(10)} = min(tp) OVER {_frame(10)} AS f10,
           avg(tp) OVER {_frame(15)} AS m15, list(tp) OVER {_frame(15)} AS v15,
           max(tp) OVER {_frame(15)} = min(tp) OVER {_frame(15)} AS f15
    FROM t
)
SELECT symbol, date,
       CASE WHEN rn >= 5 THEN CASE WHEN f5 THEN 0.0 ELSE (tp - m5) /
            (0.015 * list_sum(list_transform(v5, lambda x: abs(x - m5))) / 5) END END AS cci5,
       CASE WHEN rn >= 10 THEN CASE WHEN f10 THEN 0.0 ELSE (tp - m10) /
            (0.015 * list_sum(list_transform(v10, lambda x: abs(x - m10))) / 10) END END AS cci10,
       CASE WHEN rn >= 15 THEN CASE WHEN f15 THEN 0.0 ELSE (tp - m15) /
            (0.015 * list_sum(list_transform(v15, lambda x: abs(x - m15))) / 15) END END AS cci15
FROM m"""


# Recurrences in DuckDB: recursive CTEs walk each ticker's bars one row at a
# time, one chain per (ticker, period), seeded as the definitions say.
_RBARS = _BARS.replace("WITH firsts", "WITH RECURSIVE firsts")


def _periods(values) -> str:
    return "(VALUES " + ", ".join(f"({v})" for v in values) + ")"


def _smoothed(name: str, source: str, value: str, cumulative: str, periods, seed_row: str, weight: str,
              extra_key: str = "") -> str:
    """Recursive CTE ``name(symbol, p, rn, y)`` over ``source``.

    Seeded at row ``seed_row`` (an expression of p) with ``cumulative / p``,
    then y = y + (value - y) * weight (an expression of p).
    """
    key_join = f" AND {source}.{extra_key} = s.p" if extra_key else ""
    anchor_src = (f"{source} JOIN {_periods(periods)} q(p) ON {source}.rn = {seed_row.replace('p', 'q.p')}"
                  if not extra_key else f"{source} JOIN {_periods(periods)} q(p) ON {source}.{extra_key} = q.p "
                                        f"AND {source}.rn = {seed_row.replace('p', 'q.p')}")
    return f"""
{name} AS (
    SELECT {source}.symbol, q.p, {source}.rn, {source}.{cumulative} / q.p AS y FROM {anchor_src}
    UNION ALL
    SELECT {source}.symbol, s.p, {source}.rn, s.y + ({source}.{value} - s.y) * ({weight.replace('p', 's.p')})
    FROM {name} s JOIN {source} ON {source}.symbol = s.symbol AND {source}.rn = s.rn + 1{key_join}
)"""


_CLOSE_SUMS = """
, v AS (
    SELECT symbol, rn, date, close AS x,
           sum(close) OVER (PARTITION BY symbol ORDER BY rn ROWS UNBOUNDED PRECEDING) AS cs
    FROM b
)"""


def _pivot(cte: str, cols: dict[str, str]) -> str:
    picks = ",\n       ".join(f"max({expr}) FILTER (WHERE {cte}.p = {p}) AS {name}"
                              for name, (p, expr) in cols.items())
    return f"""
SELECT b.symbol, b.date,
       {picks}
FROM b LEFT JOIN {cte} ON {cte}.symbol = b.symbol AND {cte}.rn = b.rn
GROUP BY b.symbol, b.date"""


# Exponential moving averages seeded with the simple mean.
EMA_SQL = _RBARS + _CLOSE_SUMS + "," + _smoothed("e", "v", "x", "cs", (5, 10, 15, 20), "p", "2.0 / (p + 1)") \
    + _pivot("e", {f"ema{n}": (n, "e.y") for n in (5, 10, 15, 20)})

# MACD lines: fast minus slow EMA for five period pairs.
MACD_SQL = _RBARS + _CLOSE_SUMS + "," + _smoothed("e", "v", "x", "cs", (5, 10, 12, 15, 20, 26), "p",
                                                   "2.0 / (p + 1)") + """
, w AS (""" + _pivot("e", {f"e{n}": (n, "e.y") for n in (5, 10, 12, 15, 20, 26)}) + """
)
SELECT symbol, date, e5 - e10 AS macd510, e5 - e20 AS macd520, e10 - e20 AS macd1020,
       e15 - e20 AS macd1520, e12 - e26 AS macd1226
FROM w"""

_GAINS = """
, g AS (
    SELECT symbol, rn, date,
           CASE WHEN rn >= 2 THEN greatest(close - c1, 0) END AS gain,
           CASE WHEN rn >= 2 THEN greatest(c1 - close, 0) END AS loss
    FROM b
), v AS (
    SELECT *, sum(coalesce(gain, 0)) OVER w AS cg, sum(coalesce(loss, 0)) OVER w AS cl
    FROM g WINDOW w AS (PARTITION BY symbol ORDER BY rn ROWS UNBOUNDED PRECEDING)
)"""


def _rsi_cte(periods) -> str:
    return ("," + _smoothed("gs", "v", "gain", "cg", periods, "p + 1", "1.0 / p")
            + "," + _smoothed("ls", "v", "loss", "cl", periods, "p + 1", "1.0 / p") + """
, r AS (
    SELECT gs.symbol, gs.p, gs.rn, CASE WHEN gs.y + ls.y = 0 THEN 0.0 ELSE 100.0 * gs.y / (gs.y + ls.y) END AS y
    FROM gs JOIN ls ON gs.symbol = ls.symbol AND gs.p = ls.p AND gs.rn = ls.rn
)""")


# Relative strength index with Wilder smoothing.
RSI_SQL = _RBARS + _GAINS + _rsi_cte((14, 8)) + _pivot("r", {"rsi14": (14, "r.y"), "rsi8": (8, "r.y")})

# Stochastic RSI: 5-bar stochastic of RSI(14) and its 3-bar mean.
STOCH_RSI_SQL = _RBARS + _GAINS + _rsi_cte((14,)) + """
, k AS (
    SELECT b.symbol, b.date, b.rn, r.y AS rsi,
           min(r.y) OVER (PARTITION BY b.symbol ORDER BY b.rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS lo,
           max(r.y) OVER (PARTITION BY b.symbol ORDER BY b.rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS hi
    FROM b LEFT JOIN r ON r.symbol = b.symbol AND r.rn = b.rn
), f AS (
    SELECT symbol, date, rn,
           CASE WHEN rn >= 19 THEN CASE WHEN hi - lo <= 1e-9 * greatest(1.0, abs(hi)) THEN 0.0
                                   ELSE 100.0 * (rsi - lo) / (hi - lo) END END AS fastksr
    FROM k
)
SELECT symbol, date, fastksr,
       CASE WHEN rn >= 21 THEN avg(fastksr) OVER (PARTITION BY symbol ORDER BY rn
                                                  ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS fastdsr
FROM f"""

# Average true range with Wilder smoothing over 14 bars.
ATR_SQL = _RBARS + """
, t AS (
    SELECT symbol, rn, date, CASE WHEN rn >= 2 THEN greatest(high, c1) - least(low, c1) END AS tr FROM b
), v AS (
    SELECT *, sum(coalesce(tr, 0)) OVER (PARTITION BY symbol ORDER BY rn ROWS UNBOUNDED PRECEDING) AS ct FROM t
),""" + _smoothed("a", "v", "tr", "ct", (14,), "p + 1", "1.0 / p") + _pivot("a", {"atr": (14, "a.y")})

# Average directional index over 5, 10 and 20 bars.
ADX_SQL = _RBARS + """
, m AS (
    SELECT symbol, rn, date,
           CASE WHEN rn >= 2 THEN CASE WHEN high - h1 > l1 - low AND high - h1 > 0 THEN high - h1 ELSE 0 END END AS pdm,
           CASE WHEN rn >= 2 THEN CASE WHEN l1 - low > high - h1 AND l1 - low > 0 THEN l1 - low ELSE 0 END END AS mdm
    FROM b
), v AS (
    SELECT *, sum(coalesce(pdm, 0)) OVER w AS cp, sum(coalesce(mdm, 0)) OVER w AS cm
    FROM m WINDOW w AS (PARTITION BY symbol ORDER BY rn ROWS UNBOUNDED PRECEDING)
),""" + _smoothed("ps", "v", "pdm", "cp", (5, 10, 20), "p + 1", "1.0 / p") + "," \
    + _smoothed("ms", "v", "mdm", "cm", (5, 10, 20), "p + 1", "1.0 / p") + """
, dx AS (
    SELECT ps.symbol, ps.p, ps.rn,
           CASE WHEN ps.y + ms.y = 0 THEN 0.0 ELSE 100.0 * abs(ps.y - ms.y) / (ps.y + ms.y) END AS dx
    FROM ps JOIN ms ON ps.symbol = ms.symbol AND ps.p = ms.p AND ps.rn = ms.rn
), dv AS (
    SELECT *, sum(dx) OVER (PARTITION BY symbol, p ORDER BY rn ROWS UNBOUNDED PRECEDING) AS cd FROM dx
),""" + _smoothed("ad", "dv", "dx", "cd", (5, 10, 20), "2 * p", "1.0 / p", extra_key="p") \
    + _pivot("ad", {f"adx{n}": (n, "ad.y") for n in (5, 10, 20)})

# Kaufman adaptive moving average over 10, 20 and 30 bars.
KAMA_SQL = _RBARS + """
, d AS (
    SELECT symbol, rn, date, close, c1, abs(close - c1) AS step,
           lag(close, 10) OVER w AS c10, lag(close, 20) OVER w AS c20, lag(close, 30) OVER w AS c30
    FROM b WINDOW w AS (PARTITION BY symbol ORDER BY rn)
), n AS (
    SELECT *,
           sum(step) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS n10,
           sum(step) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
           sum(step) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
    FROM d
), v AS (
    SELECT symbol, rn, date, close, c1,
           pow((CASE WHEN n10 > 0 THEN abs(close - c10) / n10 ELSE 0 END) * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) AS sc10,
           pow((CASE WHEN n20 > 0 THEN abs(close - c20) / n20 ELSE 0 END) * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) AS sc20,
           pow((CASE WHEN n30 > 0 THEN abs(close - c30) / n30 ELSE 0 END) * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) AS sc30
    FROM n
), k AS (
    SELECT v.symbol, q.p, v.rn,
           v.c1 + (CASE q.p WHEN 10 THEN v.sc10 WHEN 20 THEN v.sc20 ELSE v.sc30 END) * (v.close - v.c1) AS y
    FROM v JOIN (VALUES (10), (20), (30)) q(p) ON v.rn = q.p + 1
    UNION ALL
    SELECT v.symbol, k.p, v.rn,
           k.y + (CASE k.p WHEN 10 THEN v.sc10 WHEN 20 THEN v.sc20 ELSE v.sc30 END) * (v.close - k.y)
    FROM k JOIN v ON v.symbol = k.symbol AND v.rn = k.rn + 1
)""" + _pivot("k", {f"kama{n}": (n, "k.y") for n in (10, 20, 30)})
