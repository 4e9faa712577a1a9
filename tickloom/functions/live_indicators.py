"""All 53 indicators of one ticker, carried forward bar by bar.

``LiveIndicators`` holds what the next bar needs: the last ``KEPT`` bars for
indicators over a fixed number of bars, and a few numbers for each recurrence.
The values equal those of the batch functions over the whole history; each bar
costs the same, however long that is.
"""

from __future__ import annotations

import json
import math
from itertools import pairwise

import numpy as np

from tickloom.functions.frames import frame_indicators
from tickloom.functions.recurrences import FLAT_RSI_TOLERANCE

#: Bars that indicators over fixed windows and the cycle's trendline look back on.
KEPT = 64
#: From this bar on every indicator has a value.
FIRST_COMPLETE = 64


def mean(values: list[float]) -> float:
    return sum(values) / len(values)


def ratio(top: float, bottom: float) -> float:
    return top / bottom if bottom else 0.0


class LiveIndicators:
    """The indicator state of one ticker; ``add`` takes its next bar."""

    def __init__(self, state: str | None = None):
        self.seen = 0
        self.high: list[float] = []
        self.low: list[float] = []
        self.close: list[float] = []
        #: Running means: the number of inputs so far, and their sum (while that is short) or mean.
        self.means: dict[str, list[float]] = {}
        self.kama: dict[str, float] = {}
        self.rsi: list[float] = []
        self.fast_rsi: list[float] = []
        self.sar: list[float] = []
        self.cycle = {"s": [0.0] * 7, "detrended": [0.0] * 7, "q1": [0.0] * 7, "i1": [0.0] * 7, "trend": [0.0] * 4, "last": [0.0] * 6}
        if state is not None:
            self.__dict__.update(json.loads(state))

    def state(self) -> str:
        return json.dumps(self.__dict__)

    def add(self, high: float, low: float, close: float) -> dict[str, float] | None:
        """Take a bar; all indicators of it, or None while some still warm up."""
        values = self.add_all([high], [low], [close])
        return {name: x[0] for name, x in values.items()} if self.seen >= FIRST_COMPLETE else None

    def add_all(self, high: list[float], low: list[float], close: list[float]) -> dict[str, np.ndarray]:
        """Take several bars, oldest first; all indicators of those from which on none warms up."""
        sides = [np.array(kept + new, dtype=float) for kept, new in ((self.high, high), (self.low, low), (self.close, close))]
        carried = []
        for bar in zip(high, low, close):
            self.seen += 1
            for kept, value in zip((self.high, self.low, self.close), bar):
                kept.append(value)
                del kept[:-KEPT]
            values = self._recurrences() | self._cycle()
            if self.seen >= FIRST_COMPLETE:
                carried.append(list(values.values()))
        if not carried:
            return {}
        windows = {name: x[-len(carried):] for name, x in frame_indicators(*sides).items()}
        return windows | dict(zip(values, np.array(carried, dtype=float).T))

    def _mean(self, name: str, x: float | None, n: int, step: float) -> float | None:
        """A mean that starts with the first ``n`` inputs and then moves by ``step``."""
        if x is None:
            return None
        kept = self.means.setdefault(name, [0, 0.0])
        kept[0] += 1
        if kept[0] > n:
            kept[1] += (x - kept[1]) * step
        else:
            kept[1] += x
            if kept[0] == n:
                kept[1] /= n
        return kept[1] if kept[0] >= n else None

    def _wilder(self, name: str, x: float | None, n: int) -> float | None:
        return self._mean(name, x, n, 1 / n)

    def _recurrences(self) -> dict[str, float]:
        c, out = self.close, {}
        ema = {n: self._mean(f"ema{n}", c[-1], n, 2 / (n + 1)) for n in (5, 10, 12, 15, 20, 26)}
        out |= {f"ema{n}": ema[n] for n in (5, 10, 15, 20)}
        for fast, slow in ((5, 10), (5, 20), (10, 20), (15, 20), (12, 26)):
            out[f"macd{fast}{slow}"] = None if ema[slow] is None else ema[fast] - ema[slow]
        for n in (10, 20, 30):
            if self.seen > n:
                noise = sum(abs(b - a) for a, b in pairwise(c[-n - 1:]))
                pace = (ratio(abs(c[-1] - c[-1 - n]), noise) * (2 / 3 - 2 / 31) + 2 / 31) ** 2
                before = self.kama.get(str(n), c[-2])
                self.kama[str(n)] = before + pace * (c[-1] - before)
            out[f"kama{n}"] = self.kama.get(str(n))
        if self.seen == 1:
            return out
        h, lo = self.high, self.low
        change = c[-1] - c[-2]
        for n in (14, 8):
            gain, loss = self._wilder(f"gain{n}", max(change, 0.0), n), self._wilder(f"loss{n}", max(-change, 0.0), n)
            out[f"rsi{n}"] = None if gain is None else 100 * ratio(gain, gain + loss)
        out |= self._stochastic_rsi(out["rsi14"])
        out["atr"] = self._wilder("atr", max(h[-1], c[-2]) - min(lo[-1], c[-2]), 14)
        up, down = h[-1] - h[-2], lo[-2] - lo[-1]
        plus, minus = up if up > down and up > 0 else 0.0, down if down > up and down > 0 else 0.0
        for n in (5, 10, 20):
            p, m = self._wilder(f"plus{n}", plus, n), self._wilder(f"minus{n}", minus, n)
            out[f"adx{n}"] = self._wilder(f"adx{n}", None if p is None else 100 * ratio(abs(p - m), p + m), n)
        out["sar"] = self._stop(up, down)
        return out

    def _stochastic_rsi(self, rsi: float | None) -> dict[str, float]:
        if rsi is None:
            return {}
        self.rsi = [*self.rsi, rsi][-5:]
        if len(self.rsi) == 5:
            least, most = min(self.rsi), max(self.rsi)
            flat = most - least <= FLAT_RSI_TOLERANCE * max(1.0, abs(most))
            self.fast_rsi = [*self.fast_rsi, 0.0 if flat else 100 * (rsi - least) / (most - least)][-3:]
        return {"fastksr": self.fast_rsi[-1], "fastdsr": mean(self.fast_rsi)} if self.fast_rsi else {}

    def _stop(self, up: float, down: float, step: float = 0.02, cap: float = 0.2) -> float:
        """The parabolic stop; between bars, ``sar`` holds side, next stop, extreme price and pace."""
        h, lo = self.high, self.low
        if not self.sar:
            rising = not (down > up and down > 0)
            self.sar = [rising, lo[-2] if rising else h[-2], h[-1] if rising else lo[-1], step]
        rising, stop, extreme, pace = self.sar
        if rising and lo[-1] <= stop:
            rising, stop, extreme, pace = False, max(extreme, *h[-2:]), lo[-1], step
        elif not rising and h[-1] >= stop:
            rising, stop, extreme, pace = True, min(extreme, *lo[-2:]), h[-1], step
        elif (h[-1] > extreme) if rising else (lo[-1] < extreme):
            extreme, pace = h[-1] if rising else lo[-1], min(pace + step, cap)
        following = stop + pace * (extreme - stop)
        self.sar = [rising, min(following, *lo[-2:]) if rising else max(following, *h[-2:]), extreme, pace]
        return stop

    def _cycle(self) -> dict[str, float]:
        """Dominant cycle period and trendline, from the last seven values of each stage."""
        state, c = self.cycle, self.close

        def push(name: str, value: float) -> float:
            state[name] = [*state[name][1:], value]
            return value

        def hilbert(name: str) -> float:
            x = state[name]
            return (0.0962 * x[-1] + 0.5769 * x[-3] - 0.5769 * x[-5] - 0.0962 * x[-7]) * scale

        push("s", (4 * c[-1] + 3 * c[-2] + 2 * c[-3] + c[-4]) / 10 if self.seen > 3 else 0.0)
        if self.seen <= 6:
            return {}
        i2_before, q2_before, re_before, im_before, period, smooth = state["last"]
        scale = 0.075 * period + 0.54
        push("detrended", hilbert("s"))
        push("q1", hilbert("detrended"))
        push("i1", state["detrended"][-4])
        i2 = 0.2 * (state["i1"][-1] - hilbert("q1")) + 0.8 * i2_before
        q2 = 0.2 * (state["q1"][-1] + hilbert("i1")) + 0.8 * q2_before
        re = 0.2 * (i2 * i2_before + q2 * q2_before) + 0.8 * re_before
        im = 0.2 * (i2 * q2_before - q2 * i2_before) + 0.8 * im_before
        angle = math.atan(im / re) if im and re else 0.0
        raw = 2 * math.pi / angle if angle else period
        raw = max(min(raw, 1.5 * period) if period > 0 else raw, 0.67 * period)
        period = 0.2 * min(max(raw, 6.0), 50.0) + 0.8 * period
        smooth = 0.33 * period + 0.67 * smooth
        state["last"] = [i2, q2, re, im, period, smooth]
        push("trend", mean(c[-max(1, int(smooth + 0.5)):]))
        trend = state["trend"]
        return {"ht_dcperiod": smooth, "ht_trendline": (4 * trend[3] + 3 * trend[2] + 2 * trend[1] + trend[0]) / 10}
