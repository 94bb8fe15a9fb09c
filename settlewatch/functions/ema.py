"""MACD histogram over sorted price series, for ``mapInPandas``.

Rows arrive series after series, each in order, with ``_n`` counting its prices
from 1. The exponential averages start at the first price and follow
``e = a*x + (1-a)*e'`` with ``a = 2/(span+1)``; the MACD (fast - slow) is defined
from the 5th price and the signal, an average of the MACD, from the 6th. The
result is MACD - signal, or 0 before that.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Runs in Python workers; shipped by value so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAST, SLOW, SIGNAL = 3, 5, 2


def _average(values: np.ndarray, series: np.ndarray, span: int, before: float) -> np.ndarray:
    """Exponential average of each series; series 0 goes on from the average ``before``, if it has one."""
    goes_on = len(series) > 0 and series[0] == 0 and not np.isnan(before)
    if goes_on:
        values, series = np.r_[before, values], np.r_[0, series]
    out = pd.Series(values).groupby(series).ewm(span=span, adjust=False).mean().to_numpy()
    return out[1:] if goes_on else out


def macd_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``macd_diff`` of every row that is not a copy; a series may run over several batches."""
    last_fast = last_slow = last_signal = np.nan
    for rows in batches:
        if rows.empty:
            continue
        n, price = rows["_n"].to_numpy(), rows["trade_price"].to_numpy()
        series = (n == 1).cumsum()
        fast = _average(price, series, FAST, last_fast)
        slow = _average(price, series, SLOW, last_slow)
        macd = fast - slow
        defined = n >= SLOW
        signal = np.full(len(n), np.nan)
        if defined.any():
            signal[defined] = _average(macd[defined], series[defined], SIGNAL, last_signal)
        last_fast, last_slow, last_signal = fast[-1], slow[-1], signal[-1]
        diff = np.where(n > SLOW, macd - signal, 0.0)
        own = ~rows["_copy"].to_numpy()
        yield pd.DataFrame({"trade_reference": rows["trade_reference"][own], "macd_diff": diff[own]})
