"""Live forecasts of each ticker's next one-minute close.

A forest is trained once on stored bars and saved. Completed bars then arrive as
a stream (the sink of ``minute_bars_stream``). For each ticker the stream's state
carries all indicators forward bar by bar, and every bar is scored with the saved
forest as it comes. State and progress lie in the checkpoint, so a restarted job goes on where
it stopped and appends each forecast once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickloom.functions.live_indicators import FIRST_COMPLETE, LiveIndicators
from tickloom.functions.timeutil import utc_literal
from tickloom.plans.features import assemble_features, store_feature_table
from tickloom.plans.forest import fit_forest
from tickloom.plans.indicator_table import INDICATOR_COLUMNS, indicator_bars
from tickloom.session import work_dir

BAR_SCHEMA = "symbol string, date timestamp, open double, high double, low double, close double, volume double"
FEATURES = ["open", "high", "low", "volume", *INDICATOR_COLUMNS]


def next_close_rows(bars: DataFrame, cut) -> DataFrame:
    """Training rows: complete bars with their features, labelled by the ticker's next
    close, where that bar lies before ``cut``."""
    own = Window.partitionBy("stock").orderBy("date")
    table = indicator_bars(bars).withColumns({
        "bar_no": F.row_number().over(own), "label": F.lead("close").over(own), "label_date": F.lead("date").over(own)})
    usable = table.where((F.col("bar_no") >= FIRST_COMPLETE) & (F.col("label_date") < utc_literal(cut)))
    return assemble_features(usable, FEATURES, keys=("stock", "date", "label")).drop("close")


def train_next_close(bars: DataFrame, cut, model_path: str) -> bool:
    """Fit the forest on bars before ``cut`` and save it; False if there is nothing to learn from."""
    rows = store_feature_table(next_close_rows(bars, cut), work_dir(bars.sparkSession, "next-close-rows"))
    if rows.isEmpty():
        return False
    fit_forest(rows).write().overwrite().save(model_path)
    return True


def _carry_forward(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """One ticker's new bars with their features, oldest first; warm-up bars only move the state."""
    bars = pd.concat(batches).sort_values("date")
    indicators = LiveIndicators(state.get[0] if state.exists else None)
    values = indicators.add_all(*(bars[side].tolist() for side in ("high", "low", "close")))
    state.update((indicators.state(),))
    complete = bars.tail(len(values["sar"]) if values else 0)
    features = np.column_stack([values[c] if c in values else complete[c] for c in FEATURES]) if values else np.empty((0, 0))
    scored = complete["volume"].notna().to_numpy()
    yield complete.loc[scored, ["date", "close"]].assign(symbol=key[0], features=list(features[scored]))[
        ["symbol", "date", "close", "features"]]


def live_features(bars: DataFrame) -> DataFrame:
    """``symbol``, ``date``, ``close`` and the 57 ``features`` of each complete bar of a stream.

    Bars must come in the order of their dates, as completed bars do; those of one
    batch may be in any order."""
    return bars.groupBy("symbol").applyInPandasWithState(
        _carry_forward, "symbol string, date timestamp, close double, features array<double>", "indicators string",
        "append", GroupStateTimeout.NoTimeout)


def forecast_stream(bars: DataFrame, model_path: str | None, since) -> DataFrame:
    """Forecasts of the close after each streamed bar dated ``since`` or later.

    Without a saved model (``model_path`` None) predictions are null."""
    rows = live_features(bars).where(F.col("date") >= utc_literal(since))
    if model_path is None:
        return rows.select("symbol", "date", "close", F.lit(None).cast("double").alias("prediction"))
    model = RandomForestRegressionModel.load(model_path)
    return model.transform(rows.withColumn("_vec", array_to_vector("features"))).select("symbol", "date", "close", "prediction")


def read_bar_stream(spark: SparkSession, bars_dir: str) -> DataFrame:
    """Completed bars as a stream, from the folder that the bar job appends to."""
    return spark.readStream.schema(BAR_SCHEMA).parquet(bars_dir)
