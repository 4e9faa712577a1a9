"""Distribution shift, rank correlation and back-test against direct restatements."""

import numpy as np
import pytest

from tickloom.plans import feature_profile, model_studies
from tickloom.plans.features import feature_table, slot_names
from tickloom.plans.forest import span_cut


@pytest.fixture(scope="module")
def table(spark, sf_small):
    features = feature_table(spark, sf_small)
    rows = features.toPandas()
    values = np.column_stack([rows["close"], np.array(rows["features"].tolist())])
    cut = span_cut(features, 0.7)[2].replace(tzinfo=None)
    return ["close", *slot_names(features)], values, (rows["date"] < cut).to_numpy()


def test_shift_equals_the_distance_of_both_distributions(spark, sf_small, table, monkeypatch):
    names, values, in_train = table
    got = {r["column"]: r for r in feature_profile.feature_shift(spark, sf_small).collect()}
    assert set(got) == set(names)
    for name, x in zip(names, values.T):
        train, test = np.sort(x[in_train]), np.sort(x[~in_train])
        places = np.unique(x)
        share = lambda side: np.searchsorted(side, places, "right") / len(side)
        expected = np.abs(share(train) - share(test)).max(), (test < train[0]).mean(), (test > train[-1]).mean()
        assert (got[name]["ks"], got[name]["below"], got[name]["above"]) == pytest.approx(expected)


def test_correlation_equals_that_of_mean_ranks(spark, sf_small, table):
    import pandas as pd

    names, values, _ = table
    expected = pd.DataFrame(values, columns=names).rank().corr()
    rows = feature_profile.feature_correlation(spark, sf_small).collect()
    assert len(rows) == 58 * 57 // 2 and [r["column_b"] for r in rows[:4]] == ["high", "low", "close", "volume"]
    for a, b, rho in rows:
        assert rho == pytest.approx(expected.loc[a, b], abs=2e-6) or (rho is None and np.isnan(expected.loc[a, b]))


def test_backtest_adds_up_the_stored_predictions(spark, sf_small, scratch):
    got = {r["stock"]: tuple(r)[1:] for r in model_studies.forecast_backtest(spark, sf_small, scratch).collect()}
    rows = spark.read.parquet(f"{scratch}/predictions").toPandas()
    rows = rows[rows["close"].between(rows["low"], rows["high"]) & rows["label"].between(rows["next_low"], rows["next_high"])]
    for stock, own in rows.groupby("stock"):
        gain, held = own["label"] - own["close"], own["prediction"] > own["close"]
        assert got.pop(stock) == pytest.approx((len(own), held.sum(), gain[held].sum(), gain.sum()), abs=1e-4)
    assert not got


def test_tables_without_complete_bars_have_no_measures(spark, sf_tiny, scratch):
    spark.read.parquet(f"{sf_tiny}/minute_bars.parquet").limit(0).write.parquet(f"{scratch}/minute_bars.parquet")
    shift, correlation = feature_profile.feature_shift(spark, scratch), feature_profile.feature_correlation(spark, scratch)
    assert shift.count() == 58 and shift.where("coalesce(ks, below, above) is not null").count() == 0
    assert correlation.count() == 1653 and correlation.where("rho is not null").count() == 0
    assert model_studies.forecast_backtest(spark, scratch).count() == 0
