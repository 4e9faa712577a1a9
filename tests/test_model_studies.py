"""Studies of the close forest: planted signals, sums that must agree, stored models, empty tables."""

import os

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from tickloom.plans import archive_forest, forest, model_studies


def test_every_row_is_one_rows_partner(spark, monkeypatch):
    monkeypatch.setattr(model_studies, "SHUFFLE_ROWS", 40)
    rows = spark.range(300).select(F.array(F.col("id").cast("double"), F.lit(1.0)).alias("features"), F.col("id").alias("label"))
    got = model_studies.with_random_partner(rows.repartition(5), 300).collect()
    own, partner = [r["features"][0] for r in got], [r["partner"][0] for r in got]
    assert sorted(partner) == sorted(own) == list(range(300)) and sum(a == b for a, b in zip(own, partner)) < 5
    assert abs(np.corrcoef(own, partner)[0, 1]) < 0.3


def test_exchanging_the_signal_hurts_most(spark):
    x = np.random.default_rng(0).normal(size=(600, 4))
    x[:, 3] = 7.0  # never split on
    rows = [("S", i, float(3 * a[1] + 0.3 * a[2]), a.tolist()) for i, a in enumerate(x)]
    rows = spark.createDataFrame(rows, "stock string, date long, label double, features array<double>")
    model = forest.fit_forest(rows)
    errors = model_studies.permuted_errors(model, rows, 600)
    assert max(errors, key=errors.get) == 1 and 3 not in errors and errors[1] > 2 * errors[0]


def test_permutation_importance_ranks_all_features(spark, sf_small):
    rows = sorted(model_studies.permutation_importance(spark, sf_small).collect(), key=lambda r: r["rank"])
    assert sorted(r["slot"] for r in rows) == list(range(57)) and len({r["base_rmse"] for r in rows}) == 1
    assert [(-r["increase"], r["slot"]) for r in rows] == sorted((-r["increase"], r["slot"]) for r in rows)
    assert all(r["increase"] == r["permuted_rmse"] - r["base_rmse"] for r in rows) and rows[0]["increase"] > 0


def test_each_stock_has_a_forest_of_its_own_rows(spark, sf_small, scratch):
    got = {r["stock"]: r for r in model_studies.stock_forests(spark, sf_small, scratch).collect()}
    pooled = forest.close_forest_evaluation(spark, sf_small).first()
    assert sum(r["n_train"] for r in got.values()) == pooled["n_train"] and sum(r["n_test"] for r in got.values()) == pooled["n_test"]
    squares = sum(r["pooled_rmse"] ** 2 * r["n_test"] for r in got.values() if r["n_test"])
    assert squares == pytest.approx(pooled["rmse"] ** 2 * pooled["n_test"])
    name, row = max(got.items(), key=lambda item: item[1]["n_train"])
    features = forest.labelled(spark.read.parquet(f"{scratch}/features")).where(F.col("stock") == name)
    alone = forest.fit_forest(features.where(F.col("date") < F.lit(pooled["split_date"])))
    stored = RandomForestRegressionModel.load(f"{scratch}/models/{model_studies.quote(name, safe='')}")
    assert stored.toDebugString.split("\n")[1:] == alone.toDebugString.split("\n")[1:] and row["own_rmse"] >= row["own_mae"] > 0


def test_the_best_validated_forest_is_chosen_tested_and_stored(spark, sf_small, scratch):
    rows = model_studies.forest_tuning(spark, sf_small, trees=(5, 8), depths=(2, 4), out_dir=scratch).collect()
    chosen, = [r for r in rows if r["chosen"]]
    assert len(rows) == 4 and chosen["valid_rmse"] == min(r["valid_rmse"] for r in rows)
    assert [r["test_rmse"] is not None for r in rows] == [r["chosen"] for r in rows]
    assert RandomForestRegressionModel.load(f"{scratch}/model").getNumTrees == chosen["num_trees"]
    assert rows[0]["n_fit"] + rows[0]["n_valid"] == forest.close_forest_evaluation(spark, sf_small).first()["n_train"]


def test_each_horizon_equals_its_own_forecast(spark, sf_small):
    got = {r["horizon"]: r for r in model_studies.horizon_decay(spark, sf_small, (1, 5)).collect()}
    for h, row in got.items():
        alone = forest.horizon_forest(spark, sf_small, h).first()
        assert tuple(row)[:3] == tuple(alone)[:3] and tuple(row)[3:6] == pytest.approx(tuple(alone)[3:])
        assert row["naive_rmse"] > 0


def test_tables_without_complete_bars_give_null_measures(spark, sf_tiny, scratch):
    spark.read.parquet(f"{sf_tiny}/minute_bars.parquet").limit(0).write.parquet(f"{scratch}/minute_bars.parquet")
    importance = model_studies.permutation_importance(spark, scratch).collect()
    assert [r["rank"] for r in importance] == list(range(1, 58)) and {r["increase"] for r in importance} == {None}
    assert model_studies.stock_forests(spark, scratch).count() == 0
    tuned = model_studies.forest_tuning(spark, scratch).collect()
    assert [(r["num_trees"], r["max_depth"]) for r in tuned if r["chosen"]] == [(20, 5)] and tuned[0]["test_rmse"] is None
    assert [tuple(r) for r in model_studies.horizon_decay(spark, scratch, (5,)).collect()] == [(5, 0, 0, None, None, None, None)]


def test_a_failed_run_from_archives_resumes_at_its_last_whole_stage(spark, sf_tiny, scratch, monkeypatch):
    measured = archive_forest.forest_measures

    def fails_on_second(name, *rest):
        if name == "top10":
            raise RuntimeError("made up for the test")
        return measured(name, *rest)

    monkeypatch.setattr(archive_forest, "forest_measures", fails_on_second)
    with pytest.raises(RuntimeError):
        archive_forest.archive_to_forest(spark, sf_tiny, scratch)
    written = {name: os.stat(f"{scratch}/{name}/_SUCCESS").st_mtime_ns for name in ("report", "bars", "features", "all/measures")}
    monkeypatch.setattr(archive_forest, "forest_measures", measured)
    rows = {r["model"]: r for r in archive_forest.archive_to_forest(spark, sf_tiny, scratch).collect()}
    assert {name: os.stat(f"{scratch}/{name}/_SUCCESS").st_mtime_ns for name in written} == written
    complete = spark.read.parquet(f"{scratch}/features").count()
    assert rows["all"]["n_train"] + rows["all"]["n_test"] == rows["top10"]["n_train"] + rows["top10"]["n_test"] == complete
    assert len(rows["all"]["features"]) == 57 and 0 < len(rows["top10"]["features"]) <= 10
    assert all(spark.read.parquet(f"{scratch}/{m}/predictions").count() == rows[m]["n_test"] for m in rows)
