"""Forest invariants: split sizes, prediction range, refit width, and the
feature table's layout. Predictions are never compared with golden values."""

import os

from pyspark.sql import functions as F

from tickloom.plans import features as feat
from tickloom.plans import forest


def test_feature_table_layout(spark, sf_small, scratch):
    bars = spark.read.parquet(os.path.join(sf_small, "minute_bars.parquet"))
    names = feat.feature_columns(bars)
    assert len(names) == 57 and names[:4] == ["open", "high", "low", "volume"] and names[-1] == "beta"
    stored = feat.store_feature_table(feat.assemble_features(bars), os.path.join(scratch, "f"))
    assert feat.slot_names(stored) == names
    assert stored.where(F.size("features") != 57).count() == 0
    assert stored.where(F.exists("features", lambda x: F.isnan(x) | x.isNull())).count() == 0


def test_pooled_forest_invariants(spark, sf_small, scratch):
    features = feat.store_feature_table(feat.feature_table(spark, sf_small), os.path.join(scratch, "f"))
    r = forest.run_pooled_forest(features, out_dir=os.path.join(scratch, "run"))
    assert r["n_train"] + r["n_test"] == features.count()
    preds = spark.read.parquet(r["predictions"])
    assert preds.count() == r["n_test"]
    lo, hi = features.where(F.col("date") < F.lit(r["split_date"])).agg(F.min("close"), F.max("close")).first()
    p = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-9 <= p[0] and p[1] <= hi + 1e-9
    assert r["rmse"] >= r["mae"] >= 0 and r["r2"] <= 1
    assert abs(sum(v for _, _, v in r["importances"]) - 1.0) < 1e-9


def test_refit_uses_only_selected_features(spark, sf_small):
    rows = {r["model"]: r for r in forest.top_feature_refit(spark, sf_small).collect()}
    assert rows["all"]["n_features"] == 57
    assert rows["top10"]["n_features"] == len(rows["top10"]["features"]) <= 10


def test_planted_signal_ranks_first(spark):
    import numpy as np

    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        x = rng.normal(size=4)
        rows.append(("S", __import__("datetime").datetime(2020, 1, 1) + __import__("datetime").timedelta(minutes=i),
                     float(3 * x[2] + 0.01 * rng.normal()), [float(v) for v in x]))
    df = spark.createDataFrame(rows, "stock string, date timestamp, close double, features array<double>")
    model = forest.fit_forest(forest.labelled(df))
    imp = model.featureImportances.toArray()
    assert int(np.argmax(imp)) == 2


def test_standardised_train_slots_have_mean_zero(spark, sf_small):
    import numpy as np

    rows = forest.scale_features(spark, sf_small).where(F.col("split") == "train").collect()
    assert rows and np.abs(np.mean(np.array([r["scaled"] for r in rows]), axis=0)).max() < 1e-9


def test_scaling_does_not_change_what_the_forest_separates(spark, sf_small):
    rows = {r["method"]: r for r in forest.scaled_forest_comparison(spark, sf_small).collect()}
    assert rows["raw"]["n_test"] == rows["standard"]["n_test"]
    assert abs(rows["raw"]["r2"] - rows["standard"]["r2"]) < 0.05


def test_walk_forward_folds_tile_the_tail(spark, sf_small):
    folds = forest.walk_forward_evaluation(spark, sf_small).orderBy("fold").collect()
    assert [f["fold"] for f in folds] == [1, 2, 3, 4, 5]
    for a, b in zip(folds, folds[1:]):
        assert a["test_end"] == b["train_end"] and a["n_train"] <= b["n_train"]


def test_seeded_fit_does_not_depend_on_shuffle_settings(spark, sf_small, scratch):
    features = feat.store_feature_table(feat.feature_table(spark, sf_small), os.path.join(scratch, "f"))
    first = forest.run_pooled_forest(features, out_dir=os.path.join(scratch, "a"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = forest.run_pooled_forest(features, out_dir=os.path.join(scratch, "b"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert (first["r2"], first["rmse"], first["mae"]) == (second["r2"], second["rmse"], second["mae"])
    assert first["importances"] == second["importances"]


def test_horizon_rows_label_and_drop(spark):
    """Prices made up for the test: B repeats a minute, so both copies go."""
    import datetime as dt

    t = [dt.datetime(2020, 1, 2, 9, 30 + i) for i in range(5)]
    rows = [("A", t[i], float(i), [0.0]) for i in range(5)]
    rows += [("B", t[0], 10.0, [0.0]), ("B", t[1], 11.0, [0.0]), ("B", t[1], 12.0, [0.0]), ("B", t[2], 13.0, [0.0])]
    features = spark.createDataFrame(rows, "stock string, date timestamp, close double, features array<double>")
    got = {(r["stock"], r["date"]): (r["label"], r["label_date"]) for r in forest.horizon_rows(features, 2).collect()}
    assert got == {("A", t[i]): (float(i + 2), t[i + 2]) for i in range(3)}
    got = {(r["stock"], r["date"]): r["label"] for r in forest.horizon_rows(features, 1).where("stock = 'B'").collect()}
    assert got == {("B", t[0]): 13.0}


def test_horizon_forest_trains_only_on_labels_before_the_cut(spark, sf_small):
    rows = forest.horizon_rows(feat.feature_table(spark, sf_small), 3).select("date", "label_date").collect()
    lo, hi = min(r["date"] for r in rows), max(r["date"] for r in rows)
    cut = lo + (hi - lo) * 0.7
    got = forest.horizon_forest(spark, sf_small, 3).first()
    assert got["n_train"] == sum(r["label_date"] < cut for r in rows)
    assert got["n_test"] == sum(r["date"] >= cut for r in rows)


def test_symbol_codes_widen_the_features_by_one_slot_per_stock(spark, sf_small):
    bars = spark.read.parquet(os.path.join(sf_small, "minute_bars.parquet"))
    stocks = bars.where("stock is not null").select("stock").distinct().count()
    got = forest.symbol_encoded_forest(spark, sf_small).first()
    assert got["n_features"] == 57 + stocks and got["n_train"] > 0 and got["n_test"] > 0
