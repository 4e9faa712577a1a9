"""Studies of the pooled close forest: which features it needs, what one forest for each
stock would do instead, how large it should be, and how far ahead it sees.

All keep to the rows, the chronological cut and the settings of
``close_forest_evaluation`` but for what they vary. Models, predictions and row sets are
stored under ``out_dir`` (a new working folder unless given); measures alone reach the driver.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_literal
from tickloom.plans.features import feature_table, slot_names, store_feature_table
from tickloom.plans.forest import TRAIN_FRACTION, count_split, evaluate, fit_forest, horizon_rows, labelled
from tickloom.plans.forest import run_pooled_forest, score, span_cut
from tickloom.plans.run_reports import fit_quality
from tickloom.session import work_dir

#: Rows among which values are exchanged; larger tables are dealt into such groups at random.
SHUFFLE_ROWS = 50_000
#: Forests that are trained at the same time.
SIDE_BY_SIDE = 8


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def with_random_partner(rows: DataFrame, n_rows: int, seed: int = 1) -> DataFrame:
    """Add ``partner``, the features of another row; each row is one row's partner.

    Rows are dealt at random into groups small enough for a task, and in each group
    everyone takes the features of the next in a random order, the last those of the first.
    """
    numbered = store_feature_table(rows.withColumn("row_no", F.monotonically_increasing_id()), work_dir(rows.sparkSession, "test-rows"))
    group = F.pmod(F.xxhash64(F.lit(seed), "row_no"), F.lit(-(-n_rows // SHUFFLE_ROWS)))
    order = Window.partitionBy("group").orderBy(F.xxhash64(F.lit(seed + 1), "row_no"), "row_no")
    partner = F.coalesce(F.lead("features").over(order), F.first("features").over(order))
    return numbered.withColumn("group", group).withColumn("partner", partner).drop("group", "row_no")


def permuted_errors(model, test: DataFrame, n_test: int) -> dict[int, float]:
    """For each feature the forest splits on, its error with that feature's values exchanged.

    One exchange serves all features: each is replaced by the partner's value in turn."""
    used = [i for i, value in enumerate(model.featureImportances.toArray()) if value > 0]
    slots = F.explode(F.array(*[F.lit(i) for i in used])).alias("slot")
    changed = F.transform("features", lambda x, i: F.when(i == F.col("slot"), F.get("partner", i)).otherwise(x))
    rows = with_random_partner(test, n_test).select("label", "features", "partner", slots).select("label", "slot", array_to_vector(changed).alias("_vec"))
    errors = model.transform(rows).groupBy("slot").agg(root_mean_square(F.col("label") - F.col("prediction")).alias("rmse"))
    return {row["slot"]: row["rmse"] for row in errors.collect()} if used else {}


def permutation_importance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much worse the forest predicts with one feature's values exchanged among test rows.

    A feature the forest never splits on changes nothing, so it isn't scored again."""
    out_dir = out_dir or work_dir(spark, "permutation")
    features = store_feature_table(feature_table(spark, base_dir), f"{out_dir}/features")
    names, base = slot_names(features), run_pooled_forest(features, out_dir=out_dir)
    errors = [None] * len(names)
    if base["rmse"] is not None:
        test = labelled(features).where(F.col("date") >= utc_literal(base["split_date"]))
        found = permuted_errors(base["model"], test, base["n_test"])
        errors = [found.get(slot, base["rmse"]) for slot in range(len(names))]
    increase = [None if e is None else e - base["rmse"] for e in errors]
    ranked = sorted(range(len(names)), key=lambda slot: (-(increase[slot] or 0.0), slot))
    rows = [(slot, names[slot], base["rmse"], errors[slot], increase[slot], rank + 1) for rank, slot in enumerate(ranked)]
    return spark.createDataFrame(
        rows, "slot int, feature string, base_rmse double, permuted_rmse double, increase double, rank int")


def stock_forests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A forest for each stock beside the pooled one, both scored on the stock's test rows.

    Rows are stored by stock, so each fit reads its own rows only; ``SIDE_BY_SIDE`` fits run
    at once and share the cluster. Models lie in ``out_dir/models/<stock>``, the name percent-encoded.
    """
    out_dir = out_dir or work_dir(spark, "stock-forests")
    features = store_feature_table(feature_table(spark, base_dir), f"{out_dir}/features")
    pooled = run_pooled_forest(features, out_dir=f"{out_dir}/pooled")
    cut = utc_literal(pooled["split_date"])
    rows = labelled(features).withColumn("folder", F.xxhash64("stock"))
    rows.write.partitionBy("folder").parquet(f"{out_dir}/by_stock")
    by_stock = spark.read.schema(rows.schema).parquet(f"{out_dir}/by_stock")
    in_train = F.col("date") < cut
    counts = features.groupBy("stock").agg(F.count_if(in_train).alias("n_train"), F.count_if(~in_train).alias("n_test"))

    def own_errors(stock) -> tuple:
        name, n_train, n_test = stock
        if not n_train:
            return name, n_train, n_test, None, None
        own_rows = by_stock.where((F.col("folder") == F.xxhash64(F.lit(name))) & (F.col("stock") == name))
        model = fit_forest(own_rows.where(in_train), n_train)
        model.write().overwrite().save(f"{out_dir}/models/{quote(name, safe='')}")
        error = F.col("label") - F.col("prediction")
        errors = score(model, own_rows.where(~in_train)).agg(root_mean_square(error), F.avg(F.abs(error))).first()
        return name, n_train, n_test, *errors

    with ThreadPool(SIDE_BY_SIDE) as pool:
        own = pool.map(inheritable_thread_target(spark)(own_errors), [tuple(row) for row in counts.collect()])
    own = spark.createDataFrame(own, "stock string, n_train bigint, n_test bigint, own_rmse double, own_mae double")
    if pooled["predictions"] is None:
        return own.withColumns({"pooled_rmse": F.lit(None).cast("double"), "pooled_mae": F.lit(None).cast("double")})
    shared = fit_quality(spark.read.parquet(pooled["predictions"]), ["stock"])
    return own.join(shared.select("stock", F.col("rmse").alias("pooled_rmse"), F.col("mae").alias("pooled_mae")), "stock", "left")


def forest_tuning(spark: SparkSession, base_dir: str, trees=(20, 50), depths=(5, 10), out_dir: str | None = None) -> DataFrame:
    """Choose the number and depth of trees on later training rows, then test the choice once.

    Train rows are cut again at 70% of their own time span: the earlier part fits each
    combination, the later part validates it. The choice is trained on all train rows and stored in ``out_dir/model``."""
    out_dir = out_dir or work_dir(spark, "tuning")
    rows = labelled(store_feature_table(feature_table(spark, base_dir), f"{out_dir}/features"))
    cut = span_cut(rows, TRAIN_FRACTION)[2]
    train, test = rows.where(F.col("date") < utc_literal(cut)), rows.where(F.col("date") >= utc_literal(cut))
    inner = span_cut(train, TRAIN_FRACTION)[2]
    fit, valid = train.where(F.col("date") < utc_literal(inner)), train.where(F.col("date") >= utc_literal(inner))
    (n_train, n_test), (n_fit, n_valid) = count_split(rows, cut), count_split(train, inner)

    def error(model, on: DataFrame, name: str) -> float:
        return evaluate(model, on, f"{out_dir}/{name}")["rmse"]

    found = []
    for n, depth in [(n, depth) for n in sorted(trees) for depth in sorted(depths)]:
        known = n_fit and n_valid
        found.append((n, depth, error(fit_forest(fit, n_fit, numTrees=n, maxDepth=depth), valid, f"valid_{n}_{depth}") if known else None))
    chosen = min(found, key=lambda f: (f[2] is None, f[2] or 0.0, f[0], f[1]))
    test_rmse = None
    if n_train:
        model = fit_forest(train, n_train, numTrees=chosen[0], maxDepth=chosen[1])
        model.write().overwrite().save(f"{out_dir}/model")
        test_rmse = error(model, test, "test") if n_test else None
    result = [(n, depth, n_fit, n_valid, rmse, (n, depth, rmse) == chosen, test_rmse if (n, depth, rmse) == chosen else None)
              for n, depth, rmse in found]
    return spark.createDataFrame(result, "num_trees int, max_depth int, n_fit bigint, n_valid bigint, valid_rmse double, "
                                         "chosen boolean, test_rmse double")


def horizon_decay(spark: SparkSession, base_dir: str, horizons=(1, 5, 15, 60), out_dir: str | None = None) -> DataFrame:
    """The forest's error when it forecasts the close 1, 5, 15 and 60 bars ahead, beside
    that of taking the present close as the forecast."""
    out_dir = out_dir or work_dir(spark, "horizons")
    features = store_feature_table(feature_table(spark, base_dir), f"{out_dir}/features")
    result = []
    for h in horizons:
        rows = store_feature_table(horizon_rows(features, h), f"{out_dir}/rows_{h}")
        cut = span_cut(rows, TRAIN_FRACTION)[2]
        train, test = rows.where(F.col("label_date") < utc_literal(cut)), rows.where(F.col("date") >= utc_literal(cut))
        n_train, n_test = count_split(rows, cut, train_date="label_date")
        r = {"r2": None, "rmse": None, "mae": None}
        if n_train and n_test:
            r = evaluate(fit_forest(train, n_train), test, f"{out_dir}/predictions_{h}")
        naive = test.agg(root_mean_square(F.col("label") - F.col("close"))).first()[0]
        result.append((h, n_train, n_test, r["r2"], r["rmse"], r["mae"], naive))
    return spark.createDataFrame(result, "horizon int, n_train bigint, n_test bigint, r2 double, rmse double, mae double, "
                                         "naive_rmse double")


def forecast_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What holding each stock only when the forest expects a higher next close would have earned.

    A step from one bar to the next counts if both closes lie within their bars' range; others
    were never traded. Predictions of all test rows are stored in ``out_dir/predictions``."""
    out_dir = out_dir or work_dir(spark, "backtest")
    features = feature_table(spark, base_dir)
    slot = {name: F.get("features", F.lit(i)) for i, name in enumerate(slot_names(features))}
    ranged = features.withColumns({"low": slot["low"], "high": slot["high"]})
    rows = store_feature_table(horizon_rows(ranged, 1, ahead=("low", "high")), f"{out_dir}/rows")
    cut = utc_literal(span_cut(rows, TRAIN_FRACTION)[2])
    train, test = rows.where(F.col("label_date") < cut), rows.where(F.col("date") >= cut)
    n_train = train.count()
    scored = score(fit_forest(train, n_train), test) if n_train else test.withColumn("prediction", F.lit(None).cast("double"))
    kept = ["stock", "date", "close", "prediction", "label", "low", "high", "next_low", "next_high"]
    stored = store_feature_table(scored.select(*kept), f"{out_dir}/predictions")
    gain, held = F.col("label") - F.col("close"), F.col("prediction") > F.col("close")
    money = lambda x: F.round(F.sum(x), 4)
    steps = stored.where("close between low and high and label between next_low and next_high").groupBy("stock").agg(
        F.count("*").alias("n_steps"), F.count_if(held).alias("n_held"), money(F.when(held, gain).otherwise(0.0)).alias("profit"),
        money(gain).alias("hold_profit"))
    return steps if n_train else steps.withColumns({"n_held": F.lit(None).cast("bigint"), "profit": F.lit(None).cast("double")})
