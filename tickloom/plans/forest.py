"""Pooled random-forest models of the close and their evaluations.

One forest covers every stock (the stock is not a feature unless it is
one-hot encoded explicitly). Training uses the earliest part of the time
span, testing the rest, with one cut for all stocks. Settings follow the
MLlib defaults: 20 regression trees, depth 5, 32 bins, variance impurity,
bootstrap at rate 1, a third of the features per split, seed 2.

Scored test rows are written once as Parquet and every metric is computed
from that stored table in one aggregate, so the test set is scored exactly
once. Only bounded results reach the driver: the cut time, row counts,
metrics and the feature importances.
"""

from __future__ import annotations


from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_literal
from tickloom.operators.split import date_range_micros, micros_to_datetime, span_cut_micros
from tickloom.plans.features import LABEL, SLOT_METADATA_KEY, feature_table, slot_names, store_feature_table
from tickloom.plans.run_reports import fit_quality
from tickloom.session import work_dir

FOREST_DEFAULTS = dict(numTrees=20, maxDepth=5, maxBins=32, impurity="variance",
                       subsamplingRate=1.0, bootstrap=True, featureSubsetStrategy="onethird", seed=2)
TRAIN_FRACTION = 0.7


def forest(**overrides) -> RandomForestRegressor:
    params = dict(FOREST_DEFAULTS)
    params.update(overrides)
    return RandomForestRegressor(featuresCol="_vec", labelCol="label", predictionCol="prediction", **params)


# Training layout: one partition per this many rows (about 100 MB of features).
ROWS_PER_FIT_PARTITION = 200_000


def fixed_layout(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Pin partitioning and row order so a seeded fit is repeatable.

    Bootstrap samples are drawn per partition, so the same rows in another
    layout give another forest. The partition count follows the row count
    (one per ``ROWS_PER_FIT_PARTITION`` rows), not the session's shuffle setting, and rows are
    hashed on (stock, date) and sorted within partitions, so the layout is a
    function of the data alone.
    """
    rows = df.count() if rows is None else rows
    n = max(1, -(-rows // ROWS_PER_FIT_PARTITION))
    return df.repartition(n, "stock", "date").sortWithinPartitions("stock", "date", "label")


def with_vector(rows: DataFrame) -> DataFrame:
    """Add ``_vec``, the features as a vector (they are stored as an array or a vector)."""
    is_array = rows.schema["features"].dataType.typeName() == "array"
    return rows.withColumn("_vec", array_to_vector("features") if is_array else F.col("features"))


def fit_forest(train: DataFrame, rows: int | None = None, **overrides):
    data = fixed_layout(with_vector(train), rows)
    return forest(**overrides).fit(data)


def score(model, rows: DataFrame) -> DataFrame:
    return model.transform(with_vector(rows)).drop("_vec")


def span_cut(rows: DataFrame, fraction: float, date: str = "date"):
    lo, hi = date_range_micros(rows, date)
    if lo is None:
        return None, None, None
    return micros_to_datetime(lo), micros_to_datetime(hi), micros_to_datetime(span_cut_micros(lo, hi, fraction))


def count_split(rows: DataFrame, cut, train_date: str = "date", test_date: str = "date") -> tuple[int, int]:
    c = utc_literal(cut)
    row = rows.agg(
        F.count(F.when(F.col(train_date) < c, 1)).alias("tr"),
        F.count(F.when(F.col(test_date) >= c, 1)).alias("te"),
    ).first()
    return int(row["tr"]), int(row["te"])


def evaluate(model, test: DataFrame, out_path: str, keep=("stock", "date")) -> dict:
    """Score test rows once into Parquet, then compute metrics from it."""
    spark = test.sparkSession
    score(model, test).select(*keep, F.col("label").alias(LABEL), "prediction") \
        .write.mode("overwrite").parquet(out_path)
    stored = spark.read.parquet(out_path)
    m = fit_quality(stored, [], label=LABEL).first()
    return {"n": m["n"], "r2": m["r2"], "rmse": m["rmse"], "mae": m["mae"], "predictions": out_path}


def importances(model, names: list[str]) -> list[tuple[int, str, float]]:
    imp = model.featureImportances.toArray().tolist()
    return [(i, names[i], float(v)) for i, v in enumerate(imp)]


def labelled(features: DataFrame) -> DataFrame:
    return features.withColumn("label", F.col(LABEL))


def run_pooled_forest(features: DataFrame, fraction: float = TRAIN_FRACTION, out_dir: str | None = None,
                      **overrides) -> dict:
    """Cut, fit on train, score test once, and report the evaluation.

    Without train or test rows the measures are null, and without train rows
    there is no model and no importance."""
    spark = features.sparkSession
    out_dir = out_dir or work_dir(spark, "forest")
    rows = labelled(features)
    lo, hi, cut = span_cut(rows, fraction)
    c = utc_literal(cut)
    train, test = rows.where(F.col("date") < c), rows.where(F.col("date") >= c)
    n_train, n_test = count_split(rows, cut)
    names, imp = slot_names(features), []
    result = {"n": n_test, "r2": None, "rmse": None, "mae": None, "predictions": None}
    model = fit_forest(train, n_train, **overrides) if n_train else None
    if model:
        names = names or [f"f{i}" for i in range(len(model.featureImportances))]
        imp = importances(model, names)
        if n_test:
            result = evaluate(model, test, f"{out_dir}/predictions")
    spark.createDataFrame(imp, "slot int, feature string, importance double") \
        .write.mode("overwrite").parquet(f"{out_dir}/importances")
    result.update(split_date=cut, n_train=n_train, n_test=n_test, model=model,
                  importances=imp, names=names, out_dir=out_dir)
    return result


def close_forest_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the pooled forest on 70% of the time span and report test quality."""
    features = store_feature_table(feature_table(spark, base_dir), work_dir(spark, "features"))
    r = run_pooled_forest(features)
    return spark.createDataFrame(
        [(r["split_date"], r["n_train"], r["n_test"], r["r2"], r["rmse"], r["mae"])],
        "split_date timestamp, n_train bigint, n_test bigint, r2 double, rmse double, mae double")


def forest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock, date, close and prediction for every test bar."""
    features = store_feature_table(feature_table(spark, base_dir), work_dir(spark, "features"))
    r = run_pooled_forest(features)
    return spark.read.parquet(r["predictions"]).select("stock", "date", "close", "prediction")


def select_top(imp: list[tuple[int, str, float]], k: int = 10, places: int = 5) -> list[tuple[int, str, float]]:
    """Drop exact zeros, round half-even, sort descending with ties to the lower slot."""
    from decimal import ROUND_HALF_EVEN, Decimal

    def bround(v: float) -> float:
        return float(Decimal(repr(v)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))

    kept = [(slot, name, bround(v)) for slot, name, v in imp if v != 0.0]
    kept.sort(key=lambda t: (-t[2], t[0]))
    return kept[:k]


def feature_subset(features: DataFrame, chosen: list[tuple[int, str, float]]) -> DataFrame:
    """The feature table with only the ``chosen`` (slot, name, importance), in that order."""
    values = F.array(*[F.col("features")[slot] for slot, _, _ in chosen]).cast("array<double>")
    return features.select("stock", "date", LABEL, values.alias(
        "features", metadata={SLOT_METADATA_KEY: [name for _, name, _ in chosen]}))


def top_feature_refit(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Fit on all features, keep the k best, refit on those only, compare."""
    out_dir = work_dir(spark, "refit")
    features = store_feature_table(feature_table(spark, base_dir), f"{out_dir}/features")
    first = run_pooled_forest(features, out_dir=f"{out_dir}/all")
    chosen = select_top(first["importances"], k)
    chosen_names = [name for _, name, _ in chosen]
    reduced = store_feature_table(feature_subset(features, chosen), f"{out_dir}/top_features")
    second = run_pooled_forest(reduced, out_dir=f"{out_dir}/top")
    if second["model"].numFeatures != len(chosen_names):
        raise AssertionError("refit model does not use exactly the selected features")
    rows = [
        ("all", len(first["names"]), first["names"], first["r2"], first["rmse"], first["mae"]),
        (f"top{k}", len(chosen_names), chosen_names, second["r2"], second["rmse"], second["mae"]),
    ]
    return spark.createDataFrame(
        rows, "model string, n_features int, features array<string>, r2 double, rmse double, mae double")


def horizon_rows(features: DataFrame, h: int, ahead: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a unique (stock, date), labelled by the close h rows later.

    Columns named in ``ahead`` are taken from there too, as ``next_<column>``.

    Both steps use one per-stock window in date order: a repeated date sits
    next to its twin, so comparing with the neighbours finds it, and the
    second window reuses the first one's partitioning and sort.
    """
    w = Window.partitionBy("stock").orderBy("date")
    alone = ((F.lag("date").over(w).isNull() | (F.lag("date").over(w) != F.col("date")))
             & (F.lead("date").over(w).isNull() | (F.lead("date").over(w) != F.col("date"))))
    unique = features.withColumn("_alone", alone).where("_alone").drop("_alone")
    return (unique.withColumn("label", F.lead(LABEL, h).over(w))
            .withColumns({"label_date": F.lead("date", h).over(w), **{f"next_{c}": F.lead(c, h).over(w) for c in ahead}})
            .where(F.col("label").isNotNull()))


def horizon_forest(spark: SparkSession, base_dir: str, h: int = 1) -> DataFrame:
    """Forecast the close h bars ahead; train rows need their label before the cut."""
    features = store_feature_table(feature_table(spark, base_dir), work_dir(spark, "features"))
    rows = store_feature_table(horizon_rows(features, h), work_dir(spark, "horizon_rows"))
    lo, hi, cut = span_cut(rows, TRAIN_FRACTION)
    c = utc_literal(cut)
    train = rows.where(F.col("label_date") < c)
    test = rows.where(F.col("date") >= c)
    n_train, n_test = count_split(rows, cut, train_date="label_date", test_date="date")
    model = fit_forest(train, n_train)
    r = evaluate(model, test, work_dir(spark, "horizon") + "/predictions")
    return spark.createDataFrame([(h, n_train, n_test, r["r2"], r["rmse"], r["mae"])],
                                 "horizon int, n_train bigint, n_test bigint, r2 double, rmse double, mae double")


def walk_forward_evaluation(spark: SparkSession, base_dir: str,
                            fractions=(0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Refit on expanding history; test on each following slice of time."""
    out_dir = work_dir(spark, "walk_forward")
    features = labelled(store_feature_table(feature_table(spark, base_dir), f"{out_dir}/features"))
    lo, hi = date_range_micros(features)
    cuts = [span_cut_micros(lo, hi, f) for f in fractions] + [hi]
    rows = []
    for i in range(len(fractions)):
        start, end = micros_to_datetime(cuts[i]), micros_to_datetime(cuts[i + 1])
        s, e = utc_literal(start), utc_literal(end)
        last = i == len(fractions) - 1
        in_test = (F.col("date") >= s) & ((F.col("date") <= e) if last else (F.col("date") < e))
        train, test = features.where(F.col("date") < s), features.where(in_test)
        counts = features.agg(F.count(F.when(F.col("date") < s, 1)).alias("tr"),
                              F.count(F.when(in_test, 1)).alias("te")).first()
        model = fit_forest(train, int(counts["tr"]))
        r = evaluate(model, test, f"{out_dir}/fold{i + 1}")
        rows.append((i + 1, start, end, int(counts["tr"]), int(counts["te"]), r["r2"], r["rmse"], r["mae"]))
    return spark.createDataFrame(
        rows, "fold int, train_end timestamp, test_end timestamp, n_train bigint, n_test bigint, "
              "r2 double, rmse double, mae double")


def standardize(features: DataFrame, cut) -> DataFrame:
    """(x - mean) / sd per slot with train-period means and sample deviations.

    One aggregate over the train rows yields 2 x 57 scalars; they are
    applied to every row as literals (0.0 where sd is 0).
    """
    c = utc_literal(cut)
    n = len(slot_names(features))
    if n == 0:
        first = features.select("features").first()
        n = 0 if first is None else len(first["features"])
    train = features.where(F.col("date") < c)
    stats = train.agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(n)],
                      *[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(n)]).first()
    scaled = []
    for i in range(n):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col("features")[i]
        scaled.append(F.lit(0.0) if (s is None or s == 0 or m is None) else (x - F.lit(m)) / F.lit(s))
    return features.withColumns({
        "split": F.when(F.col("date") < c, F.lit("train")).otherwise(F.lit("test")),
        "scaled": F.array(*scaled) if scaled else F.array().cast("array<double>"),
    })


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    features = feature_table(spark, base_dir)
    _, _, cut = span_cut(features, TRAIN_FRACTION)
    return standardize(features, cut).select("stock", "date", "split", "scaled")


def scaled_forest_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pooled forest on raw versus standardised features."""
    out_dir = work_dir(spark, "scaled")
    features = store_feature_table(feature_table(spark, base_dir), f"{out_dir}/features")
    raw = run_pooled_forest(features, out_dir=f"{out_dir}/raw")
    scaled = standardize(features, raw["split_date"]).select(
        "stock", "date", LABEL, F.col("scaled").alias("features"))
    std = run_pooled_forest(store_feature_table(scaled, f"{out_dir}/scaled_features"), out_dir=f"{out_dir}/std")
    rows = [("raw", raw["n_test"], raw["r2"], raw["rmse"], raw["mae"]),
            ("standard", std["n_test"], std["r2"], std["rmse"], std["mae"])]
    return spark.createDataFrame(rows, "method string, n_test bigint, r2 double, rmse double, mae double")


def symbol_codes(bars: DataFrame) -> DataFrame:
    """stock, stock_index (code-point order) and a one-hot array per stock.

    The distinct-stock list is as long as the ticker universe (not the bar
    count), so ranking it in one window partition is bounded.
    """
    stocks = bars.select("stock").where(F.col("stock").isNotNull()).distinct()
    w = Window.orderBy("stock")
    indexed = stocks.withColumn("stock_index", (F.row_number().over(w) - 1).cast("int"))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    indexed = indexed.withColumn("_n", n)
    onehot = F.transform(F.sequence(F.lit(0), F.col("_n") - 1),
                         lambda j: F.when(j == F.col("stock_index"), 1.0).otherwise(0.0))
    return indexed.select("stock", "stock_index", onehot.alias("onehot"))


def encode_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickloom.sources.tables import read_table

    return symbol_codes(read_table(spark, base_dir, "minute_bars"))


def symbol_encoded_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pooled forest with the stock's one-hot code appended to the features.

    Bars carry only the stock's index; its code is a sparse part of the vector.
    """
    from tickloom.sources.tables import read_table

    bars = read_table(spark, base_dir, "minute_bars")
    codes = symbol_codes(bars).select("stock", "stock_index")
    one_hot = OneHotEncoder(inputCol="stock_index", outputCol="code", dropLast=False).fit(codes)
    rows = one_hot.transform(with_vector(feature_table(spark, base_dir)).join(codes, "stock"))
    encoded = VectorAssembler(inputCols=["_vec", "code"], outputCol="all").transform(rows).select(
        "stock", "date", LABEL, F.col("all").alias("features"))
    out_dir = work_dir(spark, "encoded")
    r = run_pooled_forest(store_feature_table(encoded, f"{out_dir}/features"), out_dir=out_dir)
    n_features = r["model"].numFeatures
    return spark.createDataFrame([(n_features, r["n_train"], r["n_test"], r["r2"], r["rmse"], r["mae"])],
                                 "n_features int, n_train bigint, n_test bigint, r2 double, rmse double, mae double")
