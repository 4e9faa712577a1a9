"""Quality rules: base rules and robust multivariate outliers.

Documents of one language and source have similar statistics. For each such
group, the minimum covariance determinant (MCD) estimates centre and spread
from the half of the different documents that lie closest together, so junk
does not distort them, even if it is alike or copied. A document far from its group's centre, in terms of that
spread (its Mahalanobis distance), is rejected.

All of it runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import work_dir
from tickloom.sources.tables import read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Symbols that prose rarely has.
SYMBOLS = "[#*$%&|<>]"

#: The vector: square roots of smoothed shares, and the smoothed word length.
#: Smoothing draws short texts, whose shares vary by chance, to typical values.
FEATURES = ("symbols", "capitals", "marks", "word_length", "same_lines")
CORE = 0.5
#: The median of the chi-squared distribution with five degrees of freedom.
CORE_CHI2 = 4.351
STEPS = 4
#: Spread that every statistic is granted, so groups without any variation
#: don't reject a document for a single symbol.
LEAST_SPREAD = 0.04
#: Squared distance beyond which a document is rejected.
MAX_DISTANCE = 50.0
#: Smaller groups are estimated together with the others of their language.
MIN_GROUP = 100


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words in five-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes: sorted, equal ones are neighbours.
    Texts whose windows are all different, as most are, need no sorting.
    """
    def windows(h: Column) -> Column:
        parts = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        return F.when(F.size(h) < WINDOW, F.array().cast("array<long>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), parts))

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeats = lambda s: F.filter(s, lambda x, k: (
            (F.get(s, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))))
        starts = F.sort_array(F.transform(let(placed, repeats), lambda x: x["i"]))
        lengths = lambda p: F.transform(p, lambda i, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(let(starts, lengths), F.lit(0), lambda total, n: total + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def text_statistics(text: Column, rows: DataFrame) -> DataFrame:
    """Add counts about each whole text; null counts as empty."""
    count = lambda pattern: F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeated = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return (rows
            .withColumn("words", F.coalesce(F.array_remove(F.split(text, WORD_BREAK), ""), F.array().cast("array<string>")))
            .withColumn("word_chars", F.coalesce(F.length(F.translate(text, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long"))
            .withColumn("n_symbols", count(SYMBOLS))
            .withColumn("n_capitals", count(r"\p{Lu}"))
            .withColumn("n_marks", count(r"[^\p{L}\s]"))
            .withColumn("n_dup_lines", F.coalesce(repeated, F.lit(0)).cast("long"))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("n_repeat_words", repeated_words(F.col("words")).cast("long"))
            .drop("words"))


def feature_columns() -> dict[str, Column]:
    share = lambda n, of, typical, weight: F.sqrt((F.col(n) + typical * weight) / (F.col(of) + weight))
    return {
        "symbols": share("n_symbols", "word_chars", 0.0, 100),
        "capitals": share("n_capitals", "word_chars", 0.02, 200),
        "marks": share("n_marks", "word_chars", 0.03, 200),
        "word_length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)),
        "same_lines": share("n_dup_lines", "n_words", 0.0, 100),
    }


def with_distance(rows: DataFrame) -> DataFrame:
    """Add the squared distance ``d2`` from ``centre``, given ``factor``, the
    lower triangle whose product with its transpose is the covariance."""
    n = len(FEATURES)
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col("centre")[i]
        for j in range(i):
            rest = rest - F.col("factor")[i * n + j] * F.col(f"_y{j}")
        rows = rows.withColumn(f"_y{i}", rest / F.col("factor")[i * n + i])
    d2 = sum((F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(1, n)), F.col("_y0") * F.col("_y0"))
    return rows.withColumn("d2", d2).drop(*[f"_y{i}" for i in range(n)])


def factorised(covariances: DataFrame) -> DataFrame:
    """Turn columns ``_c<i><j>`` (i >= j) into ``factor`` (Cholesky)."""
    n = len(FEATURES)
    rows = covariances
    for j in range(n):
        own = F.col(f"_c{j}{j}") + LEAST_SPREAD ** 2
        for k in range(j):
            own = own - F.col(f"_l{j}{k}") * F.col(f"_l{j}{k}")
        rows = rows.withColumn(f"_l{j}{j}", F.sqrt(F.greatest(own, F.lit(1e-9))))
        below = {}
        for i in range(j + 1, n):
            value = F.col(f"_c{i}{j}")
            for k in range(j):
                value = value - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            below[f"_l{i}{j}"] = value / F.col(f"_l{j}{j}")
        rows = rows.withColumns(below) if below else rows
    factor = F.array(*[F.col(f"_l{i}{j}") if j <= i else F.lit(0.0) for i in range(n) for j in range(n)])
    return rows.select("group", "centre", factor.alias("factor"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written and read again.

    Per-group tables are stored before documents are joined with them: their
    size is then known when the join is planned, so small ones are broadcast and
    the documents of a large group stay where they are.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """MCD centre and factor per ``group``, with ``scale`` for distances.

    Equal vectors count once. Starting from medians and median deviations, each
    step keeps the half of a group's vectors that is closest and estimates anew
    from it, which never enlarges the determinant. Estimates are stored between
    steps.
    """
    n = len(FEATURES)
    vectors = stored(vectors.select("group", *FEATURES).distinct(), "vectors")
    medians = stored(vectors.groupBy("group").agg(
        F.array(*[F.percentile_approx(name, 0.5, 1000) for name in FEATURES]).alias("centre")), "medians")
    deviations = vectors.join(medians, "group").groupBy("group").agg(F.first("centre").alias("centre"), *[
        F.pow(1.4826 * F.percentile_approx(F.abs(F.col(name) - F.col("centre")[i]), 0.5, 1000), 2).alias(f"_c{i}{i}")
        for i, name in enumerate(FEATURES)])
    apart = {f"_c{i}{j}": F.lit(0.0) for i in range(n) for j in range(i)}
    estimates = stored(factorised(deviations.withColumns(apart)), "estimates")
    for _ in range(STEPS):
        far = with_distance(vectors.join(estimates, "group")).select("group", "d2", *FEATURES)
        core = stored(far.groupBy("group").agg(F.percentile_approx("d2", CORE, 1000).alias("most")), "core")
        inner = far.join(core, "group").where("d2 <= most")
        moments = inner.groupBy("group").agg(
            F.array(*[F.avg(name) for name in FEATURES]).alias("centre"),
            *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"_c{i}{j}") for i in range(n) for j in range(i + 1)])
        estimates = stored(factorised(moments), "estimates")
    core = with_distance(vectors.join(estimates, "group")).groupBy("group") \
        .agg(F.percentile_approx("d2", CORE, 1000).alias("most"))
    return estimates.join(core, "group").withColumn("scale", F.greatest(F.lit(1.0), F.col("most") / CORE_CHI2)).drop("most")


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  id_column: str = "doc_id") -> DataFrame:
    """Apply the base rules and the outlier test to every whole text.

    Returns one row per input row: the id column, the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``base_failed``, ``distance`` (squared; null if a base rule failed) and
    ``kept``. Null and empty texts have no words and fail the base rules.
    Documents without language or source form groups of their own; groups
    under 100 documents are estimated per language, and small languages all
    together.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[lang].alias("lang"), docs[source].alias("source"),
                       docs[text].alias("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = stored(text_statistics(F.col("text"), rows).drop("text").withColumn("base_failed", failed)
                  .withColumns(feature_columns()), "statistics")
    passed = rows.where("not base_failed")
    own = F.to_json(F.struct("lang", "source"))
    spoken = F.to_json(F.struct("lang"))
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = passed.groupBy("lang").agg(F.count("*").alias("n_lang"))
    groups = stored(
        sizes.join(by_lang, sizes["lang"].eqNullSafe(by_lang["lang"])).drop(by_lang["lang"])
        .select(own.alias("own"), F.when(F.col("n") >= MIN_GROUP, own).when(F.col("n_lang") >= MIN_GROUP, spoken)
                .otherwise("all").alias("group")), "groups")
    vectors = passed.withColumn("own", own).join(groups, "own").select("group", *FEATURES)
    estimates = stored(groups.join(robust_estimates(vectors), "group").drop("group"), "estimates")
    judged = with_distance(rows.withColumn("own", own).join(estimates, "own", "left"))
    distance = F.when(~F.col("base_failed"), F.col("d2") / F.col("scale"))
    return judged.withColumn("distance", distance).select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return judge_quality(read_table(spark, base_dir, "documents"))
