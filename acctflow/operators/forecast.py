"""Next-month revenue forecasting: labels, positional split, naive baseline, random forest.

The label of a feature row is the revenue of the client's next row (next billed
month, not next calendar month). The holdout split is positional: the first
floor(0.8 n) labelled rows in (client, month) order train and the rest test,
so the test set holds the last clients. The row at the cut is found by counting,
without sorting the rows.

The forest is Spark ML's regression forest: 100 trees, seed 42, every feature
considered at each split. Its bootstrap draws depend on how the training rows
are partitioned, so fitting reads a checkpointed table whose partitions are
fixed; the same input and seed then give the same model.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from acctflow.operators.portfolio import latest_rows
from acctflow.sources.schemas import LABEL_COLUMN, PREDICTOR_COLUMNS

MAPE_EPSILON = 2.220446049250313e-16
TRAIN_FRACTION = 0.8
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_MAX_DEPTH = 10
FOREST_MAX_BINS = 64
# Node statistics that a task holds at a time. Levels that need more take more passes; the trees are the same.
FOREST_MAX_MEMORY_MB = 256


def training_rows(features: DataFrame) -> DataFrame:
    """Feature rows labelled with the client's next billed revenue; each client's last row drops."""
    w = Window.partitionBy("client_id").orderBy("ym_month")
    return labelled_rows(features.withColumn(LABEL_COLUMN, F.lead("gross_revenue").over(w)))


def labelled_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(LABEL_COLUMN).isNotNull()).select("client_id", "ym_month", *PREDICTOR_COLUMNS, LABEL_COLUMN)


def with_label(features: DataFrame) -> DataFrame:
    """All feature rows with their label, for a stored copy that serves both fitting and views of the latest month.

    Columns that aren't predictors are kept in each client's last row only, the one without a label:
    a fit doesn't read them, and they would take more disk than all that it reads.
    """
    w = Window.partitionBy("client_id").orderBy("ym_month")
    fitted = {"client_id", "ym_month", *PREDICTOR_COLUMNS}
    rows = features.withColumn(LABEL_COLUMN, F.lead("gross_revenue").over(w))
    return rows.withColumns({c: F.when(F.col(LABEL_COLUMN).isNull(), F.col(c)) for c in features.columns if c not in fitted})


def last_feature_rows(rows: DataFrame) -> DataFrame:
    """Every client's last row, whole, from rows ``with_label``."""
    return rows.where(F.col(LABEL_COLUMN).isNull()).drop(LABEL_COLUMN)


#: Characters by which the search for a value goes on at a time.
HEAD_STEP = 3


def nth_value(rows: DataFrame, column: str, n: int) -> tuple[str, int]:
    """The value of the ``n``-th row (from 1) by a text column, and the row's place among equal values.

    Rows are counted by the first characters of their value; the search goes on among those with
    the characters where the count passes ``n``. Nothing is sorted but these counts.
    """
    head = ""
    while True:
        size = len(head) + HEAD_STEP
        longer = F.length(column) > size
        counts = rows.where(F.col(column).startswith(head)).groupBy(F.substring(column, 1, size).alias("head"), longer.alias("longer")).count()
        for head, longer, count in sorted(counts.collect(), key=lambda r: (r["head"].encode(), r["longer"])):
            if n <= count:
                break
            n -= count
        if not longer:
            return head, n


def positional_split(rows: DataFrame, order: list[str], fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, list[str]]:
    """Rows with a ``split`` column: the first floor(fraction * n) in the given order are 'train'.

    The order columns are texts that together identify a row. Also returns the last train row's values of them.
    """
    place, last, left = int(rows.count() * Decimal(str(fraction))), [], rows
    for column in order if place else []:
        value, place = nth_value(left, column, place)
        last.append(value)
        left = left.where(F.col(column) == value)
    is_train = F.struct(*order) <= F.struct(*map(F.lit, last)) if last else F.lit(False)
    return rows.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test"))), last


def holdout_split(training: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Labelled rows split by position in client-then-month order."""
    return positional_split(training, ["client_id", "ym_month"], fraction)[0]


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows, RMSE, R squared and MAPE of a prediction column, unrounded, in one row.

    R squared is 1 - SSE / SST; with SST = 0 it is 1 for a perfect fit and 0
    otherwise, and it is null below two rows.
    """
    y, p = F.col(label), F.col(prediction)
    err = y - p
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
        F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(MAPE_EPSILON))).alias("mape"),
    )
    n, sse, sst = F.col("n"), F.col("sse"), F.col("sst")
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - sse / sst))
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(n > 0, F.sqrt(sse / n)).alias("rmse"),
        r2.alias("r2"),
        F.when(n > 0, F.col("mape") * 100).alias("mape_pct"),
    )


def naive_metrics(test: DataFrame) -> DataFrame:
    """The 'revenue stays the same' forecast scored on the test rows."""
    m = regression_metrics(test, LABEL_COLUMN, "gross_revenue")
    return m.select(
        F.col("n").alias("test_rows"),
        F.round("rmse", 2).alias("naive_rmse"),
        F.round("r2", 4).alias("naive_r2"),
        F.round("mape_pct", 2).alias("naive_mape_pct"),
    )


def naive_baseline_metrics(training: DataFrame) -> DataFrame:
    split = holdout_split(training)
    return naive_metrics(split.where(F.col("split") == "test"))


def chronological_split_metrics(training: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Split by (month, client) instead and score the naive forecast on the later rows."""
    split, _ = positional_split(training, ["ym_month", "client_id"], fraction)
    test = split.where(F.col("split") == "test")
    cut_month = test.agg(F.min("ym_month")).scalar()
    train_rows = split.agg(F.count_if(F.col("split") == "train")).scalar()
    m = naive_metrics(test)
    return m.select(
        cut_month.alias("cut_month"), train_rows.cast("bigint").alias("train_rows"),
        "test_rows", "naive_rmse", "naive_r2", "naive_mape_pct")


ROWS_PER_PARTITION = 25_000
# Every partition sends statistics of all tree nodes through the shuffle, however few rows it has.
# With a fixed greatest number of partitions, that volume stops growing with the rows.
MOST_PARTITIONS = 24
# Trees grown at a time over so many rows that they fill these partitions.
TREES_AT_ONCE = 10


def forest_pipeline(trees: int = FOREST_TREES, seed: int = FOREST_SEED,
                    max_depth: int = FOREST_MAX_DEPTH, max_bins: int = FOREST_MAX_BINS) -> Pipeline:
    assembler = VectorAssembler(inputCols=PREDICTOR_COLUMNS, outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=LABEL_COLUMN, predictionCol="prediction",
        numTrees=trees, seed=seed, featureSubsetStrategy="all", maxDepth=max_depth,
        maxBins=max_bins, subsamplingRate=1.0, bootstrap=True,
        maxMemoryInMB=FOREST_MAX_MEMORY_MB)
    return Pipeline(stages=[assembler, forest])


def partitions_for(train: DataFrame) -> int:
    return min(1 + train.count() // ROWS_PER_PARTITION, MOST_PARTITIONS)


def dealt_in_order(train: DataFrame, columns: list[str], partitions: int | None = None, first: str | None = None) -> DataFrame:
    """Training rows in partitions and an order set by the rows alone, by the ``first`` column before all others.

    Bootstrap draws depend on both; so the same rows give the same forest whatever the cluster.
    """
    keys = ["client_id", "ym_month"]
    order = [*([first] if first else []), *keys, *columns]
    return train.repartition(partitions or partitions_for(train), *keys).sortWithinPartitions(*order).select(*columns)


def grow_in_parts(rows: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED, **params) -> PipelineModel:
    """Fit the trees some at a time on the same rows; the model forecasts the mean of all trees.

    While Spark grows trees, it keeps every row with a draw for each of them, and what it shuffled
    stays on disk until the driver drops the fit. Both are then bounded by the trees of one part.
    """
    jvm, forests = rows.sparkSession.sparkContext._jvm, []
    rows = rows.persist()
    try:
        for start in range(0, trees, TREES_AT_ONCE):
            # A partition's draws follow from the seed plus its number, so the seeds of two parts lie further apart than that.
            pipeline = forest_pipeline(min(TREES_AT_ONCE, trees - start), seed + start * MOST_PARTITIONS, **params)
            jvm.System.gc()  # Spark deletes shuffled files once the driver has collected what referred to them
            assembler, forest = pipeline.fit(rows).stages
            forests.append(forest.setPredictionCol(f"mean_from_tree_{start}"))
    finally:
        rows.unpersist()
    means = [f.getPredictionCol() for f in forests]
    total = " + ".join(f"{f.getNumTrees} * {mean}" for f, mean in zip(forests, means))
    mean_of_all = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(means)}), ({total}) / {trees} AS prediction FROM __THIS__")
    return PipelineModel([assembler, *forests, mean_of_all])


def fit_forest(train: DataFrame, **params) -> PipelineModel | None:
    """Fit the forest on training rows (predictors and label); without rows there is no model."""
    if train.isEmpty():
        return None
    columns, partitions = [*PREDICTOR_COLUMNS, LABEL_COLUMN], partitions_for(train)
    if partitions < MOST_PARTITIONS:
        return forest_pipeline(**params).fit(dealt_in_order(train, columns, partitions))
    # Rows of like revenue mostly share their tree nodes, whose statistics then stay in the processor's cache.
    return grow_in_parts(dealt_in_order(train, columns, partitions, "rolling_3m_avg_revenue"), **params)


def predict(model: PipelineModel | None, rows: DataFrame, name: str = "prediction") -> DataFrame:
    """Add the model's forecast, null without a model."""
    if model is None:
        return rows.withColumn(name, F.lit(None).cast("double"))
    out = model.transform(rows).drop("features")
    if name != "prediction":
        out = out.withColumnRenamed("prediction", name)
    return out


@dataclass
class ForecastRun:
    """A split, the forest fitted on its train rows and the scored test rows."""

    split: DataFrame
    model: PipelineModel | None
    scored: DataFrame


def fit_on_holdout(training: DataFrame, **params) -> ForecastRun:
    split = holdout_split(training)
    model = fit_forest(split.where(F.col("split") == "train"), **params)
    scored = predict(model, split.where(F.col("split") == "test"))
    return ForecastRun(split, model, scored)


def score_holdout(run: ForecastRun) -> DataFrame:
    return run.scored.select("client_id", "ym_month", LABEL_COLUMN, "prediction")


def forecast_metrics(scored: DataFrame) -> DataFrame:
    """Forest against the naive forecast on the same test rows."""
    naive = regression_metrics(scored, LABEL_COLUMN, "gross_revenue").select(
        F.col("rmse").alias("naive"))
    model = regression_metrics(scored, LABEL_COLUMN, "prediction")
    naive_rmse = naive.agg(F.first("naive")).scalar()
    return model.select(
        F.round(naive_rmse, 2).alias("naive_baseline_rmse"),
        F.round("rmse", 2).alias("ml_model_rmse"),
        F.round("r2", 4).alias("r2_score"),
        F.round("mape_pct", 2).alias("mape_pct"),
        F.round(F.when(naive_rmse != 0, (naive_rmse - F.col("rmse")) / naive_rmse * 100), 2)
        .alias("accuracy_improvement_pct"),
    )


def next_month_forecast(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Forecast next month's revenue for every client of the latest month, with the fitted model."""
    latest = latest_rows(features)
    scored = predict(model, latest, "predicted_next_month_rev")
    return scored.select(
        "client_id", "client_name", "ym_month", "gross_revenue", "churn_risk_flag",
        "predicted_next_month_rev",
        (F.col("predicted_next_month_rev") - F.col("gross_revenue")).alias("forecast_diff"),
    )


def feature_summary(training: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each predictor and the label."""
    cols = PREDICTOR_COLUMNS + [LABEL_COLUMN]
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                  F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                  F.max(x).alias(f"{c}__max")]
    wide = training.agg(*stats)
    rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"{c}__n").cast("bigint").alias("n"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
        F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
    ) for c in cols]))
    return wide.select(rows.alias("s")).select("s.*")


def model_summary(model: PipelineModel | None) -> list[tuple]:
    """Per predictor: its importance in the fitted forest, with the forest's size."""
    if model is None:
        return []
    forests = [stage for stage in model.stages if isinstance(stage, RandomForestRegressionModel)]
    trees, nodes = sum(f.getNumTrees for f in forests), sum(f.totalNumNodes for f in forests)
    importances = sum(f.featureImportances.toArray() * (f.getNumTrees / trees) for f in forests)
    return [(name, float(imp), int(trees), int(nodes)) for name, imp in zip(PREDICTOR_COLUMNS, importances)]


def labelled_with_next_month(features: DataFrame) -> DataFrame:
    """Training rows with the month of the row whose revenue is the label."""
    w = Window.partitionBy("client_id").orderBy("ym_month")
    labelled = features.withColumn(LABEL_COLUMN, F.lead("gross_revenue").over(w)) \
        .withColumn("label_month", F.lead("ym_month").over(w))
    return labelled.where(F.col(LABEL_COLUMN).isNotNull()).select(
        "client_id", "ym_month", "label_month", *PREDICTOR_COLUMNS, LABEL_COLUMN)


def backtest_cutoffs(labelled: DataFrame) -> list[str]:
    """Every month with labelled rows that some row's label was known before (one value per month: bounded by the span)."""
    first_known = labelled.agg(F.min("label_month")).first()[0]
    months = sorted(r[0] for r in labelled.select("ym_month").distinct().collect())
    return [m for m in months if first_known is not None and first_known < m]


def backtest_at(labelled: DataFrame, cut: str, **params) -> tuple[DataFrame, DataFrame]:
    """Fit on rows whose label was known before the cut-off month; score the rows of that month."""
    train = labelled.where(F.col("label_month") < cut)
    test = labelled.where(F.col("ym_month") == cut)
    model = fit_forest(train, **params)
    scored = predict(model, test)
    return train, scored


# Reference SQL over a CTE named features.
_PRED = ", ".join(PREDICTOR_COLUMNS)

TRAINING_CTE = f"""
training AS (
    SELECT client_id, ym_month, {_PRED}, target_next_month_rev FROM (
        SELECT *, lead(gross_revenue) OVER (PARTITION BY client_id ORDER BY ym_month) AS target_next_month_rev
        FROM features)
    WHERE target_next_month_rev IS NOT NULL
)"""


def _split_cte(order: str) -> str:
    return f"""
positioned AS (
    SELECT *, row_number() OVER (ORDER BY {order}) AS pos,
           (SELECT (count(*) * 4) // 5 FROM training) AS cut
    FROM training
)"""


def _naive_select(test: str) -> str:
    y, p = LABEL_COLUMN, "gross_revenue"
    return f"""
SELECT count(*)::BIGINT AS test_rows,
       CASE WHEN count(*) > 0 THEN round(sqrt(sum(({y} - {p}) * ({y} - {p})) / count(*)), 2) END AS naive_rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop({y}) = 0 THEN CASE WHEN sum(({y} - {p}) * ({y} - {p})) = 0 THEN 1.0 ELSE 0.0 END
            ELSE round(1 - sum(({y} - {p}) * ({y} - {p})) / (var_pop({y}) * count(*)), 4) END AS naive_r2,
       CASE WHEN count(*) > 0 THEN round(100 * avg(abs({y} - {p}) / greatest(abs({y}), {MAPE_EPSILON})), 2)
            END AS naive_mape_pct
FROM {test}"""


TRAINING_ROWS_TAIL = ", " + TRAINING_CTE + "\nSELECT * FROM training"

HOLDOUT_SPLIT_TAIL = ", " + TRAINING_CTE + ", " + _split_cte("client_id, ym_month") + """
SELECT client_id, ym_month, CASE WHEN pos <= cut THEN 'train' ELSE 'test' END AS split FROM positioned"""

NAIVE_BASELINE_METRICS_TAIL = ", " + TRAINING_CTE + ", " + _split_cte("client_id, ym_month") + \
    _naive_select("(SELECT * FROM positioned WHERE pos > cut)")

CHRONOLOGICAL_SPLIT_METRICS_TAIL = ", " + TRAINING_CTE + ", " + _split_cte("ym_month, client_id") + f"""
SELECT (SELECT ym_month FROM positioned WHERE pos > cut ORDER BY pos LIMIT 1) AS cut_month,
       (SELECT count(*) FROM positioned WHERE pos <= cut)::BIGINT AS train_rows, m.*
FROM ({_naive_select("(SELECT * FROM positioned WHERE pos > cut)")}) m"""

FEATURE_SUMMARY_TAIL = ", " + TRAINING_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value "
    f"FROM training" for c in PREDICTOR_COLUMNS + [LABEL_COLUMN])


def _with(tail: str) -> str:
    from acctflow.operators.features import FEATURES_CTE
    from acctflow.operators.financials import FINANCIALS_CTE
    from acctflow.sources.load import KEPT_SOURCES_CTES
    return f"WITH {KEPT_SOURCES_CTES}, {FINANCIALS_CTE}, {FEATURES_CTE}{tail}"


TRAINING_ROWS_SQL = _with(TRAINING_ROWS_TAIL)
HOLDOUT_SPLIT_SQL = _with(HOLDOUT_SPLIT_TAIL)
NAIVE_BASELINE_METRICS_SQL = _with(NAIVE_BASELINE_METRICS_TAIL)
CHRONOLOGICAL_SPLIT_METRICS_SQL = _with(CHRONOLOGICAL_SPLIT_METRICS_TAIL)
FEATURE_SUMMARY_SQL = _with(FEATURE_SUMMARY_TAIL)


def metrics_by_tier(scored: DataFrame) -> DataFrame:
    """Forest and naive RMSE per contract tier code on the scored test rows."""
    y = F.col(LABEL_COLUMN)
    naive_err = y - F.col("gross_revenue")
    model_err = y - F.col("prediction")
    agg = scored.groupBy("contract_tier_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.sqrt(F.avg(naive_err * naive_err)).alias("naive"),
        F.sqrt(F.avg(model_err * model_err)).alias("model"),
    )
    return agg.select(
        "contract_tier_code", "test_rows",
        F.round("naive", 2).alias("naive_rmse"), F.round("model", 2).alias("model_rmse"),
        F.round(F.when(F.col("naive") != 0, (F.col("naive") - F.col("model")) / F.col("naive") * 100), 2)
        .alias("improvement_pct"),
    )


def training_fingerprint(train: DataFrame, params: dict) -> str:
    """A fingerprint of the training rows (count and an order-free hash sum) and the forest settings."""
    cols = PREDICTOR_COLUMNS + [LABEL_COLUMN]
    n, h = train.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).first()
    settings = dict(trees=FOREST_TREES, seed=FOREST_SEED, max_depth=FOREST_MAX_DEPTH,
                    max_bins=FOREST_MAX_BINS) | params
    return f"{n}:{h}:" + ",".join(f"{k}={v}" for k, v in sorted(settings.items()))


class ModelStore:
    """A fitted forest stored with the fingerprint of what it was fitted on.

    Fitting is deterministic for given rows and settings, so a stored model
    whose fingerprint matches is the model a refit would produce; it is reused
    instead of fitting again.
    """

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _stored_fingerprint(self) -> str | None:
        try:
            return self.spark.read.parquet(f"{self.path}/fingerprint").first()[0]
        except AnalysisException:
            return None

    def fitted(self, train: DataFrame, **params) -> PipelineModel | None:
        mark = training_fingerprint(train, params)
        if self._stored_fingerprint() == mark:
            return PipelineModel.load(f"{self.path}/model")
        model = fit_forest(train, **params)
        if model is None:
            return None
        model.write().overwrite().save(f"{self.path}/model")
        self.spark.createDataFrame([(mark,)], "fingerprint string").write.mode("overwrite").parquet(
            f"{self.path}/fingerprint")
        return model


def fit_on_holdout_stored(training: DataFrame, store: ModelStore, **params) -> ForecastRun:
    """As ``fit_on_holdout``, reusing the stored model when it was fitted on the same rows and settings."""
    split = holdout_split(training)
    model = store.fitted(split.where(F.col("split") == "train"), **params)
    scored = predict(model, split.where(F.col("split") == "test"))
    return ForecastRun(split, model, scored)
