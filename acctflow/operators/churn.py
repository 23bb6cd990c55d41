"""Each active client's chance to stop billing, learned from which past client-months were a client's last."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.operators.forecast import FOREST_MAX_BINS, FOREST_MAX_DEPTH, FOREST_MAX_MEMORY_MB, FOREST_SEED, FOREST_TREES, dealt_in_order
from acctflow.operators.portfolio import latest_rows
from acctflow.sources.schemas import PREDICTOR_COLUMNS

STOPPED = "stopped"


def stop_examples(features: DataFrame) -> DataFrame:
    """All rows before the latest month, with ``stopped`` 1 for a client's last row and 0 for any other."""
    client = Window.partitionBy("client_id").orderBy("ym_month")
    labelled = features.withColumn(STOPPED, F.lead("ym_month").over(client).isNull().cast("int"))
    return labelled.where(F.col("ym_month") < features.agg(F.max("ym_month")).scalar()).select("client_id", "ym_month", *PREDICTOR_COLUMNS, STOPPED)


def is_held_out() -> Column:
    """Every fifth client, by a hash of its id, is kept from fitting."""
    return F.crc32("client_id") % 5 == 0


def fit_churn_forest(examples: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> PipelineModel:
    assembler = VectorAssembler(inputCols=PREDICTOR_COLUMNS, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=STOPPED, numTrees=trees, seed=seed, maxDepth=FOREST_MAX_DEPTH, maxBins=FOREST_MAX_BINS,
        maxMemoryInMB=FOREST_MAX_MEMORY_MB)
    return Pipeline(stages=[assembler, forest]).fit(dealt_in_order(examples, [*PREDICTOR_COLUMNS, STOPPED]))


def stop_probability(model: PipelineModel | float | None, rows: DataFrame) -> DataFrame:
    """Add ``stop_probability``: from a fitted forest, or the one value that the examples allow."""
    if not isinstance(model, PipelineModel):
        return rows.withColumn("stop_probability", F.lit(model).cast("double"))
    scored = model.transform(rows).withColumn("stop_probability", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "stop_probability")


def learn_churn(examples: DataFrame) -> PipelineModel | float | None:
    """A forest fitted on clients that aren't held out; the label itself if there is only one, null without examples."""
    learning = examples.where(~is_held_out())
    labels = F.collect_set(STOPPED)
    every, learnt = examples.agg(labels).first()[0], learning.agg(labels).first()[0]
    if len(every) < 2:
        return float(every[0]) if every else None
    return fit_churn_forest(learning if len(learnt) == 2 else examples)


def churn_metrics(model: PipelineModel | float | None, examples: DataFrame) -> DataFrame:
    """On held-out clients: rows, those that stopped, and the mean squared error of the probability and of the overall rate."""
    scored = stop_probability(model, examples.where(is_held_out()))
    error = lambda p: F.avg(F.pow(p - F.col(STOPPED), 2))
    rate = F.avg(STOPPED)
    return scored.agg(
        F.count("*").alias("held_out_rows"), F.coalesce(F.sum(STOPPED), F.lit(0)).alias("stopped_rows"),
        error(F.col("stop_probability")).alias("model_error"), (rate * (1 - rate)).alias("rate_error"))


def churn_outlook(model: PipelineModel | float | None, features: DataFrame) -> DataFrame:
    """The chance to stop of every client billed in the latest month."""
    return stop_probability(model, latest_rows(features)).select("client_id", "client_name", "gross_revenue", "churn_risk_flag", "stop_probability")
