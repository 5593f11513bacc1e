"""Predicting from a run's early signals whether it will end in failure.

Early signals are what is known once the map phase has reported: the
counters of map tasks (``m_*``), how many map attempts failed, and the
run's and job's settings.  Runs whose final status is SUCCEEDED (label 0)
or FAILED/KILLED (label 1) are labelled; running or unreported runs are
scored but not trained on.  A deterministic hash of the run id holds out
a fifth of the labelled runs to measure accuracy.

Features are built with DataFrame aggregations (one row per run) and the
model is Spark ML's logistic regression, so both scale with the runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.plans.jobspecs import case_fold_flag
from kvflow.plans.runs import normalized_status
from kvflow.sources.tables import load_table

# map-phase counters used as features (group.name, lower-cased)
MAP_COUNTERS = ["app.bad_records", "app.empty_lines", "app.long_tokens", "fs.bytes_read",
                "task.map_input_records", "task.map_output_records"]


def run_features(runs: DataFrame, reports: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per run: label (or null), split, and numeric early-signal features."""
    early = (reports.dropDuplicates().where(F.col("task_id").startswith("m_"))
             .withColumn("counter", F.concat_ws(".", F.lower("counter_group"), F.lower("counter_name"))))
    sums = [F.sum(F.when(F.col("succeeded") & (F.col("counter") == c), F.col("delta"))).alias(c.replace(".", "_"))
            for c in MAP_COUNTERS]
    per_run = early.groupBy("run_id").agg(
        *sums,
        F.count_distinct("task_id").alias("map_tasks_reported"),
        F.count_if(~F.col("succeeded")).alias("failed_map_reports"))
    spec = jobs.select("job_id", F.size("input_paths").alias("n_inputs"),
                       F.coalesce("min_length", F.lit(1)).alias("min_length"),
                       F.col("sort_disabled").cast("int").alias("sort_disabled"),
                       case_fold_flag().cast("int").alias("case_fold"),
                       *[(F.col("mapper") == m).cast("int").alias(f"mapper_{m}")
                         for m in ("tokenize", "identity", "key_mod")])
    status = normalized_status()
    base = runs.select(
        "run_id", "job_id", "attempt", "num_reducers", "map_tasks",
        F.when(status == "SUCCEEDED", 0.0).when(status.isin("FAILED", "KILLED"), 1.0).alias("label"),
        F.when(F.pmod(F.xxhash64("run_id"), F.lit(5)) == 0, "test").otherwise("train").alias("split"))
    out = base.join(per_run, "run_id", "left").join(spec, "job_id", "left")
    numeric = [c for c in out.columns if c not in ("run_id", "job_id", "label", "split")]
    out = out.fillna(0, subset=numeric)
    bad = F.col("app_bad_records") / F.greatest(F.col("task_map_input_records"), F.lit(1))
    return out.withColumn("bad_ratio", bad.cast("double"))


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("run_id", "job_id", "label", "split")]


def train_and_score(features: DataFrame, reg: float = 0.05) -> DataFrame:
    """Fit on labelled training runs; score every run.

    Returns run_id, job_id, split ('train', 'test' or 'unlabeled'), label,
    p_failure and predicted (1 = failure).
    """
    cols = feature_columns(features)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ])
    train = features.where(F.col("label").isNotNull() & (F.col("split") == "train"))
    model = pipe.fit(train)
    scored = model.transform(features)
    return scored.select(
        "run_id", "job_id",
        F.when(F.col("label").isNull(), "unlabeled").otherwise(F.col("split")).alias("split"),
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability").getItem(1).alias("p_failure"),
        F.col("prediction").cast("int").alias("predicted"))


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy of the model on held-out runs, next to always predicting the majority label."""
    test = scored.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_rate"))


def run_failure_model(spark: SparkSession, base: str) -> DataFrame:
    """Failure probability of every run from its map-phase counters and settings."""
    feats = run_features(load_table(spark, base, "job_runs"), load_table(spark, base, "task_counters"),
                         load_table(spark, base, "job_specs"))
    return train_and_score(feats)
