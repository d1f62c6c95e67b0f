"""Learned fill-ins for connection data: power from specs, type from specs.

Both are Spark ML pipelines (distributed tree ensembles) trained on the stored
connections; the fitted pipeline is saved with its metric below the run
folder, and every stored connection gets a prediction.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.session import configure, new_run_dir
from chargelake.sources import fs
from chargelake.sources.tables import scan_connections

SEED = 17
HOLDOUT = 0.2


def _numeric_features(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Each numeric column as a value (NULL as -1) plus a 'missing' flag."""
    out = df
    names = []
    for c in cols:
        out = out.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(-1.0))).withColumn(
            f"_m_{c}", F.col(c).isNull().cast("double")
        )
        names += [f"_f_{c}", f"_m_{c}"]
    return out, names


def _save_metric(spark: SparkSession, path: str, metric: dict) -> None:
    fs.write_text_atomically(spark, f"{path}/metric.json", json.dumps(metric, sort_keys=True))


def impute_missing_power(spark: SparkSession, base: str) -> DataFrame:
    """Predict power (kW) from connection type, voltage and amperage.

    The model learns log(power), so predictions are positive; its training
    metric is the median relative error over the training rows.
    """
    configure(spark)
    conns = scan_connections(spark, base).select("id", "connection_type", "voltage", "amperage", "power_kw")
    feats, names = _numeric_features(conns, ["voltage", "amperage"])
    feats = feats.withColumn("_type", F.coalesce("connection_type", F.lit("(none)")))
    train = feats.where(F.col("power_kw") > 0).withColumn("_label", F.log("power_kw"))
    # A tree needs a bin for each type, and one for types unseen in training.
    types = feats.agg(F.count_distinct("_type")).first()[0]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="_type", outputCol="_type_ix", handleInvalid="keep"),
            VectorAssembler(inputCols=["_type_ix", *names], outputCol="_features"),
            GBTRegressor(
                featuresCol="_features", labelCol="_label", maxIter=20, maxDepth=5, maxBins=max(64, types + 2), seed=SEED
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats).withColumn("predicted_kw", F.exp("prediction"))
    err = (
        scored.where(F.col("power_kw") > 0)
        .select((F.abs(F.col("predicted_kw") - F.col("power_kw")) / F.col("power_kw")).alias("e"))
        .agg(F.percentile_approx("e", 0.5))
        .first()[0]
    )
    run = new_run_dir(spark, "power_model")
    model.write().save(f"{run}/model")
    _save_metric(spark, run, {"median_relative_error": err})
    scored.select("id", "predicted_kw").write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


def connection_type_from_specs(spark: SparkSession, base: str) -> DataFrame:
    """Predict connection type from power, voltage and amperage.

    A hash of the id holds out 20 % of the labelled rows; the held-out
    accuracy is saved with the model.
    """
    configure(spark)
    conns = scan_connections(spark, base).select("id", "connection_type", "voltage", "amperage", "power_kw")
    feats, names = _numeric_features(conns, ["power_kw", "voltage", "amperage"])
    labelled = feats.where(F.col("connection_type").isNotNull() & (F.col("connection_type") != "Unknown"))
    u = F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1000)) / 1000.0
    train = labelled.where(u >= HOLDOUT)
    held = labelled.where(u < HOLDOUT)
    indexer = StringIndexer(inputCol="connection_type", outputCol="_label", handleInvalid="skip")
    index_model = indexer.fit(train)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="_features"),
            RandomForestClassifier(
                featuresCol="_features", labelCol="_label", numTrees=60, maxDepth=10, maxBins=64, seed=SEED
            ),
            IndexToString(inputCol="prediction", outputCol="predicted_type", labels=index_model.labels),
        ]
    )
    model = pipeline.fit(index_model.transform(train))
    held_scored = model.transform(held)
    acc = held_scored.agg(F.avg((F.col("predicted_type") == F.col("connection_type")).cast("double"))).first()[0]
    majority = labelled.groupBy("connection_type").count().agg(F.max("count")).first()[0] / max(labelled.count(), 1)
    run = new_run_dir(spark, "type_model")
    model.write().save(f"{run}/model")
    _save_metric(spark, run, {"heldout_accuracy": acc, "majority_share": majority})
    model.transform(feats).select("id", "predicted_type").write.parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")
