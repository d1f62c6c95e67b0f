"""Learned fill-ins checked by their quality bars on the stored connections."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chargelake.plans import learn_jobs
from chargelake.sources.tables import scan_connections


def test_power_model_quality(spark, sf001):
    preds = learn_jobs.impute_missing_power(spark, sf001)
    conns = scan_connections(spark, sf001)
    assert preds.count() == conns.count()
    assert preds.where(~(F.col("predicted_kw") > 0)).count() == 0
    train = conns.where(F.col("power_kw") > 0).join(preds, "id")
    err = train.select((F.abs(F.col("predicted_kw") - F.col("power_kw")) / F.col("power_kw")).alias("e")).agg(
        F.median("e")
    ).first()[0]
    assert err <= 0.25


def test_type_model_quality(spark, sf001):
    preds = learn_jobs.connection_type_from_specs(spark, sf001)
    conns = scan_connections(spark, sf001)
    labelled = conns.where(F.col("connection_type").isNotNull() & (F.col("connection_type") != "Unknown"))
    u = F.pmod(F.xxhash64("id", F.lit(learn_jobs.SEED)), F.lit(1000)) / 1000.0
    held = labelled.where(u < learn_jobs.HOLDOUT).join(preds, "id")
    acc = held.agg(F.avg((F.col("predicted_type") == F.col("connection_type")).cast("double"))).first()[0]
    shares = labelled.groupBy("connection_type").count().agg(F.max("count")).first()[0] / labelled.count()
    assert acc >= shares + 0.10
    seen = {r[0] for r in labelled.where(u >= learn_jobs.HOLDOUT).select("connection_type").distinct().collect()}
    assert {r[0] for r in preds.select("predicted_type").distinct().collect()} <= seen
    assert preds.count() == conns.count()


def test_models_are_saved(spark, sf001):
    from chargelake.session import checkpoint_root

    root = checkpoint_root(spark).replace("file:", "")
    for job in ("power_model", "type_model"):
        folder = os.path.join(root, "chargelake", job)
        runs = sorted(os.listdir(folder))
        assert any(
            os.path.exists(os.path.join(folder, d, "metric.json")) and os.path.isdir(os.path.join(folder, d, "model"))
            for d in runs
        )
