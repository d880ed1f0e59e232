"""Retraining the conversion model on the live feed, and which model is in use.

A new model replaces the current one only when it predicts later feed rows
better. Models are never overwritten: a small table records each change of the
model in use, and scoring jobs load the newest entry.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from promolens.ml.features import balance_classes, model_rows
from promolens.ml.models import FIRST, ForestSettings, fit, load_model, save_model, score_alike
from promolens.operators.ranking import exact_auc
from promolens.schemas import CAMPAIGN_COLUMNS

DEPLOYMENTS = "deployed_at timestamp, model_path string"


def split_by_date(dated: DataFrame, date: str = "landed_at", percent: int = 70) -> tuple[DataFrame, DataFrame]:
    """Rows up to the moment ``percent`` of the way from the first date to the
    last, and the rows after it."""
    moment = F.unix_micros(date)
    first, last = dated.agg(F.min(moment), F.max(moment)).first()
    if first is None:
        return dated, dated.where("false")
    early = (moment - F.lit(first)) * 100 <= F.lit((last - first) * percent)
    return dated.where(early), dated.where(~early)


def deploy(spark: SparkSession, deployments: str, path: str) -> None:
    """Make the model saved at ``path`` the one that scoring jobs load."""
    spark.createDataFrame([(datetime.now(timezone.utc), path)], DEPLOYMENTS).write.mode("append").parquet(deployments)


def deployed_path(spark: SparkSession, deployments: str) -> str:
    """Where the model in use was saved."""
    newest = spark.read.schema(DEPLOYMENTS).parquet(deployments).agg(F.max_by("model_path", "deployed_at")).first()[0]
    if newest is None:
        raise LookupError(f"no model has been deployed in {deployments}")
    return newest


def deployed_model(spark: SparkSession, deployments: str) -> PipelineModel:
    return load_model(deployed_path(spark, deployments))


def retrain(spark: SparkSession, current: str, campaigns: DataFrame, feed: DataFrame, root: str, deployments: str,
            settings: ForestSettings = FIRST) -> DataFrame:
    """Fit a model on the campaign table and the feed's earlier rows, compare it
    with the one saved at ``current`` on the later rows, and deploy the better.

    ``feed`` has the campaign columns and ``landed_at``, each row once. The new
    model is saved as ``<root>/retrained``. One row per model: ``model``
    (``current`` or ``retrained``), ``holdout_rows``, ``auc`` and ``chosen``. The
    current model stays when both are equal, or when the later rows lack a
    class, so that no model has an ``auc``.
    """
    early, late = split_by_date(feed)
    known = model_rows(campaigns).select(*CAMPAIGN_COLUMNS).unionByName(model_rows(early).select(*CAMPAIGN_COLUMNS))
    paths = {"current": current, "retrained": save_model(fit(balance_classes(known), settings), f"{root}/retrained")}
    held_out = model_rows(late)
    results = {name: exact_auc(score_alike(load_model(path), held_out), "conversion", "probability", "copies").first()
               for name, path in paths.items()}
    aucs = {name: r.auc for name, r in results.items()}
    best = "retrained" if aucs["retrained"] is not None and aucs["retrained"] > aucs["current"] else "current"
    deploy(spark, deployments, paths[best])
    return spark.createDataFrame(
        [(name, r.positives + r.negatives, r.auc, name == best) for name, r in results.items()],
        "model string, holdout_rows long, auc double, chosen boolean")
