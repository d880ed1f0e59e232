"""The model-run log: ranking runs and comparing forest settings.

A run row holds ``tags``, ``params`` and ``metrics`` as arrays of key/value
structs, as the experiment log exports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from promolens.functions.keyvalue import kv_int, kv_lookup
from promolens.operators.ranking import exclusive_scan

DEFAULT_EXPERIMENT = "/Shared/marketing/conversion"
FINISHED = "FINISHED"


def run_settings(runs: DataFrame) -> DataFrame:
    """Add ``num_trees``, ``max_depth``, ``max_bins`` (integers from the
    params, null when absent) and ``auc`` (from the metrics)."""
    return runs.withColumns({
        "num_trees": kv_int("params", "numTrees"),
        "max_depth": kv_int("params", "maxDepth"),
        "max_bins": kv_int("params", "maxBins"),
        "auc": kv_lookup("metrics", "auc").cast("double"),
    })


def rank_model_runs(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """An experiment's finished runs that logged an AUC, best first.

    ``auc_rank`` is 1 plus the number of those runs with a strictly larger
    AUC, so ties share a rank: runs are counted per distinct AUC and the
    counts of larger AUCs summed by a parallel prefix scan. Ordered by AUC,
    then by ``logged_at``, both descending.
    """
    scored = (run_settings(runs)
              .where((F.col("experiment") == F.lit(experiment))
                     & (F.col("status") == F.lit(FINISHED)) & F.col("auc").isNotNull()))
    per_auc = scored.groupBy("auc").agg(F.count("*").alias("_n"))
    ranks = exclusive_scan(per_auc, [F.col("auc").desc()], {"_larger": ("sum", "_n")}).select(
        "auc", (F.col("_larger") + 1).cast("int").alias("auc_rank"))
    return (scored.join(ranks, "auc")
            .select("run_id", "logged_at", "num_trees", "max_depth", "max_bins", "auc", "auc_rank")
            .orderBy(F.col("auc").desc(), F.col("logged_at").desc()))


def best_run_by_params(runs: DataFrame) -> DataFrame:
    """Per forest setting across all experiments: runs, scored runs, best and
    mean AUC, and the best run (ties to the latest ``logged_at``)."""
    settings = run_settings(runs)
    scored = (F.col("status") == F.lit(FINISHED)) & F.col("auc").isNotNull()
    return settings.groupBy("num_trees", "max_depth", "max_bins").agg(
        F.count("*").alias("runs"),
        F.count_if(scored).alias("scored_runs"),
        F.max(F.when(scored, F.col("auc"))).alias("best_auc"),
        F.avg(F.when(scored, F.col("auc"))).alias("mean_auc"),
        F.max_by(F.col("run_id"), F.when(scored, F.struct("auc", "logged_at"))).alias("best_run_id"))
