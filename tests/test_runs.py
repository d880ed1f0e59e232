"""Ranking logged runs and comparing settings. The run rows are made up for
the test, with ties, a failed run and missing parameters."""

from __future__ import annotations

import datetime as dt

from promolens.operators.runs import best_run_by_params, rank_model_runs
from promolens.schemas import RUNS

EXP = "/Shared/marketing/conversion"


def _run(run_id, day, status, params, auc=None, experiment=EXP):
    metrics = [("auc", auc)] if auc is not None else []
    return (experiment, run_id, dt.datetime(2026, 8, day), status, [("domain", "marketing")],
            [(k, v) for k, v in params.items()], metrics, None)


RUNS_ROWS = [
    _run("a", 1, "FINISHED", {"numTrees": "25", "maxDepth": "5", "maxBins": "5"}, 0.73),
    _run("b", 2, "FINISHED", {"numTrees": "25", "maxDepth": "5", "maxBins": "5"}, 0.73),
    _run("c", 3, "FINISHED", {"numTrees": "30", "maxDepth": "10", "maxBins": "10"}, 0.80),
    _run("d", 4, "FAILED", {"numTrees": "30", "maxDepth": "10", "maxBins": "10"}),
    _run("e", 5, "FAILED", {"numTrees": "50"}),
    _run("f", 6, "FINISHED", {"numTrees": "25", "maxDepth": "5", "maxBins": "5"}, 0.90, "/other"),
]


def test_rank_model_runs(spark):
    rows = rank_model_runs(spark.createDataFrame(RUNS_ROWS, RUNS)).collect()
    assert [(r.run_id, r.auc_rank) for r in rows] == [("c", 1), ("b", 2), ("a", 2)]
    assert (rows[0].num_trees, rows[0].max_depth, rows[0].max_bins) == (30, 10, 10)


def test_best_run_by_params(spark):
    rows = {(r.num_trees, r.max_depth, r.max_bins): r
            for r in best_run_by_params(spark.createDataFrame(RUNS_ROWS, RUNS)).collect()}
    first = rows[(25, 5, 5)]
    assert (first.runs, first.scored_runs, first.best_auc, first.best_run_id) == (3, 3, 0.90, "f")
    assert abs(first.mean_auc - (0.73 + 0.73 + 0.90) / 3) < 1e-12
    tuned = rows[(30, 10, 10)]
    assert (tuned.runs, tuned.scored_runs, tuned.best_run_id) == (2, 1, "c")
    lone = rows[(50, None, None)]
    assert (lone.runs, lone.scored_runs, lone.best_auc, lone.mean_auc, lone.best_run_id) == (1, 0, None, None, None)


def test_best_run_ties_go_to_latest(spark):
    rows = best_run_by_params(spark.createDataFrame(RUNS_ROWS[:2], RUNS)).collect()
    assert rows[0].best_run_id == "b"
