"""Queries over the append-only run log and the hyperparameter search trials table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    nanvl,
    sort_array,
    struct,
    substr,
    when,
)

from riskspark.functions.csv_text import parse_number
from riskspark.models.stopping import refit_rounds_of
from riskspark.sinks.run_log import BEST_PREFIX, VALID_AUC_BEST

RUN_KEY_COLUMNS = ("run_id", "experiment")
MAIN_PARAMS = ("model", "n_trials", "split_strategy")
MAIN_METRICS = (
    VALID_AUC_BEST,
    "test_roc_auc",
    "test_pr_auc",
    "test_threshold",
    "test_precision",
    "test_recall",
    "test_f1",
)
# Fallback for tree trials that did not record a best iteration.
DEFAULT_BEST_ROUND = 1000


def get_latest_entries(run_log: DataFrame) -> DataFrame:
    """Return the latest value of each entry per run, breaking timestamp ties by the greatest value."""
    latest_value = F.max(struct("logged_at", "entry_value"))["entry_value"]
    return run_log.groupBy(*RUN_KEY_COLUMNS, "entry_kind", "entry_key").agg(
        latest_value.alias("entry_value")
    )


def _entry_value_agg(kind: str, key: str) -> Column:
    return F.max(
        when(
            (col("entry_kind") == kind) & (col("entry_key") == key), col("entry_value")
        )
    )


def compare_runs(
    run_log: DataFrame,
    params: Sequence[str] = MAIN_PARAMS,
    metrics: Sequence[str] = MAIN_METRICS,
) -> DataFrame:
    """Pivot the log to one row per run, with ``params`` as strings, ``metrics`` as numbers and an artifact count."""
    return (
        get_latest_entries(run_log)
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(
            *(_entry_value_agg("param", key).alias(key) for key in params),
            *(
                parse_number(_entry_value_agg("metric", key)).alias(key)
                for key in metrics
            ),
            count_if(col("entry_kind") == "artifact").alias("n_artifacts"),
        )
    )


def get_best_runs(run_log: DataFrame) -> DataFrame:
    """Return each experiment's best run by validation ROC-AUC, with its test ROC-AUC and tuned hyperparameters."""
    metrics = [VALID_AUC_BEST, "test_roc_auc"]
    runs_df = compare_runs(run_log.filter(col("entry_key").isin(metrics)), [], metrics)
    best_runs_df = (
        runs_df.filter(col(VALID_AUC_BEST).isNotNull())
        .groupBy("experiment")
        .agg(
            F.min(struct(-col(VALID_AUC_BEST), "run_id", *metrics)).alias("best"),
            count("*").alias("n_runs"),
        )
        .select(
            "experiment", "best.run_id", "n_runs", *(f"best.{name}" for name in metrics)
        )
    )
    is_tuned_param = (col("entry_kind") == "param") & col("entry_key").startswith(
        BEST_PREFIX
    )
    param_name = substr(col("entry_key"), lit(len(BEST_PREFIX) + 1))
    best_params = sort_array(collect_list(concat(param_name, lit("="), "entry_value")))
    return (
        best_runs_df.join(
            get_latest_entries(run_log.filter(is_tuned_param)),
            list(RUN_KEY_COLUMNS),
            "left",
        )
        .groupBy(*best_runs_df.columns)
        .agg(best_params.alias("best_params"))
    )


def get_best_trials(trials_df: DataFrame, params: Sequence[str]) -> DataFrame:
    """Return each study's best completed trial by validation ROC-AUC (earliest on ties) and its refit rounds."""
    deduplicated_df = trials_df.select(
        "study_id",
        "trial_no",
        "model_name",
        (
            (col("trial_state") == "complete")
            & nanvl("valid_auc", lit(None)).isNotNull()
        ).alias("competes"),
        "valid_auc",
        "best_iteration",
        *(f"params.{name}" for name in params),
    ).distinct()
    ranking_struct = struct(
        -col("valid_auc"),
        "trial_no",
        "model_name",
        "valid_auc",
        "best_iteration",
        *params,
    )
    studies_df = deduplicated_df.groupBy("study_id").agg(
        F.min(when(col("competes"), ranking_struct)).alias("best"),
        count("*").alias("n_trials"),
        count_if("competes").alias("n_competing"),
    )
    refit_rounds = refit_rounds_of(
        coalesce("best.best_iteration", lit(DEFAULT_BEST_ROUND))
    )
    return studies_df.filter(col("n_competing") > 0).select(
        "study_id",
        "best.trial_no",
        "best.model_name",
        "best.valid_auc",
        "n_trials",
        "n_competing",
        *(f"best.{name}" for name in params),
        when(col("best.model_name") == "tree", refit_rounds).alias("refit_rounds"),
    )
