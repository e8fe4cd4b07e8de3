"""Reports on past training runs and hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators import tracking
from riskspark.operators.tracking import MAIN_METRICS, MAIN_PARAMS
from riskspark.sources.data_folder import DataFolder

LATEST_ENTRIES_CTE = r"""
entries AS (
    SELECT *, CASE WHEN regexp_full_match(entry_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(entry_value AS DOUBLE)) THEN try_cast(entry_value AS DOUBLE) END AS number
    FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, experiment, entry_kind, entry_key
                               ORDER BY logged_at DESC, entry_value DESC NULLS LAST) = 1)"""


def _pivot_entries_sql(
    entry_kind: str, keys: tuple[str, ...], value_column: str
) -> str:
    return ", ".join(
        f"max({value_column}) FILTER (entry_kind = '{entry_kind}' AND entry_key = '{key}') AS {key}"
        for key in keys
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per training run, with its main parameters and test metrics pivoted into columns."""
    return tracking.compare_runs(DataFolder(spark, data_dir).table("run_log"))


RUN_COMPARISON_SQL = f"""
WITH {LATEST_ENTRIES_CTE}
SELECT run_id, experiment, {_pivot_entries_sql("param", MAIN_PARAMS, "entry_value")},
       {_pivot_entries_sql("metric", MAIN_METRICS, "number")}, count(*) FILTER (entry_kind = 'artifact') AS n_artifacts
FROM entries GROUP BY run_id, experiment"""


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best run by validation ROC-AUC, with its tuned parameters and test ROC-AUC."""
    return tracking.get_best_runs(DataFolder(spark, data_dir).table("run_log"))


BEST_RUNS_SQL = f"""
WITH {LATEST_ENTRIES_CTE},
runs AS (
    SELECT run_id, experiment, {_pivot_entries_sql("metric", MAIN_METRICS, "number")},
           list(entry_key[7:] || '=' || entry_value)
               FILTER (entry_kind = 'param' AND starts_with(entry_key, 'best__') AND entry_value NOTNULL) AS tuned
    FROM entries GROUP BY run_id, experiment)
SELECT experiment, run_id, count(*) OVER (PARTITION BY experiment) AS n_runs, valid_auc_best, test_roc_auc,
       list_sort(coalesce(tuned, [])) AS best_params
FROM runs WHERE valid_auc_best IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY valid_auc_best DESC, run_id) = 1"""


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each hyperparameter search, with the settings for its final refit."""
    trials_df = DataFolder(spark, data_dir).table("tuning_trial")
    return tracking.get_best_trials(
        trials_df, ["learning_rate", "max_depth", "hidden", "lr"]
    )


BEST_TRIALS_SQL = """
WITH trials AS (
    SELECT DISTINCT *, coalesce(trial_state = 'complete' AND NOT isnan(valid_auc), false) AS competes
    FROM tuning_trial)
SELECT study_id, trial_no, model_name, valid_auc, count(*) OVER study AS n_trials,
       count(*) FILTER (competes) OVER study AS n_competing,
       params.learning_rate, params.max_depth, params.hidden, params.lr,
       if(model_name = 'tree', floor(1.1 * coalesce(best_iteration, 1000)) + 50, NULL)::INT AS refit_rounds
FROM trials WINDOW study AS (PARTITION BY study_id)
QUALIFY competes AND row_number() OVER (PARTITION BY study_id ORDER BY competes DESC, valid_auc DESC, trial_no) = 1"""
