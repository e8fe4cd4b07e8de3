"""Shared CTEs and column lists used to build this package's ``*_SQL`` statements.

They target DuckDB and favour readability, using global sorts and windows that the Spark jobs avoid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from riskspark.schema import COLUMN_GROUPS, ID, IDENTITY_TYPES, LABEL, TRANSACTION_TYPES

MERGED_TYPES = TRANSACTION_TYPES | IDENTITY_TYPES
STRING_COLUMNS = [name for name, dtype in MERGED_TYPES.items() if dtype == "string"]
NUMERIC_COLUMNS = [
    name
    for name, dtype in MERGED_TYPES.items()
    if dtype != "string" and name not in (ID, LABEL)
]
TRANSACTION_NUMERIC_COLUMNS = [
    name for name in NUMERIC_COLUMNS if name in TRANSACTION_TYPES
]
NUMERIC_FEATURE_COLUMNS = [
    *NUMERIC_COLUMNS,
    "transactionamt_log",
    "transactionamt_decimal",
    "hour",
    "dayofweek",
    "n_missing",
]
STRING_FEATURE_COLUMNS = [*STRING_COLUMNS, "p_emaildomain_bin", "r_emaildomain_bin"]


def known(name: str) -> str:
    """Build an expression that casts a numeric column to double and replaces NaN with null.

    Always test for NaN with ``isnan``: DuckDB may evaluate a comparison from Parquet statistics, which omit NaN.
    """
    return f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"


def packed(columns: Iterable[str], to_expr: Callable[[str], str]) -> str:
    """Build a select list that applies ``to_expr`` to each column and packs numbered column groups into arrays."""
    select_exprs = {name: f"{to_expr(name)} AS {name}" for name in columns}
    for group in COLUMN_GROUPS:
        if group[0] in select_exprs:
            select_exprs[group[0]] = (
                f"[{', '.join(map(to_expr, group))}] AS {group[0]}_to_{group[-1]}"
            )
            select_exprs = {
                name: expr
                for name, expr in select_exprs.items()
                if name not in group[1:]
            }
    return ", ".join(select_exprs.values())


def pack_stored_columns(
    column_types: Mapping[str, str], float_type: str = "DOUBLE"
) -> str:
    """Build a ``packed`` select list of stored columns, with NaN as null and doubles cast to ``float_type``."""
    return packed(
        column_types,
        lambda name: (
            f"{known(name)}::{float_type}" if column_types[name] == "double" else name
        ),
    )


def unpivot_subquery(
    table: str,
    columns: Iterable[str],
    to_expr: Callable[[str], str],
    id_columns: str = "",
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value``, keeping ``id_columns``."""
    columns = list(columns)
    select_exprs = [
        id_columns,
        f"unnest({columns}) AS column_name",
        f"unnest([{', '.join(map(to_expr, columns))}]) AS value",
    ]
    return f"(SELECT {', '.join(filter(None, select_exprs))} FROM {table})"


def padded_unpivot_subquery(
    table: str,
    columns: Iterable[str],
    to_expr: Callable[[str], str],
    id_columns: str = "",
) -> str:
    """Like ``unpivot_subquery``, but yield one null-padded row per column when the table is empty."""
    columns = list(columns)
    subquery = unpivot_subquery(table, columns, to_expr, id_columns)
    return f"(SELECT unnest({columns}) AS column_name) LEFT JOIN {subquery} USING (column_name)"


def as_text(name: str) -> str:
    """Build an expression that casts a string or integer column to VARCHAR."""
    return f"{name}::VARCHAR"


def as_word(name: str) -> str:
    """Build an expression that casts a column to VARCHAR and replaces null with ``'missing'``."""
    return f"coalesce({name}::VARCHAR, 'missing')"


def feature_select_list(column_types: Mapping[str, str]) -> str:
    """Build a select list of the seven row-level features, with ``n_missing`` counted over the given columns."""
    amount = f"{known('transactionamt')}::FLOAT::DOUBLE"
    feature_exprs = {
        "transactionamt_log": f"(CASE WHEN {amount} > -1 THEN ln(1 + {amount}) END)::FLOAT",
        "transactionamt_decimal": f"(1000 * ({amount} - floor({amount})))::FLOAT",
        "hour": "((floor(transactiondt / 3600)::BIGINT % 24 + 24) % 24)::INT",
        "dayofweek": "((floor(transactiondt / 86400)::BIGINT % 7 + 7) % 7)::INT",
    }
    input_exprs = [
        known(name) if dtype == "double" else name
        for name, dtype in column_types.items()
        if name != LABEL
    ]
    null_flags = ", ".join(
        f"({expr} IS NULL)::INT" for expr in (*input_exprs, *feature_exprs.values())
    )
    feature_exprs["n_missing"] = f"list_sum([{null_flags}])::INT"
    for domain_col in ("p_emaildomain", "r_emaildomain"):
        feature_exprs[f"{domain_col}_bin"] = (
            f"coalesce(string_split({domain_col}, '.')[1], 'missing')"
        )
    return ", ".join(f'{expr} AS "{name}"' for name, expr in feature_exprs.items())


HISTORY_CTE = """
history AS (
    SELECT t.*, i.* EXCLUDE (transactionid),
           CASE WHEN row_number() OVER latest_first <= count(*) OVER () // 5 THEN 'test'
                WHEN row_number() OVER latest_first <= 2 * (count(*) OVER () // 5) THEN 'valid'
                ELSE 'train' END AS split_name
    FROM train_transaction t LEFT JOIN train_identity i USING (transactionid)
    WINDOW latest_first AS (ORDER BY t.transactiondt DESC, t.transactionid DESC)),
train AS (SELECT * FROM history WHERE split_name = 'train')"""

FEED_CTE = """
newest_identity AS (
    SELECT * EXCLUDE (delivery_id, received_dt) FROM feed_identity
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY delivery_id DESC) = 1),
deliveries AS (
    SELECT t.*, i.* EXCLUDE (transactionid)
    FROM feed_transaction t LEFT JOIN newest_identity i USING (transactionid)
    QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1),
feed AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY delivery_id DESC) = 1)"""

HOLDOUT_CTE = """
probabilities AS (
    SELECT * REPLACE (abs(score) AS score) FROM holdout_score WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)),
labelled AS (SELECT * FROM probabilities WHERE isfraud IN (0, 1))"""


def curve_ctes(source: str, group_by: str = "model_name, split_name") -> str:
    """Build the CTEs ``points`` (cumulative counts per group and score) and ``quality`` (AUC metrics per group)."""
    return f"""
points AS (
    SELECT {group_by}, score, sum(isfraud)::BIGINT AS frauds, sum(1 - isfraud)::BIGINT AS legits,
           (sum(frauds) OVER downwards)::BIGINT AS tp, (sum(legits) OVER downwards)::BIGINT AS fp,
           (sum(frauds) OVER whole)::BIGINT AS all_fraud, (sum(legits) OVER whole)::BIGINT AS all_legit
    FROM {source} GROUP BY {group_by}, score
    WINDOW whole AS (PARTITION BY {group_by}), downwards AS (PARTITION BY {group_by} ORDER BY score DESC)),
quality AS (
    SELECT {group_by}, sum(frauds + legits)::BIGINT AS n_rows, sum(frauds)::BIGINT AS n_fraud,
           sum(frauds * (all_legit - fp + legits / 2)) / nullif(sum(frauds) * sum(legits), 0) AS roc_auc,
           sum(frauds * p) / nullif(sum(frauds), 0) AS pr_auc,
           first(score ORDER BY 2 * p * r / (p + r + 1e-9::DOUBLE) DESC, score) AS best_score
    FROM (SELECT *, tp / (tp + fp) AS p, coalesce(tp / nullif(all_fraud, 0), 0) AS r FROM points)
    GROUP BY {group_by})"""


RATE_EXPRS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CONFUSION_COUNT_AGGS = """
    count(*) FILTER (isfraud = 1 AND score >= threshold) AS tp,
    count(*) FILTER (isfraud = 0 AND score >= threshold) AS fp,
    count(*) FILTER (isfraud = 1 AND score < threshold) AS fn,
    count(*) FILTER (isfraud = 0 AND score < threshold) AS tn"""


def threshold_metrics_ctes(source: str) -> str:
    """Build the CTEs ``decided`` (test rows with their model's validation threshold) and ``verdicts`` (test metrics)."""
    return f"""{curve_ctes(source)},
decided AS (
    SELECT s.*, coalesce(q.best_score, 0.5) AS threshold
    FROM {source} s LEFT JOIN quality q ON q.model_name = s.model_name AND q.split_name = 'valid'
    WHERE s.split_name = 'test'),
verdicts AS (
    SELECT *, {RATE_EXPRS}
    FROM (SELECT model_name, split_name, threshold, {CONFUSION_COUNT_AGGS} FROM decided GROUP BY ALL)
    JOIN quality USING (model_name, split_name))"""


def tree_scoring_ctes(source: str, key: str) -> str:
    """Build the CTEs ``leaves`` (each row's leaf in each tree) and ``tree_scores``. Requires ``WITH RECURSIVE``."""
    return f"""
node AS (
    SELECT tree_no, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, max_depth := 2) FROM saved_tree),
tree_input AS (
    SELECT {key}, column_name AS feature, value AS number, NULL::VARCHAR AS word
    FROM {unpivot_subquery(source, NUMERIC_COLUMNS, known, key)}
    UNION ALL SELECT {key}, column_name, NULL, value FROM {unpivot_subquery(source, STRING_COLUMNS, as_text, key)}),
walk AS (
    SELECT {key}, unnest((SELECT list(tree_no) FROM saved_tree)) AS tree_no, 0 AS node_no FROM {source}
    UNION ALL
    SELECT {key}, tree_no,
           if(CASE WHEN number IS NOT NULL THEN number <= threshold
                   WHEN word IS NOT NULL THEN list_contains(categories, word)
                   ELSE missing_left END, left_child, right_child)
    FROM walk JOIN node USING (tree_no, node_no) JOIN tree_input USING ({key}, feature)),
leaves AS (SELECT {key}, tree_no, leaf_value FROM walk JOIN node USING (tree_no, node_no) WHERE feature IS NULL),
tree_scores AS (
    SELECT {key}, coalesce(sum(leaf_value ORDER BY tree_no), 0) AS log_odds, 1 / (1 + exp(-log_odds)) AS score
    FROM {source} LEFT JOIN leaves USING ({key}) GROUP BY {key})"""


def scales(source: str, columns: Iterable[str]) -> str:
    """Build the ``scales`` CTE: each numeric column's median, and its mean and stddev after median imputation."""
    columns = list(columns)
    return f"""
scales AS (
    SELECT column_name, count(value) AS n_values, avg((value IS NULL)::INT) FILTER (fill IS NOT NULL) AS missing,
           coalesce(any_value(fill), 0) AS median, coalesce(avg(coalesce(value, fill)), 0) AS mean,
           if(stddev_samp(coalesce(value, fill)) > 1e-6, stddev_samp(coalesce(value, fill)), 1) AS deviation
    FROM (SELECT unnest({columns}) AS column_name)
    LEFT JOIN (SELECT *, coalesce(median(value) OVER (PARTITION BY column_name), 0) AS fill
               FROM {unpivot_subquery(source, columns, known)}) USING (column_name)
    GROUP BY column_name)"""


def vocabulary_cte(source: str, columns: Iterable[str]) -> str:
    """Build the ``words`` CTE: each string column's distinct values, with their counts and frequency ranks."""
    return f"""
words AS (
    SELECT column_name, value, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value))::INT AS vocab_index
    FROM {unpivot_subquery(source, columns, as_word)} GROUP BY column_name, value)"""


def pivot_aggs(columns: Iterable[str], value_expr: str) -> str:
    """Build aggregate expressions that pivot long-format rows back to wide format."""
    return ", ".join(
        f"any_value({value_expr}) FILTER (column_name = '{name}') AS {name}"
        for name in columns
    )
