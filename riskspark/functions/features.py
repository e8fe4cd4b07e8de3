"""Row-wise features. Each depends only on its own row, so they cause no data leakage and also work on streams."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from riskspark.functions.missing import FLOAT_TYPES, MISSING_PLACEHOLDER
from riskspark.functions.sql_text import project, quoted
from riskspark.schema import AMOUNT, LABEL, EMAIL_DOMAIN_COLUMNS, TIME

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

MISSING_COUNT = "n_missing"
BASIC_FEATURES = (
    f"{AMOUNT}_log",
    f"{AMOUNT}_decimal",
    "hour",
    "dayofweek",
    MISSING_COUNT,
    *(f"{domain}_bin" for domain in EMAIL_DOMAIN_COLUMNS),
)


def period_sql(time_col: str, period_seconds: int) -> str:
    """Return SQL for floor(time_col / period_seconds) in exact integer arithmetic, including for negative times."""
    column = quoted(time_col)
    return f"({column} div {period_seconds} - int({column} % {period_seconds} < 0))"


def amount_features(amount: str = AMOUNT) -> dict[str, str]:
    """Return SQL for log1p(amount), null if amount <= -1, and its fractional part * 1000, a currency conversion signal."""
    value = f"nanvl(double(float({quoted(amount)})), NULL)"
    fraction = f"{value} % 1 + int({value} % 1 < 0)"
    return {
        f"{amount}_log": f"float(log1p({value}))",
        f"{amount}_decimal": f"float(nanvl(1000 * ({fraction}), NULL))",
    }


def time_features(time: str = TIME) -> dict[str, str]:
    """Return SQL for hour of day and day of week, relative to the time column's origin rather than the calendar."""
    return {
        "hour": f"int(pmod({quoted(time)}, {DAY}) / {HOUR})",
        "dayofweek": f"int(pmod({quoted(time)}, {WEEK}) / {DAY})",
    }


def provider_sql(domain_col: str) -> str:
    """Return SQL for the email provider: the part of the domain before the first dot."""
    return f"coalesce(substring_index({quoted(domain_col)}, '.', 1), '{MISSING_PLACEHOLDER}')"


def missing_count_sql(df: DataFrame, extra_exprs: Iterable[str] = ()) -> str:
    """Return SQL that counts a row's null or NaN values, plus any nulls among ``extra_exprs``."""
    exprs = (
        f"nanvl({quoted(name)}, NULL)" if dtype in FLOAT_TYPES else quoted(name)
        for name, dtype in df.dtypes
    )
    null_checks = ", ".join(f"{expr} IS NULL" for expr in (*exprs, *extra_exprs))
    return f"size(array_remove(array({null_checks}), false))"


def with_basic_features(
    df: DataFrame,
    amount: str = AMOUNT,
    time: str = TIME,
    domains: Collection[str] = EMAIL_DOMAIN_COLUMNS,
    exclude_from_count: Collection[str] = (LABEL,),
) -> DataFrame:
    """Append the amount, time, missing-count and email provider features that both models use.

    Features whose source column is absent are skipped. ``n_missing`` counts the row's missing values, including
    the derived amount and time features. It excludes the label by default, so a transaction has the same
    features before and after it is labeled.
    """
    dtypes = dict(df.dtypes)
    if MISSING_COUNT in dtypes:
        raise ValueError(
            "the basic features are already there; a second pass would count them as input"
        )
    features = {}
    if amount in dtypes:
        features.update(amount_features(amount))
    if time in dtypes:
        features.update(time_features(time))

    features[MISSING_COUNT] = missing_count_sql(
        df.drop(*exclude_from_count), features.values()
    )
    features.update(
        {
            f"{domain}_bin": provider_sql(domain)
            for domain in domains
            if domain in dtypes
        }
    )
    return project(df, features)
