"""Column names, declared data types and column roles shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

ID = "transactionid"
LABEL = "isfraud"
TIME = "transactiondt"
AMOUNT = "transactionamt"
EMAIL_DOMAIN_COLUMNS = ("p_emaildomain", "r_emaildomain")
NUMERIC_CODE_COLUMNS = ("card1", "card2", "card3", "card5", "addr1", "addr2")

DELIVERY_ID = "delivery_id"
RECEIVED_TIME = "received_dt"

MODEL = "model_name"
SPLIT = "split_name"
SCORE = "score"
WEIGHT = "weight"

COUNT_COLUMNS = tuple(f"c{i}" for i in range(1, 15))
TIMEDELTA_COLUMNS = tuple(f"d{i}" for i in range(1, 16))
MATCH_FLAG_COLUMNS = tuple(f"m{i}" for i in range(1, 10))
SIGNAL_COLUMNS = tuple(f"v{i}" for i in range(1, 50))
IDENTITY_NUMERIC_COLUMNS = tuple(f"id_{i:02d}" for i in range(1, 12))
IDENTITY_STRING_COLUMNS = tuple(f"id_{i:02d}" for i in range(12, 39))
COLUMN_GROUPS = (
    COUNT_COLUMNS,
    TIMEDELTA_COLUMNS,
    MATCH_FLAG_COLUMNS,
    SIGNAL_COLUMNS,
    IDENTITY_NUMERIC_COLUMNS,
    IDENTITY_STRING_COLUMNS,
)

TRANSACTION_TYPES = {
    ID: "bigint",
    LABEL: "tinyint",
    TIME: "bigint",
    AMOUNT: "double",
    "productcd": "string",
    "card1": "bigint",
    "card2": "double",
    "card3": "double",
    "card4": "string",
    "card5": "double",
    "card6": "string",
    "addr1": "double",
    "addr2": "double",
    **dict.fromkeys(EMAIL_DOMAIN_COLUMNS, "string"),
    **dict.fromkeys(COUNT_COLUMNS, "double"),
    **dict.fromkeys(TIMEDELTA_COLUMNS, "double"),
    **dict.fromkeys(MATCH_FLAG_COLUMNS, "string"),
    **dict.fromkeys(SIGNAL_COLUMNS, "double"),
}

IDENTITY_TYPES = {
    ID: "bigint",
    **dict.fromkeys(IDENTITY_NUMERIC_COLUMNS, "double"),
    **dict.fromkeys(IDENTITY_STRING_COLUMNS, "string"),
    "devicetype": "string",
    "deviceinfo": "string",
}

# ID, label and metadata columns, which are never used as model features.
NON_FEATURE_COLUMNS = frozenset({ID, LABEL, DELIVERY_ID, RECEIVED_TIME, SPLIT, WEIGHT})


def get_numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric and boolean feature columns in schema order, including numeric code columns."""
    return _get_features_of_type(df, (NumericType, BooleanType))


def get_categorical_features(
    df: DataFrame, code_columns: Iterable[str] = ()
) -> list[str]:
    """Return the string feature columns in schema order, followed by the numeric ``code_columns`` present in ``df``."""
    string_columns = _get_features_of_type(df, (StringType,))
    return [
        *string_columns,
        *(
            name
            for name in code_columns
            if name in df.columns and name not in string_columns
        ),
    ]


def _get_features_of_type(df: DataFrame, data_types: tuple[type, ...]) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_types) and f.name not in NON_FEATURE_COLUMNS
    ]
