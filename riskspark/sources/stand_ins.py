"""Synthetic transaction and identity data of any size, for running the jobs without real data.

Each random value is a hash of the seed, the row ID and the column name, so tasks are independent and the output
is deterministic regardless of partitioning. The only signal is weak and artificial: fraudulent transactions have
larger amounts and a higher ``c1``. Metrics on this data do not reflect performance on real data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskspark import schema
from riskspark.functions.features import DAY
from riskspark.schema import AMOUNT, ID, LABEL, TIME

FIRST_ID = 2_987_001
FIRST_SECOND, END_SECOND = DAY, 180 * DAY
FRAUD_RATE = 0.035
FRAUD_AMOUNT_FACTOR = 1.4
FRAUD_COUNT_SHIFT = 8
IDENTITY_FRACTION = 0.25
TIMEDELTA_NULL_FRACTION = 0.4
SIGNAL_NULL_FRACTION = 0.5
ROWS_PER_TASK = 500_000

# Values sampled uniformly for each column; None produces a null. All names are fictional.
TRANSACTION_CHOICES = {
    "productcd": ("A", "B", "E", "K", "Z"),
    "card3": (11, 12, 13),
    "card4": ("northpay", "solcard", "tidecard", "orbitpay", None),
    "card6": ("debit", "credit", None),
    "addr2": (1, 2, 3, None),
    "p_emaildomain": (
        "postbox.example",
        "letterly.example",
        "inkmail.example",
        "veiled.example",
        None,
    ),
    "r_emaildomain": ("postbox.example", "letterly.example", None),
    **dict.fromkeys(schema.MATCH_FLAG_COLUMNS, ("T", "F", None)),
}
IDENTITY_CHOICES = {
    **dict.fromkeys(schema.IDENTITY_STRING_COLUMNS, ("A", "B", "C", None)),
    "devicetype": ("mobile", "desktop", None),
    "deviceinfo": ("Larkbook", "Pebblefone", "Quillpad", "Deskmill", None),
}
# Integer ranges sampled uniformly for each column.
TRANSACTION_RANGES = {
    "card1": range(1000, 18000),
    "card2": range(1, 401),
    "card5": range(1, 101),
    "addr1": range(1, 301),
    **dict.fromkeys(schema.COUNT_COLUMNS, range(50)),
    **dict.fromkeys(schema.TIMEDELTA_COLUMNS, range(600)),
}
NULL_FRACTIONS = {
    "addr1": 0.1,
    **dict.fromkeys(schema.TIMEDELTA_COLUMNS, TIMEDELTA_NULL_FRACTION),
    **dict.fromkeys(schema.SIGNAL_COLUMNS, SIGNAL_NULL_FRACTION),
}


def generate_synthetic_transactions(
    spark: SparkSession, n_rows: int, seed: int
) -> DataFrame:
    """Generate ``n_rows`` transactions with consecutive IDs. Each gets its own time slot, so no sort is needed."""
    span_seconds = END_SECOND - FIRST_SECOND
    time_fraction_sql = f"({ID} - {FIRST_ID} + {_uniform_sql(TIME)}) / {max(n_rows, 1)}"
    column_exprs = {
        ID: ID,
        LABEL: LABEL,
        TIME: f"{FIRST_SECOND} + least(floor({time_fraction_sql} * {span_seconds}), {span_seconds - 1})",
        AMOUNT: f"rint(100 * exp(4 + {_normal_sql(AMOUNT)})) / 100 * if({LABEL}, {FRAUD_AMOUNT_FACTOR}D, 1D)",
        **{
            name: _random_choice_sql(name, choices)
            for name, choices in TRANSACTION_CHOICES.items()
        },
        **{
            name: _random_int_sql(name, value_range)
            for name, value_range in TRANSACTION_RANGES.items()
        },
        **{name: _normal_sql(name) for name in schema.SIGNAL_COLUMNS},
    }
    column_exprs["c1"] += f" + if({LABEL}, {FRAUD_COUNT_SHIFT}, 0)"
    for name, null_fraction in NULL_FRACTIONS.items():
        column_exprs[name] = (
            f"if({_uniform_sql(name + ' missing')} < {null_fraction}D, NULL, {column_exprs[name]})"
        )
    ids_df = _generate_seeded_ids(spark, n_rows, seed).selectExpr(
        "*", f"{_uniform_sql(LABEL)} < {FRAUD_RATE}D AS {LABEL}"
    )
    # coalesce is a codegen boundary: it stops later projections fusing with this one into a method too large to compile.
    return _select_with_types(ids_df, column_exprs, schema.TRANSACTION_TYPES).coalesce(
        _get_num_partitions(spark, n_rows)
    )


def generate_synthetic_identities(
    spark: SparkSession, n_transactions: int, seed: int
) -> DataFrame:
    """Generate identity records for a random 25% of the IDs from ``generate_synthetic_transactions``."""
    column_exprs = {
        ID: ID,
        **{name: _normal_sql(name) for name in schema.IDENTITY_NUMERIC_COLUMNS},
        **{
            name: _random_choice_sql(name, choices)
            for name, choices in IDENTITY_CHOICES.items()
        },
    }
    ids_df = _generate_seeded_ids(spark, n_transactions, seed).filter(
        f"{_uniform_sql('has identity')} < {IDENTITY_FRACTION}D"
    )
    return _select_with_types(ids_df, column_exprs, schema.IDENTITY_TYPES)


def _get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)


def _generate_seeded_ids(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    ids_df = spark.range(
        FIRST_ID, FIRST_ID + n_rows, numPartitions=_get_num_partitions(spark, n_rows)
    )
    return ids_df.selectExpr(f"id AS {ID}", f"xxhash64({int(seed)}L, id) AS row_seed")


def _select_with_types(
    df: DataFrame, column_exprs: dict[str, str], types: dict[str, str]
) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({column_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in types.items()
        )
    )


def _uniform_sql(salt: str) -> str:
    """Build SQL for a uniform sample from the open interval (0, 1). Different salts give independent samples."""
    return (
        f"((shiftrightunsigned(xxhash64(row_seed, '{salt}'), 12) + 0.5D) / {1 << 52}D)"
    )


def _normal_sql(salt: str) -> str:
    """Build SQL for a standard normal sample, using the Box-Muller transform."""
    return f"sqrt(-2 * ln({_uniform_sql(salt + ' radius')})) * cos(2 * pi() * {_uniform_sql(salt + ' angle')})"


def _random_int_sql(salt: str, value_range: range) -> str:
    return f"({value_range.start} + pmod(xxhash64(row_seed, '{salt}'), {len(value_range)}))"


def _random_choice_sql(salt: str, choices: Sequence[str | int | None]) -> str:
    literals = ", ".join(
        "NULL" if choice is None else repr(choice) for choice in choices
    )
    return f"array({literals})[int({_random_int_sql(salt, range(len(choices)))})]"
