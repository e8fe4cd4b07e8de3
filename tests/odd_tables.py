"""Small synthetic versions of the standard tables, filled with edge-case values for testing.

The data is skewed: a third of the rows share the same timestamp, card, feed transaction ID or score. Each table
is written as multiple files so that its rows are distributed across multiple tasks.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import nan
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from riskspark.schema import IDENTITY_TYPES, TRANSACTION_TYPES

Record = dict[str, Any]

N_FILES = 3
HOT_KEY_ID = 700
EDGE_CASE_NUMBERS = (
    None,
    None,
    nan,
    0.0,
    -0.0,
    1.0,
    -1.0,
    -1.5,
    12.99,
    0.1,
    1e-9,
    16777217.0,
    -4e11,
)
EDGE_CASE_STRINGS = (
    *(
        None,
        None,
        "",
        " ",
        "missing",
        "NA",
        "null",
        "T",
        "t",
        " T ",
        "a.b.c",
        ".hidden",
        "a,b",
        'say "hi"',
        '"',
    ),
    *(
        "back\\slash",
        "\\",
        "café",
        "café",
        "￮",
        "\U0001f4b3",
        "it's",
        "${x}",
        "x" * 2100,
    ),
)
EDGE_CASE_SCORES = (
    None,
    nan,
    -0.0,
    0.0,
    1.0,
    0.07,
    0.29,
    0.57,
    1.5,
    -0.1,
    1e-300,
    1 - 1e-16,
)
MALFORMED_NUMBERS = (
    "12f",
    " 12",
    "1_000",
    "1e",
    "--1",
    ".",
    "inf",
    "0x10",
    "١",
    "1.5.2",
    "12d",
    "1 ",
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
}
DELIVERY_TYPES = {"delivery_id": "bigint", "received_dt": "bigint"}
NODE_TYPES = {
    "feature": "string",
    "threshold": "double",
    "categories": ["string"],
    "missing_left": "boolean",
    "left_child": "int",
    "right_child": "int",
    "gain": "double",
    "leaf_value": "double",
}
TABLE_SCHEMAS = {
    "train_transaction": TRANSACTION_TYPES,
    "train_identity": IDENTITY_TYPES,
    "feed_transaction": DELIVERY_TYPES | TRANSACTION_TYPES,
    "feed_identity": DELIVERY_TYPES | IDENTITY_TYPES,
    "export_line": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "holdout_score": {
        "transactionid": "bigint",
        "model_name": "string",
        "split_name": "string",
        "isfraud": "tinyint",
        "score": "double",
    },
    "run_log": {
        "run_id": "string",
        "experiment": "string",
        "logged_at": "timestamp",
        "entry_kind": "string",
        "entry_key": "string",
        "entry_value": "string",
    },
    "tuning_trial": {
        "study_id": "bigint",
        "trial_no": "int",
        "model_name": "string",
        "trial_state": "string",
        "started_at": "timestamp",
        "params": {
            "learning_rate": "double",
            "max_depth": "int",
            "hidden": "string",
            "lr": "double",
        },
        "valid_auc": "double",
        "best_iteration": "int",
    },
    "saved_tree": {"tree_no": "bigint", "nodes": [NODE_TYPES]},
    "saved_net": {
        "net_name": "string",
        "numeric_inputs": [
            {
                "feature": "string",
                "fill": "double",
                "center": "double",
                "spread": "double",
            }
        ],
        "category_inputs": [
            {"feature": "string", "categories": ["string"], "vectors": [["double"]]}
        ],
        "layers": [{"weights": [["double"]], "bias": ["double"]}],
    },
}


def write_all_tables(data_dir: Path, n_rows: int) -> str:
    """Write all standard tables for ``n_rows`` historical transactions and return the directory path."""
    for table_name, records in make_all_tables(n_rows).items():
        for file_index in range(N_FILES):
            write_table_file(
                data_dir, table_name, records[file_index::N_FILES], file_index
            )
    return str(data_dir)


def write_table_file(
    data_dir: Path, table_name: str, records: Sequence[Record], file_index: int
) -> None:
    """Write the records as one Parquet part file of a table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(_to_arrow_type(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{file_index}.parquet"
    )


def read_records(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_all_tables(n_rows: int) -> dict[str, list[Record]]:
    rng = random.Random(7)
    ids = rng.sample(range(-50, 650), n_rows)
    feed_ids = [
        rng.choice((HOT_KEY_ID, rng.choice(ids), rng.randrange(701, 760))) for _ in ids
    ]
    identity_ids = sorted(set(feed_ids))[::2] + [HOT_KEY_ID, 9999] * bool(ids)
    tables = {
        "train_transaction": [_transaction(rng, key) for key in ids],
        "train_identity": [
            _identity(rng, key) for key in ids[::3] + [key + 1000 for key in ids[:5]]
        ],
        "feed_transaction": _make_deliveries(
            rng, [_make_incoming_transaction(rng, key) for key in feed_ids]
        ),
        "feed_identity": _make_deliveries(
            rng, [_identity(rng, key) for key in identity_ids + identity_ids[::4]]
        ),
        "export_line": _make_export_lines(rng, n_rows // 8),
        "holdout_score": _add_duplicates(rng, _make_holdout_scores(rng, ids)),
        "run_log": _add_duplicates(rng, [_make_log_entry(rng) for _ in ids]),
        "tuning_trial": _add_duplicates(
            rng, [_make_trial(rng, trial_no) for trial_no in range(n_rows // 4)]
        ),
        "saved_tree": [
            {"tree_no": 100 - 7 * i, "nodes": _make_tree_nodes(rng, i % 4)}
            for i in range(9)
        ],
        "saved_net": [
            _make_network(rng, "deep", 3, 2, [5, 3]),
            _make_network(rng, "flat", 0, 1, []),
        ],
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


def _to_arrow_type(dtype: str | list | Mapping) -> pa.DataType:
    if isinstance(dtype, Mapping):
        return pa.struct(
            {name: _to_arrow_type(field_type) for name, field_type in dtype.items()}
        )
    return (
        pa.list_(_to_arrow_type(dtype[0]))
        if isinstance(dtype, list)
        else ARROW_TYPES[dtype]
    )


def _make_column_values(rng: random.Random, types: Mapping[str, str]) -> Record:
    def make_number() -> float | None:
        return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.5 else rng.gauss(0, 3)

    return {
        name: rng.choice(EDGE_CASE_STRINGS) if dtype == "string" else make_number()
        for name, dtype in types.items()
    }


def _transaction(rng: random.Random, key: int) -> Record:
    return _make_column_values(rng, TRANSACTION_TYPES) | {
        "transactionid": key,
        "isfraud": int(rng.random() < 0.2),
        "transactiondt": (
            900_000 if rng.random() < 1 / 3 else rng.randrange(-700_000, 1_400_000)
        ),
        "card1": rng.choice(
            (5000, 5000, None, 2**53, 2**53 + 1, rng.randrange(-9, 40))
        ),
        "card4": f"network {rng.randrange(3000)}",
        "v48": 123456.789,
        "v49": rng.choice((None, nan)),
    }


def _make_incoming_transaction(rng: random.Random, key: int) -> Record:
    row = _transaction(rng, key) | {
        "isfraud": rng.choice((None, None, 0, 1)),
        "v49": rng.random(),
    }
    return row | (
        {"transactiondt": None, "productcd": "new"} if rng.random() < 0.1 else {}
    )


def _identity(rng: random.Random, key: int) -> Record:
    return _make_column_values(rng, IDENTITY_TYPES) | {
        "transactionid": key,
        "deviceinfo": rng.choice((f"device {key}", None)),
    }


def _add_duplicates(rng: random.Random, records: list[Record]) -> list[Record]:
    return (
        records
        + rng.sample(records, len(records) // 10)
        + records[:1] * (len(records) // 10)
    )


def _make_deliveries(rng: random.Random, records: list[Record]) -> list[Record]:
    """Assign delivery IDs and arrival times, then add duplicates.

    Arrival times fall on coarse intervals around 0, so that many of them are exactly an hour apart.
    """
    delivery_ids = rng.sample(range(-20, 3 * len(records)), len(records))
    arrival_times = (
        1800 * rng.randrange(-4, 4) + rng.choice((0, 0, 1, 86_400)) for _ in records
    )
    deliveries = [
        row | {"delivery_id": n, "received_dt": t}
        for row, n, t in zip(records, delivery_ids, arrival_times)
    ]
    return _add_duplicates(rng, deliveries)


def _make_export_lines(rng: random.Random, n_lines: int) -> list[Record]:
    if not n_lines:
        return []
    lines_by_file = {
        "a/transaction.csv": _make_csv_lines(rng, TRANSACTION_TYPES, 2 * n_lines),
        "a/identity.csv": _make_csv_lines(rng, IDENTITY_TYPES, n_lines),
        "no identity/transaction.csv": _make_csv_lines(
            rng, TRANSACTION_TYPES, n_lines, without="isfraud"
        ),
        "no id/transaction.csv": _make_csv_lines(
            rng, TRANSACTION_TYPES, 3, without="transactionid"
        ),
        "only header/transaction.csv": _make_csv_lines(rng, TRANSACTION_TYPES, 0),
        "only header/identity.csv": _make_csv_lines(rng, IDENTITY_TYPES, 5),
    }
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows.append(("no header/transaction.csv", 2, "1,0"))
    return [dict(zip(TABLE_SCHEMAS["export_line"], row)) for row in rows]


def _make_csv_lines(
    rng: random.Random, types: Mapping[str, str], n_lines: int, without: str = ""
) -> list[str]:
    """Generate a CSV header and data lines, some of which are intentionally malformed."""
    columns = [name for name in rng.sample(list(types), len(types)) if name != without]
    values_by_type = {
        "string": [value or "" for value in EDGE_CASE_STRINGS],
        "double": (
            "",
            "NA",
            "#N/A N/A",
            "-nan",
            "1.",
            ".5",
            "+3",
            "-0",
            "1e3",
            "2.5E-2",
            "007",
        ),
        "bigint": [*map(str, range(30)), "+7", "007", "None"],
        "tinyint": ("0", "1", "1", "+1", "NULL", "-128"),
    }

    def format_field(text: str, always_quote: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if always_quote or "," in text or '"' in text
            else text
        )

    def make_line() -> str:
        fields = [rng.choice(values_by_type[types[name]]) for name in columns]
        edge_case = rng.randrange(14)
        if edge_case < 2:
            for position in rng.sample(range(len(fields)), 4):
                fields[position] = rng.choice(MALFORMED_NUMBERS)
        elif edge_case == 2:
            position = rng.choice(
                [i for i, name in enumerate(columns) if types[name].endswith("int")]
            )
            fields[position] = rng.choice(("1.0", "1e2", "128", "9223372036854775808"))
        fields = {
            3: fields[: rng.randrange(1, len(fields))],
            4: [*fields, ""],
            5: [],
        }.get(edge_case, fields)
        return ",".join(format_field(text, edge_case == 6) for text in fields)

    header = ",".join(
        format_field(name.upper().replace("ID_", "id-"), rng.random() < 0.1)
        for name in columns
    )
    body = [make_line() for _ in range(n_lines)]
    return [header, *body, *body[:2]]


def _make_holdout_scores(rng: random.Random, ids: Sequence[int]) -> list[Record]:
    rows = []
    for key in [*ids, *(key + 1000 for key in ids[:5])]:
        split = rng.choice(("valid", "test"))
        label = rng.choice((0, 0, 0, 0, 1, 1, None))
        for model in ("tree", "neural"):
            score = rng.choice(
                (
                    0.5,
                    rng.choice(EDGE_CASE_SCORES),
                    rng.betavariate(1 + 2 * (label or 0), 2),
                )
            )
            rows.append(
                (key, model, split if rng.random() < 0.9 else "test", label, score)
            )
        rows.append((key, "only test", "test", label, rng.randrange(11) / 10))
        rows.append((key, "only valid", "valid", label, rng.random()))
        rows.append((key, "no frauds", split, 0, rng.random()))
        rows.append((key, "one score", split, label, 0.25))
    return [dict(zip(TABLE_SCHEMAS["holdout_score"], row)) for row in rows]


def _make_log_entry(rng: random.Random) -> Record:
    keys = (
        "model",
        "valid_auc_best",
        "valid_auc_best",
        "test_roc_auc",
        "best__lr",
        "best__",
        "best_x",
        "Model",
    )
    values = (
        None,
        "",
        "nan",
        "inf",
        "1e999",
        "0.9",
        "0.90",
        "9e-1",
        " 0.95",
        "0.7f",
        "-0.0",
        "￮",
        "\U0001f4b3",
    )
    return {
        "run_id": f"run {rng.choice((0, rng.randrange(25), rng.randrange(25)))}",
        "experiment": rng.choice(("trees", "Trees", "")),
        "logged_at": datetime(2030, 1, 1) + timedelta(microseconds=rng.randrange(3)),
        "entry_kind": rng.choice(("param", "metric", "metric", "artifact")),
        "entry_key": rng.choice(keys),
        "entry_value": rng.choice(values),
    }


def _make_trial(rng: random.Random, trial_no: int) -> Record:
    is_tree = rng.random() < 0.6
    return {
        "study_id": rng.choice((0, rng.randrange(30), rng.randrange(30))),
        "trial_no": trial_no,
        "model_name": "tree" if is_tree else "neural",
        "trial_state": rng.choice(
            ("complete", "complete", "complete", "Complete", "failed")
        ),
        "started_at": datetime(2030, 1, 1),
        "params": (
            {"learning_rate": rng.random(), "max_depth": 5}
            if is_tree
            else {"hidden": "8,4", "lr": 0.01}
        ),
        "valid_auc": rng.choice((None, nan, 0.8, 0.8, 0.9, 0.0)),
        "best_iteration": rng.choice((None, 0, 9, 10, 1999)),
    }


def _make_tree_nodes(rng: random.Random, depth: int) -> list[Record]:
    """Generate the nodes of a perfect binary tree. The root comes first; other nodes follow their children."""
    n_nodes = 2 ** (depth + 1) - 1
    nodes = [{"leaf_value": rng.gauss(0, 1)} for _ in range(n_nodes)]
    for i in range(n_nodes // 2):
        if rng.random() < 0.6:
            split = {
                "feature": rng.choice(("v1", "v49", "card1", "id_01")),
                "threshold": rng.choice((0.0, 1.0, 0.1)),
            }
        else:
            split = {
                "feature": rng.choice(("m1", "id_12")),
                "categories": rng.sample(EDGE_CASE_STRINGS[2:], rng.choice((0, 9))),
            }
        children = {
            "left_child": n_nodes - 2 * i - 1,
            "right_child": n_nodes - 2 * i - 2,
        }
        nodes[-i] = (
            split
            | children
            | {"missing_left": rng.random() < 0.5, "gain": rng.choice((1.0, 2.5))}
        )
    return nodes


def _make_network(
    rng: random.Random,
    name: str,
    n_numeric: int,
    n_categorical: int,
    hidden_sizes: Sequence[int],
) -> Record:
    def make_matrix(n_rows: int, n_columns: int) -> list[list[float]]:
        return [[rng.gauss(0, 0.5) for _ in range(n_columns)] for _ in range(n_rows)]

    categories = ["missing", "T", "", "café"]
    widths = [n_numeric + 2 * n_categorical, *hidden_sizes, 1]
    return {
        "net_name": name,
        "numeric_inputs": [
            {"feature": feature, "fill": 0.5, "center": 1.0, "spread": 4.0}
            for feature in ("v1", "id_01", "v1")[:n_numeric]
        ],
        "category_inputs": [
            {
                "feature": feature,
                "categories": categories[i:],
                "vectors": make_matrix(len(categories) - i + 1, 2),
            }
            for i, feature in enumerate(("id_12", "m1")[:n_categorical])
        ],
        "layers": [
            {"weights": make_matrix(n_out, n_in), "bias": make_matrix(1, n_out)[0]}
            for n_in, n_out in zip(widths, widths[1:])
        ],
    }
