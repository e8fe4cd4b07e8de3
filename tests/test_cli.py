"""End-to-end CLI tests, from synthetic data generation to scoring."""

import json
import re

import pytest

from riskspark.cli import main, discover_queries
from riskspark.sinks.stored_table import StoredTable


@pytest.fixture(scope="module")
def stand_ins(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("stand-ins")
    main(["generate", "--rows", "4000", "--output", str(data_dir)])
    return data_dir


@pytest.mark.parametrize(
    ("training", "identities"),
    [
        (
            "train-trees --rounds 1 --split time --drop-time --unseen-valid-scores --as-categories card3",
            "absent",
        ),
        (
            "train-network --epochs 2 --frequency-columns card1 deviceinfo --as-categories card5",
            "identity",
        ),
    ],
    ids=["trees without identities", "network"],
)
def test_saved_run_reproduces_training_scores(
    spark, stand_ins, tmp_path, capsys, training, identities
):
    input_args = [
        "--transactions",
        f"{stand_ins}/transaction",
        "--identities",
        f"{stand_ins}/{identities}",
    ]
    common_args = [*input_args, "--rows", "3000", "--output", str(tmp_path)]
    main([*training.split(), "--trials", "1", *common_args])
    report = json.loads(capsys.readouterr().out)
    assert 0 <= report["test_metrics"][0]["roc_auc"] <= 1

    main(["score", "--run", report["run"], *common_args])
    scored_df, training_scores_df = (
        StoredTable(spark, f"{path}/scores").read()
        for path in (tmp_path, report["run"])
    )
    assert (
        scored_df.count() == 3000
        and scored_df.first().threshold == report["test_metrics"][0]["threshold"]
    )
    scores = dict(scored_df.select("transactionid", "score").collect())
    mismatched_splits = {
        row.split_name
        for row in training_scores_df.collect()
        if abs(row.score - scores[row.transactionid]) > 1e-12
    }
    assert mismatched_splits == (
        {"valid"} if "--unseen-valid-scores" in training else set()
    )

    main(["runs", "--output", str(tmp_path)])
    assert report["run"].rpartition("/")[2] in capsys.readouterr().out


def test_load_with_keep_types_skips_downcasting(spark, stand_ins, tmp_path):
    main(
        [
            "load",
            "--transactions",
            f"{stand_ins}/transaction",
            "--keep-types",
            "--output",
            str(tmp_path),
        ]
    )
    merged_df = StoredTable(spark, f"{tmp_path}/merged").read()
    assert (
        merged_df.count() == 4000
        and dict(merged_df.dtypes)["transactionamt"] == "double"
    )


def test_load_defaults_to_generated_files(spark, stand_ins):
    main(["load", "--rows", "10", "--output", str(stand_ins)])
    merged_df = StoredTable(spark, f"{stand_ins}/merged").read()
    assert (merged_df.count(), len(merged_df.columns)) == (10, 142)


def test_load_accepts_custom_id_and_label_columns(spark, tmp_path):
    (tmp_path / "payments.csv").write_text("PaymentNo,Disputed\n7,1\n")
    (tmp_path / "devices.csv").write_text("PaymentNo,Kind\n7,phone\n")
    input_args = [
        "--transactions",
        f"{tmp_path}/payments.csv",
        "--identities",
        f"{tmp_path}/devices.csv",
    ]
    main(
        [
            "load",
            *input_args,
            "--id-column",
            "PaymentNo",
            "--label-column",
            "Disputed",
            "--output",
            str(tmp_path),
        ]
    )
    row = StoredTable(spark, f"{tmp_path}/merged").read().first()
    assert row.asDict() == {"transactionid": 7, "isfraud": 1, "kind": "phone"}


def test_ingest_reads_export_directories(spark, tmp_path):
    (tmp_path / "in" / "monday").mkdir(parents=True)
    # Synthetic test data; the last line is intentionally malformed.
    (tmp_path / "in" / "monday" / "transaction.csv").write_text(
        "TransactionID,C1\r\n1,2\r\n2,two\r\n"
    )
    main(["ingest", "--exports", f"{tmp_path}/in", "--output", str(tmp_path)])
    merged_df, quarantine_df = (
        StoredTable(spark, f"{tmp_path}/{name}").read()
        for name in ("merged", "quarantine")
    )
    assert merged_df.select("folder", "transactionid", "c1").collect() == [
        ("monday", 1, 2.0)
    ]
    assert quarantine_df.select("line_no", "line_text").collect() == [(3, "2,two")]


def test_missing_input_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="nowhere.csv does not exist"):
        main(
            [
                "load",
                "--transactions",
                f"{tmp_path}/nowhere.csv",
                "--output",
                str(tmp_path),
            ]
        )


def test_evaluate_uses_explicit_threshold(spark, small_dir, tmp_path, capsys):
    scores_path = f"{small_dir}/holdout_score.parquet"
    main(
        [
            "evaluate",
            "--scores",
            scores_path,
            "--threshold",
            "0.25",
            "--output",
            str(tmp_path),
        ]
    )
    assert {
        metrics["threshold"]
        for metrics in json.loads(capsys.readouterr().out)["test_metrics"]
    } == {0.25}


def test_queries_run_by_name(spark, small_dir, tmp_path, capsys):
    main(
        ["query", "split_class_balance", "--data", small_dir, "--output", str(tmp_path)]
    )
    assert "class_weight" in capsys.readouterr().out
    assert StoredTable(spark, f"{tmp_path}/split_class_balance").read().count() == 3
    assert all(query.__doc__ for query in discover_queries().values())
