"""Check that streaming results are independent of arrival order, restarts and replayed batches."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, struct

from riskspark.plans import streams
from riskspark.sinks.stored_table import StoredTable
from riskspark.streaming import enrichment
from riskspark.streaming.plumbing import read_identity_stream, read_transaction_stream
from riskspark.streaming.revisions import Fact, FactStore, RunningTotals
from tests import odd_tables
from tests.comparing import assert_matches_sql, assert_same_rows

STREAM_CASES = [
    (
        streams.stream_basic_features,
        streams.DELIVERY_FEATURES_SQL,
        ["feed_transaction"],
    ),
    (
        streams.stream_identity_join,
        streams.IDENTITY_INTERVAL_JOIN_SQL,
        ["feed_transaction", "feed_identity"],
    ),
    (streams.stream_score_alerts, streams.ALERTS_SQL, ["feed_transaction"]),
    (
        streams.stream_hourly_fraud_rate,
        streams.HOURLY_FRAUD_RATE_SQL,
        ["feed_transaction"],
    ),
    (
        streams.stream_frequency_state,
        streams.LIVE_FREQUENCIES_SQL,
        ["feed_transaction"],
    ),
    (streams.stream_confusion_counts, streams.DAILY_OUTCOMES_SQL, ["feed_transaction"]),
]


@pytest.fixture(scope="module")
def tables():
    return odd_tables.make_all_tables(n_rows=150)


def delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "statement", "streamed"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_stream_matches_sql_after_out_of_order_input_and_crash(
    spark, tmp_path, tables, query, statement, streamed
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for name in set(tables) - set(streamed):
        odd_tables.write_table_file(data_dir, name, tables[name], 0)
    for file_no in range(3):
        for name in streamed:
            odd_tables.write_table_file(
                data_dir, name, tables[name][file_no::3], file_no
            )
        result = query(spark, str(data_dir), str(output_dir))
        if file_no == 1:
            delete_last_checkpoint_commit(output_dir)
    assert_matches_sql(result, statement, data_dir)


def test_joined_table_contains_only_matched_rows(spark, odd_dir, tmp_path):
    result = streams.stream_identity_join(spark, odd_dir, str(tmp_path))
    matches = result.filter("identity_delivery_id IS NOT NULL").collect()
    assert 0 < len(matches) < result.count()
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "joined")).read().collect(), matches
    )


def test_running_totals_survive_compaction_and_crash_before_fact_store_commit(
    spark, tmp_path
):
    fact_store = FactStore(
        spark,
        str(tmp_path / "ledger"),
        {"newest": Fact(struct("shop"), col("delivery_id"))},
    )
    totals = RunningTotals(
        StoredTable(spark, str(tmp_path / "totals")), ["shop"], max_pending=1
    )

    def process_batch(batch_id, rows, crash=False):
        batch_df = spark.createDataFrame(
            rows, "transactionid bigint, delivery_id bigint, shop string"
        )
        with suppress(InterruptedError), fact_store.revise(
            batch_df, batch_id
        ) as changes:
            totals.add(
                changes.select("newest.shop", "sign", lit(1).alias("n_rows")), batch_id
            )
            if crash:
                raise InterruptedError

    process_batch(0, [(1, 1, "a"), (2, 5, "a")])
    fact_store.table.compact()
    for crash in (True, False):
        process_batch(1, [(1, 2, "b"), (2, 3, "late")], crash)
    process_batch(2, [(1, 4, "c")])
    assert sorted(totals.read().collect()) == [("a", 1), ("b", 0), ("c", 1)]


def test_each_export_is_ingested_exactly_once(spark, tmp_path, tables):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    lines = tables["export_line"]
    odd_tables.write_table_file(
        data_dir,
        "export_line",
        [line for line in lines if line["file_name"].startswith("a/")],
        0,
    )
    streams.stream_csv_ingest(spark, str(data_dir), str(output_dir))
    delete_last_checkpoint_commit(output_dir)
    odd_tables.write_table_file(data_dir, "export_line", lines, 1)
    counts_df = streams.stream_csv_ingest(spark, str(data_dir), str(output_dir))

    odd_tables.write_table_file(tmp_path / "once", "export_line", lines, 0)
    assert_matches_sql(counts_df, streams.FILE_COUNTS_SQL, tmp_path / "once")
    n_transactions, n_identities, n_quarantined = (
        StoredTable(spark, str(output_dir / name)).read().count()
        for name in ("transaction", "identity", "quarantine")
    )
    assert counts_df.groupBy().sum("n_accepted", "n_rejected").first() == (
        n_transactions + n_identities,
        n_quarantined,
    )


def test_watermark_evicts_old_join_state(spark, tmp_path, tables):
    for name in ("feed_transaction", "feed_identity"):
        odd_tables.write_table_file(tmp_path, name, tables[name], 0)

    def count_state_rows(output_dir, max_delay):
        transactions = read_transaction_stream(
            spark, str(tmp_path / "feed_transaction.parquet")
        )
        identities = read_identity_stream(
            spark, str(tmp_path / "feed_identity.parquet")
        )
        query = enrichment.start_identity_join(
            transactions, identities, output_dir, max_delay=max_delay
        )
        query.awaitTermination()
        assert_matches_sql(
            enrichment.read_identity_join(spark, output_dir),
            streams.IDENTITY_INTERVAL_JOIN_SQL,
            tmp_path,
        )
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert (
        count_state_rows(str(tmp_path / "bounded"), 3600)
        < count_state_rows(str(tmp_path / "complete"), None) / 2
    )
