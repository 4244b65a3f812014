"""Streaming jobs must match the batch result after a restart, even when the last micro-batch is replayed."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidsift.queries import streams_sql
from bidsift.sources import schemas
from bidsift.sources.tables import read_table
from bidsift.streaming.ingest import LineIngest
from bidsift.streaming.labels import EncoderStats, UserLabels
from bidsift.streaming.monitoring import ModelAccuracy
from bidsift.streaming.runner import (
    run_available_now,
    replay_table,
    read_parquet_stream,
)
from tests.support import assert_tables_equal, run_sql


def run_with_crash_recovery(spark, folder, table_name, tmp_path, make_writer):
    """Stream a table in three chunks in reverse order, simulating a crash just before the second batch commits."""
    source_table = pq.read_table(f"{folder}/{table_name}.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    chunk_size = source_table.num_rows // 3 + 1

    def write_chunks_and_run(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                source_table.slice(chunk_id * chunk_size, chunk_size),
                landing_dir / f"{chunk_id}.parquet",
            )
        run_available_now(
            make_writer(
                read_parquet_stream(
                    spark,
                    str(landing_dir),
                    schemas.TABLES[table_name],
                    files_per_batch=1,
                )
            )
        )

    write_chunks_and_run(2, 1)
    for name in ("1", ".1.crc"):
        (tmp_path / "job/checkpoint/commits" / name).unlink()
    write_chunks_and_run(0)


def assert_matches_sql(df, sql, folder):
    expected = run_sql(sql, folder)
    assert_tables_equal(df.select(*expected.column_names).toArrow(), expected)


def test_line_ingest(spark, odd_dir, tmp_path):
    job = LineIngest(spark, f"{tmp_path}/job")
    run_with_crash_recovery(spark, odd_dir, "request_csv_lines", tmp_path, job.writer)
    assert_matches_sql(job.requests(), streams_sql.STREAM_CSV_INGEST, odd_dir)
    rejected_sql = f"SELECT line_id, verdict AS reason FROM ({streams_sql.VALIDATED_LINES}) WHERE verdict LIKE 'bad%'"
    assert_matches_sql(job.quarantine(), rejected_sql, odd_dir)


def test_user_labels(spark, odd_dir, tmp_path):
    job = UserLabels(spark, f"{tmp_path}/job")
    specialties_df = read_table(spark, odd_dir, "specialties")
    run_with_crash_recovery(
        spark,
        odd_dir,
        "bid_requests",
        tmp_path,
        lambda df: job.writer(df, specialties_df),
    )
    assert_matches_sql(job.users.read(), streams_sql.STREAM_USER_LABELS, odd_dir)


def test_encoder_statistics(spark, odd_dir, tmp_path):
    job = EncoderStats(spark, f"{tmp_path}/job")
    run_with_crash_recovery(spark, odd_dir, "bid_requests", tmp_path, job.writer)
    assert_matches_sql(job.read(), streams_sql.STREAM_ENCODER_STATS, odd_dir)


def test_positive_label_propagates_to_user_requests_once_without_pandas_udf(
    spark, tmp_path, capsys
):
    job = EncoderStats(spark, f"{tmp_path}/job")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for batch_id, labels in enumerate([[0, 0, 0], [1, 0, 0], [0, 1, 0]]):
        columns = {
            "userplatformuid": list("aab"),
            "usercity": list("xxy"),
            "is_hcp": pa.array(labels, pa.int32()),
        }
        pq.write_table(pa.table(columns), landing_dir / f"{batch_id}.parquet")
    query = (
        job.writer(
            read_parquet_stream(spark, str(landing_dir), schemas.BID_REQUESTS, 1)
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    query.explain()

    assert "InPandas" not in capsys.readouterr().out
    cities_df = (
        job.read()
        .where("column_name = 'usercity'")
        .select("level", "n_rows", "n_positive")
    )
    assert sorted(cities_df.collect()) == [("x", 6, 6), ("y", 3, 0)]


def test_model_accuracy(spark, odd_dir, tmp_path):
    job = ModelAccuracy(spark, f"{tmp_path}/job")
    audit_df = read_table(spark, odd_dir, "audit_requests")
    run_with_crash_recovery(
        spark, odd_dir, "hcp_scores", tmp_path, lambda df: job.writer(df, audit_df)
    )
    assert_matches_sql(job.counts.read(), streams_sql.STREAM_MODEL_ACCURACY, odd_dir)


def measure_batch_costs(spark, tmp_path, table_name, batches, make_writer):
    """Run a job with one file per micro-batch. Return the shuffle record count and state row count for each batch."""
    (tmp_path / "landing").mkdir()
    query = make_writer(
        read_parquet_stream(
            spark, f"{tmp_path}/landing", schemas.TABLES[table_name], files_per_batch=1
        )
    ).start()
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    shuffle_totals = [0]
    try:
        for batch_id, columns in enumerate(batches):
            pq.write_table(pa.table(columns), tmp_path / "arriving")
            (tmp_path / "arriving").rename(tmp_path / f"landing/{batch_id}.parquet")
            query.processAllAvailable()
            context._jsc.sc().listenerBus().waitUntilEmpty()
            jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
            # A long-lived session evicts skipped stages from the status store.
            stage_ids = {
                id_ for job in jobs for id_ in job.stageIds if tracker.getStageInfo(id_)
            }
            stages = map(context._jsc.sc().statusStore().lastStageAttempt, stage_ids)
            shuffle_totals.append(sum(stage.shuffleWriteRecords() for stage in stages))
    finally:
        query.stop()
    states = [
        progress.stateOperators[0]
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert any(name.startswith("rocksdb") for name in states[0].customMetrics)
    return [
        after - before for before, after in zip(shuffle_totals, shuffle_totals[1:])
    ], [state.numRowsTotal for state in states]


@pytest.mark.parametrize("kind", [UserLabels, EncoderStats])
def test_label_shuffle_size_is_stable_across_batches(
    cramped_spark, odd_dir, tmp_path, kind
):
    job = kind(cramped_spark, f"{tmp_path}/job")
    static_dfs = (
        [read_table(cramped_spark, odd_dir, "specialties")]
        if kind is UserLabels
        else []
    )
    labels = pa.array([0] * 15 + [1] * 5, pa.int32())
    batches = [
        {
            "userplatformuid": [f"{batch_id}/{user}" for user in range(20)],
            "is_hcp": labels,
        }
        for batch_id in range(5)
    ]
    shuffle_counts, _ = measure_batch_costs(
        cramped_spark,
        tmp_path,
        "bid_requests",
        batches,
        lambda df: job.writer(df, *static_dfs),
    )
    assert 0 < max(shuffle_counts) <= 1.15 * min(shuffle_counts)


def test_score_batches_avoid_audit_shuffle_and_keep_only_audited_ids_in_state(
    cramped_spark, tmp_path
):
    job = ModelAccuracy(cramped_spark, f"{tmp_path}/job")
    audit_df = cramped_spark.range(0, 5000, 10).selectExpr("id", "1 AS is_hcp")
    duplicated_ids = [list(range(start, start + 20)) * 9 for start in range(0, 100, 20)]
    batches = [
        {"id": ids, "model": ["m"] * 180, "p_hcp": [0.9] * 180}
        for ids in duplicated_ids
    ]
    shuffle_counts, state_counts = measure_batch_costs(
        cramped_spark,
        tmp_path,
        "hcp_scores",
        batches,
        lambda df: job.writer(df, audit_df),
    )
    assert max(shuffle_counts[1:]) < 30 and state_counts == [2, 4, 6, 8, 10]


def test_replay_skips_copy_when_table_has_enough_files(spark, tmp_path):
    df = spark.range(0, 60, 1, 6)
    df.write.parquet(f"{tmp_path}/table")
    batch_sizes = []
    stream_df = replay_table(
        spark, f"{tmp_path}/table", df.schema, f"{tmp_path}/landing"
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert batch_sizes == [20, 20, 20]
    assert not (tmp_path / "landing").exists()
