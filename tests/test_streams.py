"""Tests that streaming output is unaffected by batching, failures and restarts."""

import pytest

from pricewright.catalog import discover_jobs
from pricewright.plans import streams, streams_sql
from pricewright.schemas import COIN_SYMBOLS, PRICE_PAYLOADS
from pricewright.sources.commits import CommitLog
from pricewright.sources.inputs import read_table
from pricewright.streaming import feeds
from pricewright.streaming.sinks import AppendSink, UpsertSink
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples
from tests.support.documents import blog_page, chart_body, payload
from tests.support.stops import run_with_injected_failures
from tests.support.tables import day, series, write_tables


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_lake_ingest, streams_sql.STREAM_LAKE_INGEST),
        (streams.stream_after_mark, streams_sql.STREAM_AFTER_MARK),
        (streams.stream_large_move_alerts, streams_sql.STREAM_LARGE_MOVE_ALERTS),
        (streams.stream_provider_health, streams_sql.STREAM_PROVIDER_HEALTH),
        (streams.stream_monthly_candles, streams_sql.STREAM_MONTHLY_CANDLES),
        (streams.stream_ledger_summary, streams_sql.STREAM_LEDGER_SUMMARY),
    ],
    ids=["lake", "after_mark", "alerts", "health", "candles", "ledger"],
)
def test_stream_is_exactly_once_with_failure_before_every_commit(
    spark, awkward_dir, tmp_path, job, sql
):
    result_df, failure_count = run_with_injected_failures(
        lambda: job(spark, awkward_dir, str(tmp_path), batches=2)
    )
    assert failure_count >= 3
    assert_same_rows(result_df, run_sql(awkward_dir, sql))


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_lake_ingest,
        streams.stream_fresh_publications,
        streams.stream_provider_health,
        streams.stream_ledger_summary,
    ],
)
def test_reprocessing_written_batch_is_idempotent(spark, awkward_dir, tmp_path, job):
    expected = collect_sorted_tuples(job(spark, awkward_dir, str(tmp_path), batches=2))
    (commit_file,) = tmp_path.glob("streams/*/checkpoint/commits/1")
    for path in (commit_file, commit_file.with_name(".1.crc")):
        path.unlink()
    assert (
        collect_sorted_tuples(job(spark, awkward_dir, str(tmp_path), batches=2))
        == expected
    )
    assert commit_file.exists()


def test_small_commits_are_compacted_incrementally(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertSink, "fan_in", 2)
    result_df = streams.stream_ledger_summary(spark, tiny_dir, str(tmp_path), batches=6)
    assert_same_rows(result_df, run_sql(tiny_dir, streams_sql.STREAM_LEDGER_SUMMARY))
    log = CommitLog(spark, f"{tmp_path}/live_trade_totals")
    assert [(commit.since, commit.number) for commit in log.current()] == [
        (0, 6),
        (7, 9),
    ]
    markers = list(tmp_path.glob("live_trade_totals/_commits/[0-9]*"))
    assert len(markers) == len(log.locations()) == 2


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_rerun_resumes_with_appended_rows(spark, tmp_path, name):
    def write_inputs(size):
        numbers = range(1, size + 1)
        charts = (chart_body((n + 9, 2**n), (n + 9.5, 3**n)) for n in numbers)
        return write_tables(
            tmp_path / str(size),
            crypto_daily=series("A", numbers),
            ledger_trades=[{"amount": n} for n in numbers],
            price_payloads=[
                payload(n, "chart", "a", body, hour=n // 2)
                for n, body in zip(numbers, charts)
            ],
            forecast_payloads=[
                payload(n, "blog", "A", blog_page(str(day(n)))) for n in numbers
            ],
        )

    job = discover_jobs()[name]
    output_dir = f"{tmp_path}/out"
    extended_dir = write_inputs(4)
    initial_rows = collect_sorted_tuples(
        job(spark, write_inputs(2), output_dir, batches=1)
    )
    assert (
        initial_rows
        != collect_sorted_tuples(job(spark, extended_dir, output_dir, batches=1))
        == collect_sorted_tuples(job(spark, extended_dir, batches=1))
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_late_data_is_dropped_by_high_watermark_but_ingested_into_lake(
    spark, tmp_path, batches
):
    payloads = [
        payload(1, "chart", "a", chart_body((1, 10), (3, 30), (3.5, 31), (4, 99))),
        payload(2, "chart", "a", chart_body((2, 20), (3, 32), (4, 99))),
        payload(3, "chart", "a", chart_body((2, 21), (4, 40), (5, 99))),
    ]
    data_dir = write_tables(
        tmp_path, price_payloads=payloads, crypto_daily=series("A", [1])
    )
    columns = ("price_date", "open_price")
    filtered_df = streams.stream_after_mark(spark, data_dir, batches=batches)
    assert collect_sorted_tuples(filtered_df, *columns) == [(day(3), 30), (day(4), 40)]
    merged_df = streams.stream_lake_ingest(spark, data_dir, batches=batches)
    assert collect_sorted_tuples(merged_df, *columns) == [
        (day(1), 10),
        (day(2), 20),
        (day(3), 31),
        (day(4), 40),
    ]


def test_live_stream_with_separate_checkpoint_resumes_from_replay(spark, tmp_path):
    def write_quotes(name, *points):
        payloads = [
            payload(n, "chart", "a", chart_body((n, price))) for n, price in points
        ]
        return write_tables(tmp_path / name, price_payloads=payloads)

    output_dir = f"{tmp_path}/out"
    history_dir = write_quotes("history", (1, 100), (2, 110), (3, 112))
    streams.stream_large_move_alerts(spark, history_dir, output_dir, batches=2)

    source_glob = f"{write_quotes('live', (3, 500), (4, 56))}/price_payloads*"
    payloads_df = spark.readStream.schema(PRICE_PAYLOADS.ddl).parquet(source_glob)
    pipeline = feeds.alert_on_moves(
        payloads_df, output_dir, read_table(spark, history_dir, COIN_SYMBOLS)
    )
    pipeline.writer(f"{tmp_path}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()

    alerts_df = AppendSink(spark, output_dir, feeds.MOVE_ALERTS).read()
    assert collect_sorted_tuples(alerts_df, "prev_price", "price") == [
        (100, 110),
        (112, 56),
    ]
