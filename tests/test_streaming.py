"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from comptoir import streaming
from comptoir.domain.messages import SALES
from comptoir.domain.rules import sale_rules
from comptoir.sources.bus import FolderBus, PublishError
from comptoir.sources.database import FolderDatabase
from comptoir.sources.replay import replay
from comptoir.sources.tables import read_table, read_tables
from comptoir.streaming import aggregates, alerts, trending
from comptoir.streaming.delivery import Archive, FanOut
from comptoir.streaming.end_to_end import run_pipeline
from comptoir.streaming.ingest import (
    RELAXED_LIMITS,
    Ingest,
    Route,
    sale_route,
    sensor_routes,
)
from comptoir.streaming.job import STATE_SETTINGS, StreamJob
from comptoir.streaming.ledger import LedgerReconciliationError, consolidate
from tests.builders import (
    FileStreamSource,
    at,
    make_df,
    line,
    reading,
    sale,
    write_tables,
)
from tests.compare import assert_matches_sql, rows_of, settings
from tests.rough_tables import generate_dirty_tables

# These arrival times fall inside bursts in the dirty tables, so windows and visits span batches.
BATCH_CUTOFFS = [
    datetime(2024, 2, 16, 13, 5),
    datetime(2024, 2, 16, 19, 1),
    datetime.max,
]


def with_cameras(spark, data_dir):
    return {"cameras": read_table(spark, data_dir, "camera")}


def with_sale_route(spark, data_dir):
    return {"routes": [sale_route(*read_tables(spark, data_dir, "client", "magasin"))]}


def with_sensor_routes(spark, data_dir):
    return {"routes": sensor_routes(read_table(spark, data_dir, "camera"))}


CASES = {
    "stream_ingest_sales": (Ingest, ["bus_message"], with_sale_route),
    "stream_ingest_sensor_events": (Ingest, ["bus_message"], with_sensor_routes),
    "stream_archive_topics": (Archive, ["bus_message"], None),
    "stream_sales_rate": (aggregates.SalesRate, ["vente"], None),
    "stream_latest_stock": (aggregates.LatestStock, ["releve_stock"], None),
    "stream_store_footfall": (
        aggregates.StoreFootfall,
        ["frequentation"],
        with_cameras,
    ),
    "stream_trending_products": (trending.TrendingProducts, ["vente"], None),
    "stream_customer_visits": (aggregates.CustomerVisits, ["vente"], None),
    "stream_low_stock_alerts": (alerts.LowStockAlerts, ["releve_stock"], None),
    "stream_card_sharing_alerts": (alerts.CardSharingAlerts, ["vente"], None),
    "stream_sales_after_stockout": (
        alerts.SalesAfterStockout,
        ["releve_stock", "vente"],
        None,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def crashes(monkeypatch):
    """Fail the second micro-batch once, after its writes but before Spark commits it."""
    original_start = StreamJob._start
    failed_batch_ids = []

    def start_with_failure(self, stream, write, **options):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped")

        return original_start(self, stream, write_and_crash, **options)

    monkeypatch.setattr(StreamJob, "_start", start_with_failure)
    return failed_batch_ids


@pytest.mark.parametrize("name", CASES)
def test_output_is_unaffected_by_batching_crash_and_late_redelivery(
    spark, rough_dir, tmp_path, crashes, name
):
    job_class, tables, get_options = CASES[name]
    job = job_class(
        spark,
        str(tmp_path / "job"),
        **(get_options(spark, rough_dir) if get_options else {}),
    )
    sources = [FileStreamSource(spark, tmp_path, table) for table in tables]
    rows = generate_dirty_tables()

    for start, end in zip([datetime.min, *BATCH_CUTOFFS], BATCH_CUTOFFS):
        for source in sources:
            new_rows = [
                row for row in rows[source.table] if start <= row["received_at"] < end
            ]
            earlier_rows = [
                row for row in rows[source.table] if row["received_at"] < start
            ]
            source.add(
                *new_rows, *(earlier_rows[::2] if source.table == "bus_message" else [])
            )
        with suppress(StreamingQueryException):
            job.start(*(source.stream for source in sources)).awaitTermination()
    job.finish()

    assert crashes
    job_function = getattr(streaming, name)
    assert_matches_sql(job.read(), job_function, rough_dir, ignore_other_columns=True)


def test_archive_and_quarantine_preserve_raw_bytes(spark, rough_dir, tmp_path):
    stream = FileStreamSource(spark, tmp_path, "bus_message").add(
        *generate_dirty_tables()["bus_message"]
    )
    messages_df = read_table(spark, rough_dir, "bus_message")
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.catch_up(stream)
    assert rows_of(archive.table.read(), *messages_df.columns) == rows_of(
        messages_df.distinct()
    )
    partition_dir = (
        tmp_path / "archive/messages/topic_folder=transactions/arrival_date=2024-02-16"
    )
    assert partition_dir.is_dir()

    ingest = Ingest(
        spark, str(tmp_path / "ingest"), **with_sale_route(spark, rough_dir)
    )
    ingest.catch_up(stream)
    quarantined_df = ingest.quarantine.read()
    assert set(rows_of(quarantined_df, *messages_df.columns)) < set(
        rows_of(messages_df)
    )
    assert {("unreadable", "malformed"), ("invalid", "repeated_product")} < set(
        rows_of(quarantined_df, "status", "reason")
    )
    assert all(
        details for (details,) in rows_of(ingest.tables["sales"].read(), "details")
    )


def test_running_job_discovers_topics_created_after_start(spark, tmp_path):
    bus = FolderBus(spark, str(tmp_path / "bus"))
    job = Ingest(
        spark, str(tmp_path / "job"), [Route(SALES, "sales", {})], every="1 second"
    )
    query = job.start(bus.stream(SALES.name))
    try:
        for sales in ([sale(1)], [sale(1), sale(2)]):
            bus.publish(SALES.encode(make_df(spark, "vente", sales), "sale_id"))
            query.processAllAvailable()
            assert rows_of(job.read(), "message_id") == [
                (row["sale_id"],) for row in sales
            ]
    finally:
        query.stop()
    assert not [name for name in STATE_SETTINGS if spark.conf.get(name, None)]


def test_replay_delivers_each_row_once_in_equal_batches_by_arrival_time(
    spark, tmp_path
):
    hours = [99, 0, 30, -200_000, 1, 100, 31, 2]
    sales_df = make_df(
        spark, "vente", [sale(hour, None, received_at=at(hour)) for hour in hours]
    )
    tables = [sales_df, make_df(spark, "releve_stock", [])]
    batches = []
    for stream, _ in replay(tables, str(tmp_path / "replay"), slices=4):
        writer = stream.writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer = writer.foreachBatch(
            lambda df, _: batches.append(rows_of(df, "sale_id"))
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert batches == [
        [(-200_000,), (0,)],
        [(1,), (2,)],
        [(30,), (31,)],
        [(99,), (100,)],
    ]


def test_interrupted_backfill_resumes_only_from_original_checkpoint(
    spark, rough_dir, tmp_path, crashes
):
    sales_df = read_table(spark, rough_dir, "vente")
    with pytest.raises(StreamingQueryException, match="stopped"):
        aggregates.SalesRate(spark, str(tmp_path)).backfill(sales_df, slices=3)
    for _ in range(2):
        hourly_df = aggregates.SalesRate(spark, str(tmp_path)).backfill(sales_df)
        assert_matches_sql(hourly_df, streaming.stream_sales_rate, rough_dir)

    with pytest.raises(RuntimeError, match="another checkpoint"):
        aggregates.SalesRate(spark, str(tmp_path), str(tmp_path / "new")).backfill(
            sales_df
        )


@pytest.fixture
def started(monkeypatch):
    """Record the queries started by streaming jobs."""
    original_start, queries = StreamJob._start, []

    def start_and_record(*args, **kwargs):
        queries.append(original_start(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(StreamJob, "_start", start_and_record)
    return queries


def test_backfill_processes_all_slices_in_one_query_regardless_of_trigger_interval(
    spark, rough_dir, tmp_path, started
):
    job = aggregates.SalesRate(spark, str(tmp_path), every="1 hour")
    hourly_df = job.backfill(read_table(spark, rough_dir, "vente"), slices=4)
    assert_matches_sql(hourly_df, streaming.stream_sales_rate, rough_dir)
    (query,) = started
    assert not query.isActive
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 4


def test_externally_stopped_backfill_is_not_marked_finished(
    spark, rough_dir, tmp_path, monkeypatch
):
    job = aggregates.SalesRate(spark, str(tmp_path))
    sales_df = read_table(spark, rough_dir, "vente")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="before its end"
    ):
        patch.setattr(StreamingQuery, "processAllAvailable", StreamingQuery.stop)
        job.backfill(sales_df)
    assert_matches_sql(job.backfill(sales_df), streaming.stream_sales_rate, rough_dir)


def test_stockouts_are_reported_when_there_are_no_sales(spark, tmp_path):
    readings_df = make_df(
        spark, "releve_stock", [reading(1, at(1), 0), reading(2, at(90), 0)]
    )
    job = alerts.SalesAfterStockout(spark, str(tmp_path))
    stockouts_df = job.backfill(readings_df, make_df(spark, "vente", []))
    assert rows_of(stockouts_df, "reading_id", "sales", "units") == [
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_fan_out_restart_completes_publish_without_duplicating_table_rows(
    spark, tmp_path
):
    stream = FileStreamSource(spark, tmp_path, "vente").add(
        sale(1), sale(2, client_id=0)
    )
    (tmp_path / "file").touch()
    failing_job = FanOut(
        spark, str(tmp_path / "job"), FolderBus(spark, str(tmp_path / "file" / "bus"))
    )
    with pytest.raises(StreamingQueryException, match="PublishError"):
        failing_job.start(stream).awaitTermination()
    assert failing_job.table.read().count() == 2

    resumed_job = FanOut(
        spark, str(tmp_path / "job"), FolderBus(spark, str(tmp_path / "bus"))
    )
    copies = rows_of(
        resumed_job.catch_up(stream),
        "sale_id",
        "table_copies",
        "topic_copies",
        "msg_key",
    )
    assert copies == [(1, 1, 1, "1"), (2, 1, 1, "0")]


def test_dropped_sales_are_counted_across_restarts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "vente")
    job = aggregates.SalesRate(spark, str(tmp_path / "job"))
    before_cutoff = at(11, 10, microseconds=-1)
    job.catch_up(
        source.add(
            sale(1, None), sale(2, at(99), received_at=at(9)), sale(3, before_cutoff)
        )
    )
    hourly_df = job.catch_up(
        source.add(
            sale(4, at(10), received_at=before_cutoff),
            sale(5, at(10), received_at=at(11, 10)),
        )
    )
    assert rows_of(hourly_df, "window_start", "sales") == [(at(10), 1), (at(11), 1)]
    assert job.dropped() == 3


def test_visit_includes_sale_at_session_gap_and_watermark_boundaries(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "vente")
    job = aggregates.CustomerVisits(spark, str(tmp_path / "job"))
    batches = [
        [sale(1, at(10)), sale(2, at(10, 40), client_id=2)],
        [sale(3, at(10, 40), client_id=2)],
        [sale(4, at(10, 30), received_at=at(10, 40)), sale(5, at(11, microseconds=1))],
    ]
    for sales in batches:
        assert job.catch_up(source.add(*sales)).collect() == []
    job.finish()
    visits = rows_of(job.read().where("client_id = 1"), "first_sale", "last_sale")
    assert visits == [(at(10), at(10, 30)), (at(11, microseconds=1),) * 2]
    with pytest.raises(RuntimeError, match="finished"):
        job.start(source.stream)


def test_alert_is_emitted_once_watermark_passes_reading(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "releve_stock")
    job = alerts.LowStockAlerts(spark, str(tmp_path / "job"))
    alerts_df = job.catch_up(
        source.add(reading(1, at(-900), 40), reading(2, at(10, 5), 3))
    )
    assert alerts_df.collect() == []
    alerts_df = job.catch_up(
        source.add(
            reading(3, at(10), 9, received_at=at(10, 10)), reading(4, at(10, 16), 2)
        )
    )
    assert rows_of(alerts_df, "reading_id", "previous_level") == [(3, 40)]


def count_updated_state_rows(query):
    query.awaitTermination()
    return sum(
        op.numRowsUpdated
        for progress in query.recentProgress
        for op in progress.stateOperators
    )


def test_single_reading_updates_one_shelf_and_leaves_no_temporary_checkpoints(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "releve_stock")
    job = alerts.LowStockAlerts(spark, f"{tmp_path}/job")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_dirs = set(checkpoint_dir.iterdir())
    readings = [reading(n, at(1), 50, produit_id=n) for n in range(500)]
    job.catch_up(source.add(*readings, reading(500, at(2), 3)))
    assert count_updated_state_rows(job.start(source.add(reading(501, at(3), 40)))) == 1
    assert rows_of(job.levels.history(job.levels.versions()[-1:]), "reading_id") == [
        (500,)
    ]
    assert rows_of(job.read(), "reading_id", "previous_level") == [(500, 50)]
    assert set(checkpoint_dir.iterdir()) == initial_dirs


def test_buffered_sales_are_not_rewritten_while_stock_stream_is_idle(spark, tmp_path):
    stock = FileStreamSource(spark, tmp_path, "releve_stock")
    sales = FileStreamSource(spark, tmp_path, "vente")
    job = alerts.SalesAfterStockout(spark, str(tmp_path / "job"))
    job.catch_up(stock.stream, sales.add(*(sale(n, at(2)) for n in range(100))))
    assert (
        count_updated_state_rows(job.start(stock.stream, sales.add(sale(100, at(50)))))
        == 2
    )
    stock.add(reading(1, at(1), 0), reading(2, at(40), 9))
    stockouts_df = job.catch_up(stock.stream, sales.add(sale(101, at(51))))
    assert rows_of(stockouts_df, "reading_id", "sales") == [(1, 100)]


def test_line_items_after_stockout_use_few_state_rows(spark, tmp_path):
    stock = FileStreamSource(spark, tmp_path, "releve_stock")
    sales = FileStreamSource(spark, tmp_path, "vente")
    job = alerts.SalesAfterStockout(spark, str(tmp_path / "job"))
    basket = [line(n) | {"quantite": 2} for n in range(100)]
    stock.add(reading(1, at(1), 0), reading(1, at(1), 0), reading(2, at(3), 0))
    sales.add(*(sale(n, at(2), details=basket) for n in range(40)))
    assert count_updated_state_rows(job.start(stock.stream, sales.stream)) < 100
    job.finish()
    assert rows_of(job.read(), "reading_id", "sales", "units") == [
        (1, 40, 80),
        (2, 0, 0),
    ]


def test_trending_products_use_few_state_rows_and_count_duplicate_line_items(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "vente")
    job = trending.TrendingProducts(spark, f"{tmp_path}/job")
    basket = [line(n) | {"quantite": 1} for n in [7] * 1_000 + list(range(1_000))]
    assert (
        count_updated_state_rows(job.start(source.add(sale(1, at(2), details=basket))))
        < 100
    )
    job.finish()
    top_df = job.read().where("rank_no <= 2")
    assert (
        rows_of(top_df, "rank_no", "produit_id", "units")
        == [(1, 7, 1_001)] * 4 + [(2, 0, 1)] * 4
    )


def test_interrupted_quarantine_replay_resumes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    sales = [
        sale(1),
        sale(2, mode_paiement="CHEQUE"),
        sale(3, mode_paiement="CHEQUE", client_id=None),
    ]
    bus = FolderBus(spark, str(tmp_path / "bus"))
    job_dir = str(tmp_path / "job")
    bus.publish(SALES.encode(make_df(spark, "vente", sales), "sale_id"))
    Ingest(spark, job_dir, [Route(SALES, "sales", sale_rules())]).catch_up(bus.stream())

    job = Ingest(spark, job_dir, [Route(SALES, "sales", sale_rules(RELAXED_LIMITS))])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.quarantine, "review", lambda triaged_df: 1 / 0)
        job.replay_quarantine()
    job.replay_quarantine()
    expected = [(1, "landed", None), (2, "landed", None), (3, "invalid", "client")]
    assert rows_of(job.read(), "message_id", "status", "reason") == expected


def test_ledger_keeps_same_id_from_different_producers_and_must_reconcile(
    spark, tmp_path
):
    messages_df = SALES.encode(
        make_df(spark, "vente", [sale(1), sale(2, None)]), "sale_id"
    )
    sinks = FolderBus(spark, str(tmp_path / "bus")), str(tmp_path / "ledger")
    for _ in range(2):
        ledger_df = consolidate(
            spark, {"north": messages_df, "south": messages_df}, *sinks
        )
        statuses = rows_of(ledger_df, "message_id", "status")
        assert statuses == [(1, "landed")] * 2 + [(2, "unreadable")] * 2
    with pytest.raises(LedgerReconciliationError):
        consolidate(spark, {"north": messages_df.union(messages_df)}, *sinks)


def test_pipeline_rerun_publishes_and_counts_only_new_tickets(
    spark, rough_dir, tmp_path
):
    tables = generate_dirty_tables()
    bus = FolderBus(spark, str(tmp_path / "bus"))
    initial_dir = write_tables(
        tmp_path / "earlier", **(tables | {"ticket": tables["ticket"][1::2]})
    )
    sinks = (
        FolderDatabase(spark, str(tmp_path / "database")),
        bus,
        str(tmp_path / "chain"),
    )
    run_pipeline(spark, initial_dir, *sinks)
    initial_count = bus.read().count()
    report_df = run_pipeline(spark, rough_dir, *sinks)
    assert_matches_sql(report_df, streaming.retail_end_to_end, rough_dir)
    assert (
        0
        < initial_count
        < bus.read().count()
        == sum(row.sales for row in report_df.collect())
    )


def test_pipeline_resumes_after_unacknowledged_publish(
    spark, rough_dir, tmp_path, monkeypatch
):
    bus = FolderBus(spark, str(tmp_path / "bus"))
    original_publish = FolderBus.publish
    sinks = (
        FolderDatabase(spark, str(tmp_path / "database")),
        bus,
        str(tmp_path / "chain"),
    )

    def publish_without_ack(self, messages_df):
        original_publish(self, messages_df)
        raise PublishError("no answer")

    with monkeypatch.context() as patch, pytest.raises(PublishError):
        patch.setattr(FolderBus, "publish", publish_without_ack)
        run_pipeline(spark, rough_dir, *sinks)
    initial_count = bus.read(SALES.name).count()
    for _ in range(2):
        report_df = run_pipeline(spark, rough_dir, *sinks)
        assert_matches_sql(report_df, streaming.retail_end_to_end, rough_dir)
    assert bus.read(SALES.name).count() == 2 * initial_count


def test_pipeline_publishes_nothing_if_load_fails(spark, rough_dir, tmp_path):
    database = FolderDatabase(spark, str(tmp_path / "database"))
    database.append("camera", read_table(spark, rough_dir, "camera").limit(1))
    bus = FolderBus(spark, str(tmp_path / "bus"))
    with pytest.raises(ValueError, match="already loaded"):
        run_pipeline(spark, rough_dir, database, bus, str(tmp_path / "chain"))
    assert bus.read(SALES.name).collect() == []
