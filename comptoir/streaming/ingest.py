"""Exactly-once ingestion of JSON messages into typed tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.domain.events import as_sensor_readings
from comptoir.domain.messages import FOOTFALL, SALES, STOCK, JsonTopic
from comptoir.domain.rules import Limits, footfall_rules, sale_rules, stock_rules
from comptoir.functions.times import day_of
from comptoir.operators.combine import union_all
from comptoir.operators.rules import Rules
from comptoir.operators.skew import skew_join
from comptoir.plans.sales.feed import with_customer_and_store
from comptoir.sources.bus import MESSAGE_ID_COLUMNS, deduplicate_messages
from comptoir.sources.outputs import EventTable
from comptoir.sources.quarantine import (
    LANDED,
    Quarantine,
    filter_valid_messages,
    classify_messages,
)
from comptoir.sources.scratch import cached, new_folder, scope
from comptoir.sources.tables import read_table, read_tables, stream_table
from comptoir.streaming.job import StreamJob

# Validation limits under which most rejected but parseable messages pass.
RELAXED_LIMITS = Limits(
    payment_modes=(*Limits().payment_modes, "CHEQUE"),
    repeated_products=True,
    max_lines=None,
    max_quantity=None,
    max_level=255,
    max_head_count=50,
)


@dataclass(frozen=True)
class Route:
    """Ingestion config for a topic: its target table, validation rules and enrichment."""

    topic: JsonTopic
    table: str
    rules: Rules
    enrich: Callable[[DataFrame], DataFrame] = lambda events: events
    added_columns: Sequence[str] = ()


def sale_route(
    customers: DataFrame, stores: DataFrame, limits: Limits = Limits()
) -> Route:
    """Build the route that validates sales and adds the customer's city and the store's region."""
    return Route(
        SALES,
        "sales",
        sale_rules(limits),
        lambda sales: with_customer_and_store(
            sales, customers, stores, sale_id="message_id"
        ),
        ["client_ville string", "region string"],
    )


def sensor_routes(cameras: DataFrame, limits: Limits = Limits()) -> list[Route]:
    """Build the stock and footfall routes, enriching valid head counts with the camera's store."""
    return [
        Route(STOCK, "stock", STOCK.tag_rule() | stock_rules(limits)),
        Route(
            FOOTFALL,
            "footfall",
            FOOTFALL.tag_rule() | footfall_rules(limits),
            lambda readings: skew_join(
                readings, cameras, "camera_id", spread_by="message_id"
            ),
            ["magasin_id bigint"],
        ),
    ]


class Ingest(StreamJob):
    """Decode and validate messages, write the valid ones to tables and quarantine the rest.

    Tables are partitioned by event date, which is the same for every delivery of a message, so
    writes are idempotent across redeliveries and batch retries. The job is stateless.
    """

    def __init__(
        self, spark: SparkSession, folder: str, routes: Sequence[Route], **options
    ):
        super().__init__(spark, folder, **options)
        self.routes = routes
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self.tables = {route.table: self._table(route) for route in routes}

    def _table(self, route: Route) -> EventTable:
        columns = [
            "producer string, message_id bigint, topic string, received_at timestamp_ntz",
            route.topic.row_schema.toDDL(),
            *route.added_columns,
            "event_date date",
        ]
        path = f"{self.folder}/{route.table}"
        return EventTable(
            self.spark, path, ", ".join(columns), MESSAGE_ID_COLUMNS, ["event_date"]
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        return self._start(messages, self._take)

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        for route in self.routes:
            decoded = route.topic.decode(deduplicate_messages(messages))
            with cached(classify_messages(decoded, route.rules)) as classified:
                self.quarantine.add(classified, route.topic.time_column)
                self._land(route, classified)

    def _land(self, route: Route, classified: DataFrame) -> None:
        events = route.enrich(filter_valid_messages(classified))
        time_column = route.topic.time_column
        self.tables[route.table].append(
            events.withColumn("event_date", day_of(time_column)), time_column
        )

    def replay_quarantine(self) -> None:
        """Revalidate quarantined messages against this job's rules and ingest those that now pass.

        A message leaves the quarantine only after it is written, and writes are idempotent, so an
        interrupted replay is safe to retry. Do not run it concurrently with the streaming query.
        """
        for route in self.routes:
            rejected = self.quarantine.read().drop("status", "reason")
            with scope(), cached(
                classify_messages(route.topic.decode(rejected), route.rules)
            ) as classified:
                self._land(route, classified)
                self.quarantine.review(classified)

    def read(self) -> DataFrame:
        """Return all ingested and quarantined messages with their ``status``."""
        ingested = (
            as_sensor_readings(table.read()).withColumn("status", F.lit(LANDED))
            for table in self.tables.values()
        )
        return union_all([*ingested, self.quarantine.read()])


def stream_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, validate and enrich the stream of sale messages, writing each exactly once."""
    route = sale_route(*read_tables(spark, data_dir, "client", "magasin"))
    job = Ingest(spark, new_folder(spark, "sales"), [route])
    return job.catch_up(stream_table(spark, data_dir, "bus_message")).select(
        "message_id",
        "status",
        "client_id",
        "magasin_id",
        "date_achat",
        "montant_total",
        "mode_paiement",
        "client_ville",
        "region",
    )


def stream_ingest_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate the stock and footfall message streams and write each to its table."""
    routes = sensor_routes(read_table(spark, data_dir, "camera"))
    job = Ingest(spark, new_folder(spark, "sensors"), routes)
    return job.catch_up(stream_table(spark, data_dir, "bus_message")).select(
        "message_id",
        "topic",
        "status",
        "device_id",
        "magasin_id",
        "produit_id",
        "reading_value",
        "event_time",
    )


def _plain_routes(limits: Limits) -> list[Route]:
    return [
        Route(SALES, "sales", sale_rules(limits)),
        Route(STOCK, "stock", STOCK.tag_rule() | stock_rules(limits)),
        Route(FOOTFALL, "footfall", FOOTFALL.tag_rule() | footfall_rules(limits)),
    ]


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = RELAXED_LIMITS,
    replays: int = 2,
) -> DataFrame:
    """Ingest the JSON topics, then replay the quarantine with relaxed validation limits.

    Return the final status of each message that was initially rejected.
    """
    folder = new_folder(spark, "replay")
    messages = stream_table(spark, data_dir, "bus_message")
    Ingest(spark, folder, _plain_routes(Limits())).start(messages).awaitTermination()
    job = Ingest(spark, folder, _plain_routes(limits))
    for _ in range(replays):
        job.replay_quarantine()

    join_keys = [*MESSAGE_ID_COLUMNS, "topic"]
    ingested = union_all(
        as_sensor_readings(table.read()) for table in job.tables.values()
    )
    summary = ingested.groupBy(join_keys).agg(
        F.count("*").alias("landed_copies"),
        F.max(F.coalesce("date_achat", "event_time")).alias("event_time"),
        *(F.max(name).alias(name) for name in ("montant_total", "reading_value")),
    )
    status = F.when(F.col("status") == LANDED, "recovered").otherwise(F.col("status"))
    rejected = job.quarantine.history().select(*join_keys, status.alias("status"))
    return (
        rejected.join(summary, join_keys, "left")
        .fillna(0, "landed_copies")
        .drop("producer")
    )
