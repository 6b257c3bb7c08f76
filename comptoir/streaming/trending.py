"""Rank the best-selling products of the last 24 hours, refreshed several times a day."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null, explode_sale_lines
from comptoir.functions.times import from_instant
from comptoir.operators.ranking import top_n_per_key
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import read_table
from comptoir.streaming.bundles import bundles_by_window, unbundle_events
from comptoir.streaming.job import is_on_time
from comptoir.streaming.windowed_job import WindowedJob

WINDOW = timedelta(hours=24)
SLIDE_INTERVAL = timedelta(hours=6)
RANKED_PRODUCTS = 10


class TrendingProducts(WindowedJob):
    """Ranks the top products by units sold in each sliding window once the window closes."""

    RESULT_SCHEMA = (
        "window_start timestamp_ntz, rank_no int, produit_id bigint, units bigint"
    )

    def windows(self, sales: DataFrame) -> DataFrame:
        sale_lines = explode_sale_lines(
            sales.where(is_on_time("date_achat")), "produit_id", "quantite"
        )
        valid_lines = filter_not_null(sale_lines, "produit_id").where(
            F.col("quantite") > 0
        )
        events = valid_lines.selectExpr(
            "produit_id", "quantite", "date_achat AS _time", "true AS _kept"
        )
        return bundles_by_window([events], WINDOW, SLIDE_INTERVAL)

    def write_closed(self, windows: DataFrame, version: int) -> None:
        window_start = from_instant("window.start").alias("window_start")
        grouped_lines = unbundle_events(windows).groupBy(window_start, "produit_id")
        units_sold = grouped_lines.agg(
            F.sum(F.col("quantite") * F.col("count")).alias("units")
        )
        order_by = [F.desc("units"), "produit_id"]
        self.table.commit(
            top_n_per_key(units_sold, ["window_start"], order_by, RANKED_PRODUCTS),
            version,
        )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and rank the top ten products per 24-hour window, sliding every six hours."""
    sales = read_table(spark, data_dir, "vente").select(
        "date_achat", "details", "received_at"
    )
    return TrendingProducts(spark, new_folder(spark, "trending")).backfill(sales)
