"""Full database export to files, and column profiling of the exported tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from comptoir.operators.combine import union_tagged
from comptoir.sources.database import Database, scratch_database
from comptoir.sources.scratch import new_folder, write_table
from comptoir.sources.tables import REFERENCE_TABLES, read_table

TYPE_CATEGORIES = {
    IntegralType: "integer",
    DecimalType: "decimal",
    StringType: "text",
    DateType: "date",
    TimestampNTZType | TimestampType: "timestamp",
}


def export_tables(database: Database, output_dir: str) -> dict[str, DataFrame]:
    """Export each table to a new ``<output_dir>/<table>``, verify its row count and return it."""
    exports = {}
    for table in database.tables():
        exports[table] = write_table(database.read(table), f"{output_dir}/{table}")
        if (exported_count := exports[table].count()) != (
            source_count := database.count(table)
        ):
            raise RuntimeError(
                f"{table} has {source_count} rows, but {exported_count} were copied"
            )
    return exports


def _column_profile(column: Column, field: StructField) -> Column:
    matches = (
        name
        for types, name in TYPE_CATEGORIES.items()
        if isinstance(field.dataType, types)
    )
    category = next(matches, field.dataType.typeName())

    def format_value(value: Column) -> Column:
        if category != "timestamp":
            return value.cast("string")
        whole, fraction = (
            F.split_part(value.cast("string"), F.lit("."), F.lit(n)) for n in (1, 2)
        )
        return F.concat(
            F.translate(whole, " ", "T"), F.lit("."), F.rpad(fraction, 6, "0")
        )

    return F.struct(
        F.lit(field.name.lower()).alias("column_name"),
        F.lit(category).alias("kind"),
        F.count("*").alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        F.count_distinct(column).alias("distinct_values"),
        format_value(F.min(column)).alias("min_value"),
        format_value(F.max(column)).alias("max_value"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's type category, exact counts, min and max in one pass per table."""
    profiles = {}
    for name, df in tables.items():
        columns = (
            _column_profile(df[index], field) for index, field in enumerate(df.schema)
        )
        profiles[name.lower()] = df.agg(F.array(*columns).alias("all")).select(
            F.inline("all")
        )
    return union_tagged("table_name", profiles)


def export_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six tables into a database, export it using schema discovery and profile the files."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (*REFERENCE_TABLES, "contact")
    }
    with scratch_database(spark) as database:
        database.load(
            {name: df.select(sorted(df.columns)) for name, df in tables.items()}
        )
        return profile_columns(export_tables(database, new_folder(spark, "export")))
