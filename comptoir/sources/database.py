"""Database table access over JDBC, or through a directory of Parquet tables with the same API."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from comptoir.operators.ordered import with_row_number
from comptoir.operators.skew import skew_join
from comptoir.session import is_local_mode
from comptoir.sources import files
from comptoir.sources.scan_ranges import (
    Range,
    split_condition,
    range_conditions,
    row_hash,
)
from comptoir.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_folder,
    scope,
)

log = logging.getLogger(__name__)

CONNECTIONS = 8
STAGING_ATTEMPTS = 3
# Column that preserves a row's original ID in tables with database-generated IDs.
SOURCE_ID = "source_id"


class Database(ABC):
    """Base class for reading and writing named tables."""

    @abstractmethod
    def tables(self) -> list[str]:
        """Return the names of all user tables."""

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self.tables()

    @abstractmethod
    def read(
        self, table: str, schema: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Read a table in parallel, with predicate pushdown and column pruning.

        If ``schema`` is omitted, the database schema is used. The scan is range-partitioned across
        connections on the integer column ``partition_by``, which defaults to the table's first
        integer column, if any.
        """

    @abstractmethod
    def count(self, table: str) -> int:
        """Return a table's row count without fetching its rows."""

    @abstractmethod
    def _add(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to multiple tables, in order, in a single commit."""

    @abstractmethod
    def _add_generating_ids(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows keyed by ``SOURCE_ID`` in a single commit, generating their IDs."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. Not idempotent."""
        self._add({table: df})

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically load missing or empty tables. Parent tables must be listed first."""
        self._require_empty(tables)
        self._add(tables)

    def load_generating_ids(self, tables: Mapping[str, DataFrame]) -> None:
        """Like :meth:`load`, but the database generates the key ``X_id`` of each table ``X``.

        The original ID is kept as ``SOURCE_ID``. A column named after another table's ID is treated
        as a foreign key and remapped to the parent row's generated ID, or null if there is no match.
        """
        self._require_empty(tables)
        self._add_generating_ids(
            {
                name: df.withColumnRenamed(f"{name}_id", SOURCE_ID)
                for name, df in tables.items()
            }
        )

    def _require_empty(self, tables: Mapping[str, DataFrame]) -> None:
        if non_empty := [
            table for table in self.tables() if table in tables and self.count(table)
        ]:
            raise ValueError(f"already loaded: {', '.join(non_empty)}")


def _parent_tables(df: DataFrame, tables: Mapping[str, DataFrame]) -> list[str]:
    return [name for name in tables if f"{name}_id" in df.columns]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class JdbcDatabase(Database):
    """A SQL database with transactional DDL, such as PostgreSQL or Derby.

    Spark commits JDBC writes per task, so a task retried after its commit writes duplicates. Rows
    are therefore first written in parallel to a staging table. Once its row count is validated, a
    single transaction copies them to the target, or renames the staging table to the target.

    ``properties`` are passed to the JDBC connection, with ``driver`` naming the driver class. Reads
    and writes use at most ``connections`` connections per table, and a scan opens one for every
    ``rows_per_connection`` rows.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS
    rows_per_connection: int = 50_000

    def tables(self) -> list[str]:
        with closing(self._connect()) as connection:
            result = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            rows = (
                [result.getString(column) for column in ("TABLE_NAME", "TABLE_TYPE")]
                for _ in iter(result.next, False)
            )
            return sorted(
                name for name, kind in rows if kind in ("TABLE", "BASE TABLE")
            )

    def read(
        self, table: str, schema: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        df = self.spark.read.jdbc(
            self.url, _quote_identifier(table), properties=properties
        )
        if predicates := self._scan_conditions(table, df.schema, partition_by):
            df = self.spark.read.jdbc(
                self.url,
                _quote_identifier(table),
                predicates=predicates,
                properties=properties,
            )
        fields = StructType.fromDDL(schema) if schema else []
        return (
            df.select(*(df[f.name].cast(f.dataType) for f in fields)) if schema else df
        )

    def _scan_conditions(
        self, table: str, schema: StructType, column: str | None
    ) -> list[str]:
        int_cols = [f.name for f in schema if isinstance(f.dataType, IntegralType)]
        if column is not None and column not in int_cols:
            raise ValueError(f"{table} has no integer column {column}")
        row_count = self.count(table)
        connections = min(self.connections, row_count // self.rows_per_connection)
        if connections <= 1:
            return []
        string_cols = (
            _quote_identifier(f.name)
            for f in schema
            if isinstance(f.dataType, StringType)
        )
        hash_expr = row_hash(
            [*map(_quote_identifier, int_cols), *(f"LENGTH({c})" for c in string_cols)]
        )
        if not int_cols:
            return split_condition("1 = 1", connections, hash_expr)
        key = _quote_identifier(column or int_cols[0])

        def query_stats(condition: str) -> Range:
            return Range(
                *self._numbers(f"COUNT(*), MIN({key}), MAX({key})", table, condition)
            )

        return range_conditions(key, row_count, connections, query_stats, hash_expr)

    def count(self, table: str) -> int:
        return self._numbers("COUNT(*)", table)[0]

    @contextmanager
    def _select(self, columns: str, table: str, condition: str) -> Iterator:
        with closing(self._connect()) as connection:
            query = (
                f"SELECT {columns} FROM {_quote_identifier(table)} WHERE {condition}"
            )
            yield connection.createStatement().executeQuery(query)

    def _numbers(
        self, aggregates: str, table: str, condition: str = "1 = 1"
    ) -> list[int]:
        with self._select(aggregates, table, condition) as result:
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _generated_columns(self, table: str) -> list[str]:
        with self._select("*", table, "1 = 0") as result:
            metadata = result.getMetaData()
            indices = range(1, metadata.getColumnCount() + 1)
            return [
                metadata.getColumnName(i)
                for i in indices
                if metadata.isAutoIncrement(i)
            ]

    def _add(self, tables: Mapping[str, DataFrame]) -> None:
        with self._staged(tables) as staging:
            batches = (
                self._move(staging[name], name, df.columns)
                for name, df in tables.items()
            )
            self.execute(*(statement for batch in batches for statement in batch))

    def _add_generating_ids(self, tables: Mapping[str, DataFrame]) -> None:
        with self._staged(tables) as staging:
            statements = []
            source_id = _quote_identifier(SOURCE_ID)
            for table, df in tables.items():
                if not self.has_table(table):
                    statements.append(self._identity_table(table, df))
                select_exprs = {
                    name: f"s.{name}" for name in map(_quote_identifier, df.columns)
                }
                source = f"{_quote_identifier(staging[table])} s"
                for name in _parent_tables(df, tables):
                    parent, key = _quote_identifier(name), _quote_identifier(
                        f"{name}_id"
                    )
                    select_exprs[key] = f"{parent}.{key}"
                    source += f" LEFT JOIN {parent} ON {parent}.{source_id} = s.{key}"
                target = f"{_quote_identifier(table)} ({', '.join(select_exprs)})"
                statements.append(
                    f"INSERT INTO {target} SELECT {', '.join(select_exprs.values())} FROM {source}"
                )
            self.execute(*statements)

    def _identity_table(self, table: str, df: DataFrame) -> str:
        sql = self.spark._jvm.org.apache.spark.sql
        dialect = sql.jdbc.JdbcDialects.get(self.url)
        jdbc_utils = sql.execution.datasources.jdbc.JdbcUtils
        columns = [
            f"{_quote_identifier(f'{table}_id')} BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY"
        ]
        for column in df._jdf.schema().fields():
            sql_type = jdbc_utils.getJdbcType(
                column.dataType(), dialect
            ).databaseTypeDefinition()
            columns.append(f"{_quote_identifier(column.name())} {sql_type}")
        return f"CREATE TABLE {_quote_identifier(table)} ({', '.join(columns)})"

    def execute(self, *statements: str) -> None:
        """Run SQL statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        # Use Spark's connection factory because it also finds JDBC drivers passed with --jars.
        sql = self.spark._jvm.org.apache.spark.sql
        properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        return (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def _move(self, staging: str, table: str, columns: list[str]) -> list[str]:
        """Build the SQL statements that move staged rows into the target table."""
        source = _quote_identifier(staging)
        target = _quote_identifier(table)
        names = ", ".join(map(_quote_identifier, columns))
        if not self.has_table(table):
            if self.url.startswith("jdbc:derby:"):
                return [f"RENAME TABLE {source} TO {target}"]
            return [f"ALTER TABLE {source} RENAME TO {target}"]
        statements = [f"INSERT INTO {target} ({names}) SELECT {names} FROM {source}"]
        # Explicit IDs don't advance the identity sequence, so restart it to avoid later collisions.
        for column in map(
            _quote_identifier, set(columns).intersection(self._generated_columns(table))
        ):
            new_max, old_max = (
                self._numbers(f"MAX({column})", t)[0] for t in (staging, table)
            )
            if new_max > old_max:
                statements.append(
                    f"ALTER TABLE {target} ALTER COLUMN {column} RESTART WITH {new_max + 1}"
                )
        return statements

    def _write(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, _quote_identifier(table), "append", dict(self.properties))

    @contextmanager
    def _staged(self, tables: Mapping[str, DataFrame]) -> Iterator[dict[str, str]]:
        """Stage each row exactly once, yield the staging tables by target, and drop them on exit."""
        created = []

        @scope()
        def stage(source_df: DataFrame) -> str:
            # Materialize first so the rows are computed once, at full cluster parallelism,
            # regardless of the connection limit or the number of retries.
            df, metrics = materialize_with_metrics(source_df, size=F.count("*"))
            for _ in range(STAGING_ATTEMPTS):
                created.append(staging := f"staging_{uuid.uuid4().hex}")
                self._write(staging, df)
                if self.count(staging) == metrics["size"]:
                    return staging
                log.warning("a retried task wrote its rows twice; staging them again")
            raise RuntimeError(
                f"could not stage each row once in {STAGING_ATTEMPTS} attempts"
            )

        try:
            with ThreadPoolExecutor() as pool:
                # Each thread needs its own copy of the Spark local properties.
                futures = {
                    name: pool.submit(inheritable_thread_target(self.spark)(stage), df)
                    for name, df in tables.items()
                }
            yield {name: future.result() for name, future in futures.items()}
        finally:
            self.execute(
                *(
                    f"DROP TABLE {_quote_identifier(name)}"
                    for name in self.tables()
                    if name in created
                )
            )


@dataclass(frozen=True)
class FolderDatabase(Database):
    """A database backed by Parquet tables at ``<path>/group=<id>/<table>``.

    Tables written together share a group directory, which is committed with a single rename.
    """

    spark: SparkSession = field(repr=False)
    path: str

    def _folders(self, table: str) -> list[str]:
        groups = files.partition_values(self.spark, self.path, "group")
        folders = (f"{self.path}/group={group}/{table}" for group in groups)
        return [folder for folder in folders if files.exists(self.spark, folder)]

    def _require_folders(self, table: str) -> list[str]:
        folders = self._folders(table)
        if not folders:
            raise LookupError(f"{self.path} has no table {table}")
        return folders

    def _add(self, tables: Mapping[str, DataFrame]) -> None:
        group = uuid.uuid4().hex
        for table, df in tables.items():
            df.write.parquet(f"{self.path}/_drafts/{group}/{table}")
        files.move(
            self.spark, f"{self.path}/_drafts/{group}", f"{self.path}/group={group}"
        )

    def _add_generating_ids(self, tables: Mapping[str, DataFrame]) -> None:
        tables_with_ids = {}
        for table, df in tables.items():
            df = with_row_number(df, [SOURCE_ID], f"{table}_id")
            for parent in _parent_tables(df, tables_with_ids):
                key = f"{parent}_id"
                id_map_df = (
                    tables_with_ids[parent].select(SOURCE_ID, key).toDF(key, "_new")
                )
                df = skew_join(df, id_map_df, key, spread_by=SOURCE_ID)
                df = df.drop(key).withColumnRenamed("_new", key)
            tables_with_ids[table] = materialize(df)
        self._add(tables_with_ids)

    def tables(self) -> list[str]:
        groups = files.partition_values(self.spark, self.path, "group")
        listings = (
            files.list_names(self.spark, f"{self.path}/group={group}")
            for group in groups
        )
        return sorted(set().union(*listings))

    def read(
        self, table: str, schema: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        return self.spark.read.load(self._require_folders(table), "parquet", schema)

    def count(self, table: str) -> int:
        return self.read(table).count()


def open_database(
    spark: SparkSession,
    url_or_path: str,
    properties: Mapping[str, str] | None = None,
    connections: int = CONNECTIONS,
) -> Database:
    """Return a :class:`JdbcDatabase` for a ``jdbc:`` URL, otherwise a :class:`FolderDatabase`."""
    if url_or_path.startswith("jdbc:"):
        return JdbcDatabase(spark, url_or_path, properties or {}, connections)
    return FolderDatabase(spark, url_or_path)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty temporary database. Materialize any results needed after the ``with`` block.

    Local mode uses the embedded Derby that ships with Spark. Cluster executors cannot reach an
    embedded database, so a directory on shared storage is used there instead.
    """
    if not is_local_mode(spark):
        yield FolderDatabase(spark, new_folder(spark, "database"))
        return
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:comptoir_{uuid.uuid4().hex}"
    JdbcDatabase(spark, f"{url};create=true").execute()
    try:
        yield JdbcDatabase(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            JdbcDatabase(spark, f"{url};drop=true").execute()
