"""Publish and read tables in a SQL database over JDBC.

Each task inserts its rows in its own transaction, so a table is incomplete during a load and stays incomplete if the
load fails. Rows are therefore loaded into a staging table, which then replaces the published table in a single
transaction that can span several tables. Readers see either the old rows or the new rows, never an empty table.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from platterlake.errors import InputError, MissingInputError
from platterlake.sources import storage
from platterlake.sources.layouts import TableLayout, conform_to_layout

JDBC_CONF_PREFIX = "spark.platterlake.jdbc"

# Swap statements for databases without transactional DDL. The target table keeps its existing definition.
SWAP_ROWS_SQL = (
    "DELETE FROM {table}",
    "INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
)

_MAX_INSERT_ATTEMPTS = 3
# The default table rename statement, and overrides keyed by the dialect name in the JDBC URL.
_DEFAULT_RENAME_SQL = "ALTER TABLE {staging} RENAME TO {table}"
_RENAME_SQL_BY_DIALECT = {
    "db2": "RENAME TABLE {staging} TO {table}",
    "derby": "RENAME TABLE {staging} TO {table}",
    "sqlserver": "EXEC sp_rename '{staging}', '{table}'",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and table creation options.

    ``options`` are passed through to Spark's JDBC source, for example ``driver``.
    ``table_options`` is appended to ``CREATE TABLE`` with ``{sort_key}`` substituted, for databases that
    store tables sorted: ``ENGINE = MergeTree ORDER BY ({sort_key})``.

    If the database supports transactional DDL, the swap drops the old table and renames the staging table; otherwise
    it runs ``SWAP_ROWS_SQL``. Set ``swap`` to override the statements, for example for a database without transactions:
    ``EXCHANGE TABLES {table} AND {staging}``.
    """

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: str = ""
    text_type: str = "VARCHAR(255)"
    batch_size: int = 10_000
    max_connections: int = 4
    swap: Sequence[str] = ()

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Use the database at the session's ``spark.platterlake.jdbc.url``, falling back to a new in-memory one.

        Credentials come from ``spark.platterlake.jdbc.user`` and ``spark.platterlake.jdbc.password``. The in-memory
        database runs inside the driver process, so the URL is required unless the session is in local mode.
        """
        url, user, password = (
            spark.conf.get(f"{JDBC_CONF_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        )
        if url:
            return cls(spark, url, user, password)
        if not storage.is_local(spark):
            raise InputError(
                f"Set {JDBC_CONF_PREFIX}.url to a database that every executor can reach"
            )
        return cls(
            spark, f"jdbc:derby:memory:platterlake_{uuid.uuid4().hex};create=true"
        )

    def publish(self, layout: TableLayout, df: DataFrame) -> None:
        """Recreate a table from its declared schema and bulk insert the rows in sort key order.

        On failure the old table is preserved. Retrying is safe and overwrites any leftover staging table.
        """
        self.publish_together({layout: df})

    def publish_together(self, tables: Mapping[TableLayout, DataFrame]) -> None:
        """Publish several tables atomically: load every staging table, then swap them all in one transaction."""
        for layout, df in tables.items():
            self._load(layout, df, _staging(layout))
        is_new = {layout: self._table(layout.name) is None for layout in tables}
        with self._transaction() as connection:
            for layout in tables:
                for statement in self._swap_statements(
                    connection, layout, is_new[layout]
                ):
                    connection.createStatement().executeUpdate(statement)

    def read(self, layout: TableLayout) -> DataFrame:
        """Read a published table, selecting its declared columns and casting them to their declared types."""
        if (table := self._table(layout.name)) is None:
            raise MissingInputError(
                f"{layout.name} has not been published in the database"
            )
        return table.select(
            *(table[c.name].cast(c.dataType).alias(c.name) for c in layout.schema)
        )

    def _swap_statements(
        self, connection: JavaObject, layout: TableLayout, is_new: bool
    ) -> list[str]:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        columns = ", ".join(
            dialect.quoteIdentifier(name) for name in layout.schema.names
        )
        rename_sql = _RENAME_SQL_BY_DIALECT.get(
            self.url.split(":")[1], _DEFAULT_RENAME_SQL
        )
        if is_new:
            statements = [rename_sql]
        elif (
            self.swap
            or not connection.getMetaData().supportsDataDefinitionAndDataManipulationTransactions()
        ):
            statements = [*(self.swap or SWAP_ROWS_SQL), "DROP TABLE {staging}"]
        else:
            statements = ["DROP TABLE {table}", rename_sql]
        return [
            sql.format(table=layout.name, staging=_staging(layout), columns=columns)
            for sql in statements
        ]

    def _load(self, layout: TableLayout, df: DataFrame, staging_table: str) -> None:
        """Load the staging table, retrying on a row count mismatch: a task rerun after its commit inserts duplicates."""
        options = {
            **self._connection(staging_table),
            "batchsize": self.batch_size,
            "numPartitions": self.max_connections,
            "createTableOptions": self.table_options.format(
                sort_key=", ".join(layout.sort_by)
            ),
        }
        if text_columns := [
            c.name for c in layout.schema if c.dataType == StringType()
        ]:
            options["createTableColumnTypes"] = ", ".join(
                f"`{name}` {self.text_type}" for name in text_columns
            )
        with storage.scratch_folder(self.spark, "publish") as scratch_dir:
            conformed = storage.materialize(
                conform_to_layout(df, layout), f"{scratch_dir}/rows"
            )
            expected_count = conformed.count()
            for _ in range(_MAX_INSERT_ATTEMPTS):
                conformed.orderBy(*layout.sort_by).write.format("jdbc").mode(
                    "overwrite"
                ).options(**options).save()
                if (
                    actual_count := self._table(staging_table).count()
                ) == expected_count:
                    return
        raise RuntimeError(
            f"{staging_table} holds {actual_count} rows after {expected_count} were inserted"
        )

    def _table(self, name: str) -> DataFrame | None:
        try:
            return (
                self.spark.read.format("jdbc")
                .options(**self._connection(name), fetchsize=self.batch_size)
                .load()
            )
        except (AnalysisException, Py4JJavaError) as error:
            if _is_missing_table_error(error):
                return None
            raise

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a connection from Spark's JDBC connection factory, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        settings = {
            name: str(value) for name, value in self._connection("none").items()
        }
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            supports_transactions = connection.getMetaData().supportsTransactions()
            connection.setAutoCommit(not supports_transactions)
            try:
                yield connection
            except BaseException:
                if supports_transactions:
                    connection.rollback()
                raise
            if supports_transactions:
                connection.commit()
        finally:
            connection.close()

    def _connection(self, table: str) -> dict[str, str]:
        credentials = {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value is not None
        }
        return {**self.options, **credentials, "url": self.url, "dbtable": table}


def _staging(layout: TableLayout) -> str:
    return f"{layout.name}_staging"


def _is_missing_table_error(error: AnalysisException | Py4JJavaError) -> bool:
    """Return whether the error indicates a missing table (SQLSTATE class 42) rather than a connection failure."""
    if isinstance(error, AnalysisException):
        return (error.getSqlState() or "").startswith("42")
    return "SQLSyntaxErrorException" in str(error) or "does not exist" in str(error)
