"""Reading from and publishing to a relational database over JDBC."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000", "batchsize": "10000"}

# Environment variables used for credentials that are not set in the options.
_CREDENTIALS = {"user": "FIELDMART_DB_USER", "password": "FIELDMART_DB_PASSWORD"}

# Use several key ranges per read so that partition sizes are nearly equal.
_KEY_RANGES_PER_READ = 8


class _KeyRange(NamedTuple):
    """A range of key values and the number of rows in it."""

    low: int
    high: int
    rows: int


class Database:
    """A JDBC connection. ``options`` are passed to Spark's JDBC source, e.g. user and password.

    Credentials default to ``$FIELDMART_DB_USER`` and ``$FIELDMART_DB_PASSWORD``, which keeps them
    out of the URL and off command lines.

    ``connections`` limits concurrent reads or writes per table. Table names and query text are
    not escaped, so they must come from a trusted caller.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self._spark = spark
        self._url = url
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIALS.items()
            if name in os.environ
        }
        self._options = _OPTIONS | credentials | dict(options or {})
        self._connections = connections

    def read_table(self, table: str, key: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column ``key``.

        Partitions have similar row counts even if the keys are skewed. The first and last ranges
        are unbounded and the first includes null keys, so every row is read exactly once.
        """
        column = self._dialect.quoteIdentifier(key)
        bounds = self._even_cuts(table, column)
        predicates = None
        if bounds:
            predicates = [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                *(
                    f"{column} >= {low} AND {column} < {high}"
                    for low, high in zip(bounds, bounds[1:])
                ),
                f"{column} >= {bounds[-1]}",
            ]
        return self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )

    def read_query(self, query: str, key: str | None = None) -> DataFrame:
        """Push ``query`` down to the database and read its result.

        If ``key`` names an integer column of the result, the read is partitioned on it.
        Otherwise a single connection is used, which is only suitable for small results.
        """
        if key is not None:
            return self.read_table(f"({query}) evaluated", key)
        return self._spark.read.format("jdbc").load(
            url=self._url, query=query, **self._options
        )

    def create_table(self, table: str, df: DataFrame) -> None:
        """Write ``df`` to a new table. Fails if the table already exists."""
        writer = df.write.option("numPartitions", self._connections)
        writer.jdbc(self._url, table, properties=self._options)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace several tables by loading staging tables and swapping them in.

        A task retried after committing inserts duplicate rows, so row counts are validated
        before the swap. The database must support transactional DDL, as PostgreSQL does.
        """
        staging_names = {name: f"{name}_{uuid.uuid4().hex[:12]}" for name in tables}
        try:
            for name, df in tables.items():
                self.create_table(staging_names[name], df)
                loaded_count = self.read_query(
                    f"SELECT COUNT(*) AS n FROM {staging_names[name]}"
                ).first()[0]
                if loaded_count != df.count():
                    raise RuntimeError(
                        f"{name} was not loaded exactly once; publish it again"
                    )
            renames = [
                self._rename(staging, name) for name, staging in staging_names.items()
            ]
            self.execute(*self._drops(list(staging_names)), *renames)
        finally:
            self.execute(*self._drops(list(staging_names.values())))

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _even_cuts(self, table: str, column: str) -> list[int]:
        """Return partition boundaries that give each connection a similar number of rows."""
        aggregates = (
            f"MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS n"
        )
        full_range = _KeyRange(
            *self.read_query(f"SELECT {aggregates} FROM {table}").first()
        )
        target_rows = full_range.rows / self._connections
        pending = [full_range] if full_range.rows else []
        bounds = []
        cumulative_rows = 0
        while pending:
            key_range = pending.pop()
            if (
                key_range.rows > max(target_rows / 2, 1)
                and key_range.low < key_range.high
            ):
                pending += sorted(self._split(table, column, key_range), reverse=True)
                continue
            if cumulative_rows >= target_rows * (len(bounds) + 1):
                bounds.append(key_range.low)
            cumulative_rows += key_range.rows
        return bounds

    def _split(self, table: str, column: str, key_range: _KeyRange) -> list[_KeyRange]:
        """Split a key range into equal-width bins and count their rows in the database."""
        width = (key_range.high - key_range.low) // (
            self._connections * _KEY_RANGES_PER_READ
        ) + 1
        histogram_df = self.read_query(
            f"SELECT MIN(k) AS low, MAX(k) AS high, COUNT(*) AS n"
            f" FROM (SELECT {column} AS k, ({column} - MOD({column}, {width})) AS part"
            f" FROM {table} WHERE {column} BETWEEN {key_range.low} AND {key_range.high}) keyed"
            f" GROUP BY part"
        )
        return [_KeyRange(*row) for row in histogram_df.collect()]

    def _rename(self, table: str, new_name: str) -> str:
        if self._url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {table} TO {new_name}"
        return f"ALTER TABLE {table} RENAME TO {new_name}"

    def _drops(self, tables: list[str]) -> list[str]:
        """Return a DROP TABLE statement for each table in ``tables`` that exists."""
        with self._connect() as connection:
            return [
                f"DROP TABLE {table}"
                for table in tables
                if self._jdbc.JdbcUtils.tableExists(
                    connection, self._table_options(table)
                )
            ]

    @contextmanager
    def _connect(self) -> Iterator:
        """Open a connection via Spark's connection factory, with the same driver and options."""
        factory = self._dialect.createConnectionFactory(self._table_options("unused"))
        connection = factory.apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _table_options(self, table: str):
        options = self._spark._jvm.PythonUtils.toScalaMap(self._options)
        return self._jdbc.JdbcOptionsInWrite(self._url, table, options)

    @property
    def _dialect(self):
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)

    @property
    def _jdbc(self):
        return self._spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
