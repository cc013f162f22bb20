"""Relational database access over JDBC.

Spark's JDBC writer commits each task separately, which would expose partial loads to readers.
Tasks therefore write only to staging tables. The database then copies the rows to the target table
with set-based statements in a single transaction.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardtape.session import is_local, set_utc_timezone
from cardtape.sources import ranges
from cardtape.sources.scratch import cached
from cardtape.sources.tables import create_empty_df

_SETTING_PREFIX = "spark.cardtape.jdbc."

# `numPartitions` limits the number of concurrent connections per read or write.
_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}

# Databases differ on whether case and trailing spaces matter, and some cannot compare long text at
# all. So rows are matched by a hash of their key and ordered by a number, both hex-encoded.
ROW_KEY, ROW_ORDER = "row_key", "row_order"
_HEX_TYPES = {ROW_KEY: "VARCHAR(64)", ROW_ORDER: "VARCHAR(4000)"}

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database connection configured with Spark JDBC options. Timestamps are stored as UTC."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, home: str = "") -> "Database":
        """Connect by `spark.cardtape.jdbc.url`, `.user`, `.password` and any other option.

        A local session without a URL gets Derby, which ships with Spark, inside its own process.
        That opens no port. It is kept under the output folder `home`, or else in memory.
        """
        options = {
            name.removeprefix(_SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_SETTING_PREFIX)
        }
        if "url" not in options and not is_local(spark):
            raise ValueError(
                f"set {_SETTING_PREFIX}url to a database that all executors reach"
            )
        location = f"memory:cardtape_{sha256(home.encode()).hexdigest()[:12]}"
        if home.startswith("file:"):
            location = f"{home.removeprefix('file:')}/database"
        return cls(
            spark,
            {
                **_DEFAULT_OPTIONS,
                "url": f"jdbc:derby:{location};create=true",
                **options,
            },
        )

    @property
    def connections(self) -> int:
        return int(self.options["numPartitions"])

    def quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def query(
        self, text: str, split_by: str | None = None, **read_options: str
    ) -> DataFrame:
        """Run a query in the database's own SQL dialect.

        `split_by` partitions the read on a numeric or temporal column, or on the row key. Its value
        distribution is queried first, so that each task fetches a range with a similar row count.
        The tasks do not share a snapshot, so concurrent writes may be partially visible.
        """
        set_utc_timezone(self.spark)
        predicates = None
        if split_by:
            split_column = (
                self.quote(split_by),
                dict(self.query(text).dtypes)[split_by],
            )
            predicates = ranges.balanced(
                self.query, text, *split_column, self.connections
            )
        options = {**self.options, **read_options, "preferTimestampNTZ": "true"}
        url = options.pop("url")
        table = f"({text}) fetched"
        rows = self.spark.read.jdbc(
            url, table, predicates=predicates, properties=options
        )
        return _cast_columns_of_type(rows, "timestamp_ntz", "timestamp")

    def create_table(self, name: str, schema: str, is_keyed: bool = False) -> None:
        """Create a table if it does not exist. With `is_keyed`, the row key is the primary key."""
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(self._settings(name))
        with closing(self._connect()) as connection:
            if jdbc.JdbcUtils.tableExists(connection, options):
                return
        column_defs, dialect = [], self._dialect()
        empty_df = _cast_columns_of_type(
            create_empty_df(self.spark, schema), "timestamp", "timestamp_ntz"
        )
        for column in empty_df._jdf.schema().fields():
            sql_type = jdbc.JdbcUtils.getJdbcType(
                column.dataType(), dialect
            ).databaseTypeDefinition()
            sql_type = _HEX_TYPES.get(column.name(), sql_type)
            constraint = (
                " NOT NULL PRIMARY KEY" if is_keyed and column.name() == ROW_KEY else ""
            )
            column_defs.append(f"{self.quote(column.name())} {sql_type}{constraint}")
        self.transact(f"CREATE TABLE {name} ({', '.join(column_defs)})")

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator["Staged"]:
        """Yield a staging table that holds each row exactly once, and drop it on exit.

        A task that fails just after committing is retried and inserts duplicates. To detect this,
        the source and staging row counts are compared, and the write is retried on a mismatch.
        """
        set_utc_timezone(self.spark)
        writer_options = {**self.options, "preferTimestampNTZ": "true"}
        with cached(
            _cast_columns_of_type(rows, "timestamp", "timestamp_ntz")
        ) as source_df:
            expected_count = source_df.count()
            for _ in range(_STAGING_ATTEMPTS):
                name = f"staged_{uuid4().hex[:16]}"
                self.create_table(name, source_df.schema.toDDL())
                try:
                    if expected_count:
                        _insert(source_df, name, writer_options)
                    if (actual_count := self.count(name)) == expected_count:
                        yield Staged(self, name, source_df.columns)
                        return
                finally:
                    self.transact(f"DROP TABLE {name}")
        raise RuntimeError(
            f"{actual_count} rows arrived in the database instead of {expected_count}"
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Atomically append rows to a table, creating the table if it is missing."""
        with self.staged(rows) as staged:
            self.create_table(name, rows.schema.toDDL())
            self.transact(staged.insert_into(name))

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Replace a table's rows in one transaction, keeping its grants and indexes."""
        with self.staged(rows) as staged:
            self.create_table(name, rows.schema.toDDL())
            self.transact(f"DELETE FROM {name}", staged.insert_into(name))

    def count(self, table: str, condition: str = "1 = 1") -> int:
        with closing(self._connect()) as connection:
            statement = connection.createStatement()
            result_set = statement.executeQuery(
                f"SELECT count(*) FROM {table} WHERE {condition}"
            )
            result_set.next()
            return result_set.getLong(1)

    def transact(self, *statements: str) -> None:
        """Execute SQL that Spark's writer cannot express, in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _settings(self, table: str):
        return self.spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": table}
        )

    def _connect(self):
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(self._settings("unused"))
        return self._dialect().createConnectionFactory(options).apply(-1)


@dataclass(frozen=True)
class Staged:
    """A staging table, with builders for the standard SQL that loads it into a target table."""

    database: Database
    name: str
    columns: Sequence[str]

    def insert_into(self, table: str) -> str:
        columns = ", ".join(map(self.database.quote, self.columns))
        return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {self.name}"

    def merge_into(
        self, table: str, keep: Sequence[str] = (), touch: Sequence[str] = ()
    ) -> str:
        """Build a MERGE that upserts by row key, updating only target rows with a lower row order.

        Existing rows retain their `keep` columns. The `touch` columns are updated on every match.
        """
        quote = self.database.quote

        def build_assignments(columns: Sequence[str]) -> str:
            return ", ".join(f"{name} = arrived.{name}" for name in map(quote, columns))

        update_columns = [name for name in self.columns if name not in (ROW_KEY, *keep)]
        key = quote(ROW_KEY)
        order = quote(ROW_ORDER)
        quoted_columns = list(map(quote, self.columns))
        clauses = [
            f"MERGE INTO {table} held USING {self.name} arrived ON held.{key} = arrived.{key}",
            f"WHEN MATCHED AND arrived.{order} > held.{order} THEN UPDATE SET {build_assignments(update_columns)}",
            f"WHEN MATCHED THEN UPDATE SET {build_assignments(touch)}" if touch else "",
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_columns)})",
            f"VALUES ({', '.join(f'arrived.{name}' for name in quoted_columns)})",
        ]
        return " ".join(clauses)


def _insert(rows: DataFrame, table: str, options: Mapping[str, str]) -> None:
    rows.write.format("jdbc").options(**options).save(mode="append", dbtable=table)


def _cast_columns_of_type(rows: DataFrame, old_type: str, new_type: str) -> DataFrame:
    columns = [name for name, dtype in rows.dtypes if dtype == old_type]
    return rows.withColumns({name: col(name).cast(new_type) for name in columns})
