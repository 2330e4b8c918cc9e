"""Read and write relational database tables over JDBC.

The connection is configured through the Spark session:

    spark.wattledger.jdbc.url           for example jdbc:mariadb://host/energy
    spark.wattledger.jdbc.user
    spark.wattledger.jdbc.password
    spark.wattledger.jdbc.connections   maximum concurrent connections (default: 8)
    spark.wattledger.jdbc.table.<name>  database table for store table <name> (default: <name>)

Writes have two steps: executors load a temporary staging table in parallel, then a single
transaction applies the rows to the target. An interrupted write therefore leaves the target
unchanged, and a task that is retried after committing does not create duplicates.

Wall-clock times are stored in native datetime columns, but are transferred as text and converted by
the database. A JDBC timestamp would pass through the JVM's default time zone, which shifts times
that fall in a DST gap.
"""

import os
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
)
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wattledger.session import is_local_mode
from wattledger.sources.folders import materialize

CONFIG_PREFIX = "spark.wattledger.jdbc"
INSERT, UPDATE, DELETE = 1, 2, 3

# SQLSTATE prefixes: connection failure, authentication failure, and Derby's "database not found".
_CONNECTION_ERROR_SQL_STATES = ("08", "28", "XJ004")


@dataclass(frozen=True)
class _Dialect:
    """SQL templates for quoting identifiers and converting timestamps to and from text."""

    quoted: str = '"{0}"'
    to_text: str = "CAST({0} AS VARCHAR(32))"
    from_text: str = "CAST({0} AS TIMESTAMP)"


# Derby's casts also use the JVM time zone, but its date-part functions do not. A timestamp built
# from parts cannot have fractional seconds, so Derby rejects them within that zone's DST gap.
_DERBY = _Dialect(
    to_text="SUBSTR(CHAR(10000 + YEAR({0})), 2, 4) || '-' || TRIM(CHAR(MONTH({0}))) || '-'"
    " || TRIM(CHAR(DAY({0}))) || ' ' || TRIM(CHAR(HOUR({0}))) || ':' || TRIM(CHAR(MINUTE({0})))"
    " || SUBSTR(CAST({0} AS VARCHAR(32)), 17)",
    from_text="CASE WHEN SUBSTR(CHAR(TIMESTAMP({0})), 1, 19) = SUBSTR({0}, 1, 19)"
    " THEN TIMESTAMP({0}) ELSE TIMESTAMP(DATE(SUBSTR({0}, 1, 10)), TIME(SUBSTR({0}, 12))) END",
)
_MYSQL = _Dialect("`{0}`", "CAST({0} AS CHAR)", "CAST({0} AS DATETIME(6))")
_SQLITE = _Dialect(from_text="{0}")
_DIALECTS = {"derby": _DERBY, "mariadb": _MYSQL, "mysql": _MYSQL, "sqlite": _SQLITE}

# Placeholder for null strings and timestamps in the staging table.
_PLACEHOLDER_TIMESTAMP = "2000-01-01 00:00:00"


@dataclass(frozen=True)
class Database:
    """A JDBC database that all executors can connect to."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build a Database from the session config, or return None if no URL is set."""
        url, user, password = (
            spark.conf.get(f"{CONFIG_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        )
        connections = int(
            spark.conf.get(f"{CONFIG_PREFIX}.connections", str(cls.connections))
        )
        return cls(spark, url, user, password, connections) if url else None

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database. Only supported in local mode."""
        if not is_local_mode(spark):
            raise ConnectionError(
                f"executors need a database they can share; set {CONFIG_PREFIX}.url"
            )
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def name_of(self, table: str) -> str:
        """Return the database table name for a store table."""
        return self.spark.conf.get(f"{CONFIG_PREFIX}.table.{table}", table)

    def create_table(
        self, table: str, df: DataFrame, required: Collection[str] = ()
    ) -> None:
        """Write `df` to a new table whose `required` columns are NOT NULL."""
        null_checks = {column: _raise_on_null(df.schema[column]) for column in required}
        validated_df = df.withColumns(null_checks)
        self._save(validated_df.limit(0), table)
        self._fill(table, validated_df)

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's rows without dropping it, creating the table if it does not exist."""
        self._save(df.limit(0), table, mode="ignore")
        self._fill(table, df)

    def change_rows(
        self, table: str, df: DataFrame, key: str, update_columns: list[str]
    ) -> None:
        """Merge changes by `key`, applying each row's `action`: INSERT, UPDATE or DELETE."""
        action, key = self._quoted("action"), self._quoted(key)
        with self._staged(df) as staging:
            # A row may have been staged twice; MAX reduces the duplicates to a single value.
            assignments = ", ".join(
                f"{c} = (SELECT MAX(s.{c}) FROM {staging} s WHERE s.{key} = {table}.{key})"
                for c in map(self._quoted, update_columns)
            )
            predicate = f"{key} IN (SELECT {key} FROM {staging} WHERE {action} = {{}})"
            self._execute(f"CREATE INDEX {staging}_key ON {staging} ({key})")
            self._execute(
                f"DELETE FROM {table} WHERE {predicate.format(DELETE)}",
                f"UPDATE {table} SET {assignments} WHERE {predicate.format(UPDATE)}",
                self._insertion(
                    table, df.drop("action"), f"{staging} WHERE {action} = {INSERT}"
                ),
            )

    def count_rows(self, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        return self._load(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]

    def read_table(self, table: str, schema: StructType, key: str) -> DataFrame:
        """Read the columns in `schema` in parallel, range-partitioned on the integer `key`."""
        db_columns = {
            column.name.lower(): column for column in self._load(table).schema
        }
        if missing := [name for name in schema.names if name.lower() not in db_columns]:
            raise ValueError(f"the table {table} has no column {missing[0]}")

        def column_sql(name: str) -> str:
            column = db_columns[name.lower()]
            is_time = isinstance(column.dataType, TimestampType | TimestampNTZType)
            return (self._dialect.to_text if is_time else "{0}").format(
                self._quoted(column.name)
            )

        bounds = f"SELECT MIN({column_sql(key)}) AS low, MAX({column_sql(key)}) AS high FROM {table}"
        lower_bound, upper_bound = self._load(f"({bounds}) bounds").first()
        select_list = ", ".join(
            f"{column_sql(c)} AS {self._quoted(c)}" for c in schema.names
        )
        df = self._load(
            f"(SELECT {select_list} FROM {table}) wanted",
            partitionColumn=key,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
            fetchsize=10_000,
        )
        return df.select(*[col(column.name).cast(column.dataType) for column in schema])

    def _fill(self, table: str, df: DataFrame) -> None:
        with self._staged(df) as staging:
            self._execute(f"DELETE FROM {table}", self._insertion(table, df, staging))

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load `df` into a new staging table, yield the table name and drop the table on exit.

        Each row gets a `serial` that is stable across task retries. String and timestamp columns
        get a null flag, because Derby rejects the JDBC type that Spark uses for null strings.
        """
        staging = f"wattledger_{uuid.uuid4().hex}"
        text_cols = [
            column.name for column in df.schema if _is_transferred_as_text(column)
        ]
        null_flags = {f"{c}_is_null": col(c).isNull().cast("int") for c in text_cols}
        as_text = {
            c: coalesce(col(c).cast("string"), lit(_PLACEHOLDER_TIMESTAMP))
            for c in text_cols
        }
        serial = {"serial": monotonically_increasing_id()}
        df = materialize(df.withColumns(as_text | null_flags | serial))

        widths = (
            df.select([F.max(octet_length(c)) for c in text_cols]).first()
            if text_cols
            else []
        )
        types = [
            f"`{c}` varchar({max(width or 0, 32)})"
            for c, width in zip(text_cols, widths)
        ]
        self._save(
            df.limit(0),
            staging,
            createTableColumnTypes=", ".join([*types, "serial long"]),
        )
        try:
            self._save(df, staging, mode="append")
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _insertion(self, table: str, df: DataFrame, source: str) -> str:
        def column_sql(column: StructField) -> str:
            expr = self._quoted(column.name)
            null_flag = self._quoted(f"{column.name}_is_null")
            if isinstance(column.dataType, TimestampNTZType):
                expr = self._dialect.from_text.format(expr)
            return (
                f"CASE WHEN {null_flag} = 0 THEN {expr} END"
                if _is_transferred_as_text(column)
                else expr
            )

        return (
            f"INSERT INTO {table} ({', '.join(map(self._quoted, df.columns))}) "
            f"SELECT {', '.join(map(column_sql, df.schema))} FROM (SELECT DISTINCT * FROM {source}) s"
        )

    def _execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        driver_manager = self.spark._jvm.java.sql.DriverManager
        with self._clear_errors():
            connection = driver_manager.getConnection(
                self.url, self.user, self.password
            )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _load(self, table: str, **options: object) -> DataFrame:
        with self._clear_errors():
            return self.spark.read.format("jdbc").load(
                **self._options(table), **options
            )

    def _save(self, df: DataFrame, table: str, **options: str) -> None:
        writer = df.write.format("jdbc").options(
            numPartitions=self.connections, batchsize=10_000
        )
        with self._clear_errors():
            writer.save(**self._options(table), **options)

    def _options(self, table: str) -> dict[str, str]:
        options = {
            "url": self.url,
            "dbtable": table,
            "user": self.user,
            "password": self.password,
        }
        return {name: value for name, value in options.items() if value is not None}

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS.get(self.url.split(":")[1], _Dialect())

    def _quoted(self, identifier: str) -> str:
        return self._dialect.quoted.format(identifier)

    @contextmanager
    def _clear_errors(self) -> Iterator[None]:
        try:
            yield
        except Py4JJavaError as error:
            cause = error.java_exception
            is_sql_error = self.spark._jvm.Class.forName(
                "java.sql.SQLException"
            ).isInstance(cause)
            sql_state = cause.getSQLState() if is_sql_error else None
            if not (sql_state or "").startswith(_CONNECTION_ERROR_SQL_STATES):
                raise
            # Omit the JDBC URL from the message because it may contain a password.
            raise ConnectionError(
                f"cannot reach the database (SQLSTATE {sql_state}); check the {CONFIG_PREFIX} settings "
                "and that its JDBC jar is on the class path"
            ) from error


def _is_transferred_as_text(column: StructField) -> bool:
    return isinstance(column.dataType, StringType | TimestampNTZType)


def _raise_on_null(column: StructField) -> Column:
    # Spark only declares NOT NULL for expressions it infers as non-nullable. The placeholder makes
    # the coalesce non-nullable, but is never used because the error is raised first.
    placeholder = lit(_PLACEHOLDER_TIMESTAMP if _is_transferred_as_text(column) else 0)
    error = raise_error(f"{column.name} is null")
    return coalesce(column.name, error, placeholder.cast(column.dataType)).alias(
        column.name
    )
