"""Relational database access over JDBC. Executors transfer the rows; the driver only issues SQL statements."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructType

from reelmart.session import is_local_mode

URL_SETTING = "spark.reelmart.export.url"
CATALOG_URL_SETTING = "spark.reelmart.catalog.url"

_EMBEDDED_URL_PREFIX = "jdbc:derby:memory:"
_ROWS_PER_READER = 100_000
# Standard SQLSTATE class for integrity constraint violations.
_CONSTRAINT_SQLSTATE_CLASS = "23"


class ExportMismatchError(Exception):
    """A database table's row count does not match the number of rows exported."""


class ConstraintViolationError(Exception):
    """The database rejected a statement that would violate an integrity constraint."""


@dataclass(frozen=True)
class Database:
    """A JDBC database: its URL, credentials in `properties`, and limits on concurrent writer and reader tasks."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = 8
    readers: int = 8

    def write(self, table: str, df: DataFrame, max_attempts: int = 2) -> None:
        """Overwrite `table` with `df`. A missing table is created; an existing one keeps its definition.

        If an executor is lost just after committing, Spark retries its task and inserts duplicates. The row
        count is therefore verified after each write, and the write is retried on a mismatch.
        """
        expected_count = df.count()
        writer = df.repartition(self.writers).write.options(
            truncate=True, batchsize=10_000
        )
        for _ in range(max_attempts):
            writer.jdbc(
                self.url, table, mode="overwrite", properties=dict(self.properties)
            )
            if (actual_count := self.count(df.sparkSession, table)) == expected_count:
                return
        raise ExportMismatchError(
            f"{table} has {actual_count} rows in the database instead of {expected_count}"
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the row count of `table`, computed in the database."""
        with self._connection(spark) as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result_set.next()
            return result_set.getLong(1)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._connection(spark) as connection, suppress(Py4JJavaError):
            connection.createStatement().execute(
                self._dialect(spark).getTableExistsQuery(table)
            )
            return True
        return False

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read all of `table`, scaling the number of JDBC partitions with its row count.

        Rows are partitioned on all integer columns combined, so a single hot key does not cause skew.
        """
        num_partitions = min(
            self.readers, self.count(spark, table) // _ROWS_PER_READER + 1
        )
        integer_cols = self.quoted(
            spark, [column.name for column in schema if column.dataType == LongType()]
        )
        partition_expr = " + ".join(
            f"MOD(COALESCE({name}, 0), {num_partitions})" for name in integer_cols
        )
        predicates = (
            [
                f"ABS(MOD({partition_expr}, {num_partitions})) = {i}"
                for i in range(num_partitions)
            ]
            if num_partitions > 1
            else None
        )
        reader = spark.read.options(preferTimestampNTZ=True, fetchsize=10_000)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def quoted(self, spark: SparkSession, columns: Sequence[str]) -> list[str]:
        return list(map(self._dialect(spark).quoteIdentifier, columns))

    def type_name(self, spark: SparkSession, data_type: DataType) -> str:
        """Return the SQL column type that Spark maps `data_type` to in this database's dialect."""
        jdbc_utils = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        jvm_type = spark._jsparkSession.parseDataType(data_type.json())
        return jdbc_utils.getJdbcType(
            jvm_type, self._dialect(spark)
        ).databaseTypeDefinition()

    @contextmanager
    def transaction(
        self, spark: SparkSession, *, keep: bool = True
    ) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes SQL in one transaction, committed only on success and if `keep` is true."""
        with self._connection(spark) as connection:

            def execute(statement: str) -> int:
                try:
                    return connection.createStatement().executeUpdate(statement)
                except Py4JJavaError as error:
                    if (error.java_exception.getSQLState() or "").startswith(
                        _CONSTRAINT_SQLSTATE_CLASS
                    ):
                        raise ConstraintViolationError(
                            error.java_exception.getMessage()
                        ) from None
                    raise

            yield execute
            if keep:
                connection.commit()

    @contextmanager
    def staged(self, df: DataFrame, index_cols: Sequence[str] = ()) -> Iterator[str]:
        """Write `df` to a staging table and yield its name for use in SQL statements. The table is dropped on exit."""
        spark = df.sparkSession
        table = f"staged_{uuid.uuid4().hex[:16]}"
        try:
            self.write(table, df)
            if index_cols:
                with self.transaction(spark) as execute:
                    execute(
                        f"CREATE INDEX {table}_key ON {table} ({', '.join(self.quoted(spark, index_cols))})"
                    )
            yield table
        finally:
            if self.has_table(spark, table):
                with self.transaction(spark) as execute:
                    execute(f"DROP TABLE {table}")

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a connection with Spark's own connection factory. Uncommitted changes are rolled back on exit."""
        jvm_properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        try:
            options = (
                spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                    self.url, "any", jvm_properties
                )
            )
            connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        except Py4JJavaError as error:
            raise ConnectionError(
                "the database is missing or cannot be reached"
            ) from error
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def configured_database(
    spark: SparkSession, config_key: str = URL_SETTING
) -> Iterator[Database]:
    """Yield the database whose JDBC URL is set under `config_key` in the session config.

    In local mode, an unset key falls back to a new embedded in-memory database that is dropped on exit.
    It opens no port and is visible only to this process.
    """
    if url := spark.conf.get(config_key, None):
        yield Database(url)
        return
    if not is_local_mode(spark):
        raise RuntimeError(f"set {config_key} to the JDBC address of the database")
    # Prevent Derby from leaving a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    embedded_url = f"{_EMBEDDED_URL_PREFIX}reelmart-{uuid.uuid4().hex}"
    try:
        yield Database(f"{embedded_url};create=true")
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(ConnectionError), Database(
            f"{embedded_url};drop=true"
        ).transaction(spark):
            pass
