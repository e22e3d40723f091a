"""Tables of invoice lines in a relational database, written and read in parallel over JDBC."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from threading import RLock
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tillstream.runtime import run_concurrently, is_local_mode, create_local_df
from tillstream.schemas import (
    BATCHED_KEY_SCHEMA,
    KEY,
    MAX_LENGTHS,
    MESSAGE_KEY_SCHEMA,
    REQUIRED_COLUMNS,
)
from tillstream.sources.folder_table import BatchLabel
from tillstream.sources.paths import SharedPath, run_folder

SETTINGS_PREFIX = "spark.tillstream.jdbc"
ROWS_PER_CONNECTION = 2_000

# The value of java.sql.Connection.TRANSACTION_READ_UNCOMMITTED.
_READ_UNCOMMITTED = 1
# Running DDL while other statements are being prepared can deadlock on the database catalog.
_CATALOG_LOCK = RLock()


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL types and statement templates."""

    local_time_type: str = "TIMESTAMP"
    time_from_text: str = "CAST({} AS TIMESTAMP)"
    time_as_text: str = "CAST({} AS CHAR(29))"
    text_type: str = "VARCHAR({})"
    long_text_type: str = "TEXT"
    units_per_code_point: int = 1
    staged_text_type: str = "TEXT"
    staged_text: str = "{}"
    quoted_name: str = '"{}"'
    swap_in: tuple[str, ...] = (
        "DROP TABLE {table}",
        "ALTER TABLE {shadow} RENAME TO {table}",
    )


_MARIADB = Dialect(
    local_time_type="DATETIME(6)",
    time_from_text="CAST({} AS DATETIME(6))",
    text_type="VARCHAR({}) CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
    long_text_type="TEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
    staged_text_type="TEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
    quoted_name="`{}`",
    swap_in=(
        "RENAME TABLE {table} TO {shadow}_old, {shadow} TO {table}",
        "DROP TABLE {shadow}_old",
    ),
)
# Derby measures text in UTF-16 units and accepts null strings from Spark only in CLOB columns. Its
# timestamp casts use the JVM time zone and are affected by the DST gap; these functions are not.
_DERBY = Dialect(
    time_from_text="TIMESTAMP({})",
    time_as_text="CHAR(DATE({0})) || ' ' || CHAR(TIME({0})) || SUBSTR(CHAR({0}), 20)",
    long_text_type="VARCHAR(32672)",
    units_per_code_point=2,
    staged_text_type="CLOB",
    staged_text="CAST({} AS VARCHAR(32672))",
    swap_in=("DROP TABLE {table}", "RENAME TABLE {shadow} TO {table}"),
)
_DIALECTS = {"derby": _DERBY, "mysql": _MARIADB}


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings and the maximum number of concurrent connections per table.

    ``jdbc_class`` is required for a JDBC driver that isn't on the classpath when the JVM starts.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 8

    def __post_init__(self):
        # Spark quotes MariaDB identifiers correctly only with the MySQL URL scheme, which the
        # MariaDB driver accepts when permitMysqlScheme is set.
        if self.url.startswith("jdbc:mariadb:"):
            url_suffix = self.url.removeprefix("jdbc:mariadb:")
            url = f"jdbc:mysql:{url_suffix}{'&' if '?' in url_suffix else '?'}permitMysqlScheme"
            object.__setattr__(self, "url", url)
            object.__setattr__(
                self, "jdbc_class", self.jdbc_class or "org.mariadb.jdbc.Driver"
            )

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.split(":")[1], Dialect())

    @property
    def properties(self) -> dict[str, str]:
        """The connection settings as Spark JDBC options."""
        settings = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {name: value for name, value in settings.items() if value}


def get_database_config(spark: SparkSession) -> DatabaseConfig:
    """The database of ``spark.tillstream.jdbc.url``, ``.user``, ``.password`` and ``.class``.

    Without a URL, a session that runs in one process and works on local disk gets a fresh embedded
    database. Any other couldn't open that one, and must name its own.
    """
    names = ("url", "user", "password", "class")
    url, *settings = (
        spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None) for name in names
    )
    if url:
        return DatabaseConfig(url, *settings)
    if is_local_mode(spark):
        folder = urlsplit(SharedPath(spark, run_folder(spark, "database")).qualified())
        if folder.scheme == "file":
            return DatabaseConfig(f"jdbc:derby:{folder.path};create=true")
    raise ValueError(
        f"set {SETTINGS_PREFIX}.url to a database that the executors can reach"
    )


class JdbcClient:
    """Executes SQL statements and transfers rows between a database and Spark executors.

    Local timestamps are transferred as strings to avoid time zone conversion.
    """

    def __init__(self, spark: SparkSession, database: DatabaseConfig):
        self.spark = spark
        self.database = database
        self.dialect = database.dialect

    def has_table(self, name: str) -> bool:
        with _CATALOG_LOCK, self._connect() as connection:
            metadata = connection.getMetaData()
            name = name.replace("_", metadata.getSearchStringEscape() + "_")
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            with closing(tables):
                return tables.next()

    def column_names(self, table: str) -> list[str]:
        with self._connect() as connection:
            metadata = _prepare_statement(
                connection, f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            return [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]

    def query(self, statement: str) -> list[tuple]:
        with self._connect() as connection:
            result = _prepare_statement(connection, statement).executeQuery()
            positions = range(1, result.getMetaData().getColumnCount() + 1)
            rows = []
            while result.next():
                rows.append(tuple(result.getObject(position) for position in positions))
            return rows

    def key_ranges(self, table: str) -> list[str]:
        """Return key range predicates, their number scaled by row count up to the connection limit."""
        partition_stats = self.query(
            "SELECT src_partition, MIN(src_offset), MAX(src_offset), COUNT(*)"
            f" FROM {table} GROUP BY src_partition ORDER BY src_partition"
        )
        target_connections = (
            sum(count for *_, count in partition_stats) // ROWS_PER_CONNECTION + 1
        )
        return key_ranges(
            partition_stats, min(target_connections, self.database.connections)
        )

    def execute(self, *statements: str, read_locks: bool = True) -> None:
        """Run ``statements`` as one transaction."""
        with self._connect() as connection:
            if not read_locks:
                connection.setTransactionIsolation(_READ_UNCOMMITTED)
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    _prepare_statement(connection, statement).execute()
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def define(self, *statements: str) -> None:
        """Execute DDL statements while holding the catalog lock."""
        with _CATALOG_LOCK:
            self.execute(*statements)

    def read(
        self, table: str, columns: list[str], schema: StructType, predicates: list[str]
    ) -> DataFrame:
        """Read ``columns``, renamed and cast to ``schema``, using one connection per predicate."""
        as_text = self.dialect.time_as_text.format
        select_list = ", ".join(
            f"{as_text(column) if _is_timestamp_ntz(target) else column} AS {target.name}"
            for column, target in zip(columns, schema, strict=True)
        )
        rows = self.spark.read.jdbc(
            self.database.url,
            f"(SELECT {select_list} FROM {table}) stored_lines",
            predicates=predicates,
            properties={"fetchsize": "10000", **self.database.properties},
        )
        return rows.toDF(*schema.names).select(
            [col(f.name).cast(f.dataType) for f in schema]
        )

    @contextmanager
    def staged(self, rows: DataFrame, schema: StructType) -> Iterator[str]:
        """Load ``rows`` into a new staging table, yield its name and drop it on exit.

        Read it with `staged_columns`. Task retries may leave duplicate rows in the table.
        """
        staging_table = f"stage_{uuid4().hex}"
        text_columns = [
            column.name
            for column in schema
            if _is_text(column) or _is_timestamp_ntz(column)
        ]
        column_defs = (
            (
                f"{column.name} {self.dialect.staged_text_type}"
                if column.name in text_columns
                else f"{column.name} {column_type(column, self.dialect)}"
            )
            for column in schema
        )
        exprs = (
            f"string({name}) AS {name}" if name in text_columns else name
            for name in schema.names
        )
        self.define(f"CREATE TABLE {staging_table} ({', '.join(column_defs)})")
        try:
            # Adaptive execution sizes this shuffle, so a small batch opens only one connection.
            repartitioned = rows.selectExpr(*exprs).repartition(*KEY)
            options = {
                "numPartitions": str(self.database.connections),
                **self.database.properties,
            }
            repartitioned.write.jdbc(
                self.database.url, staging_table, "append", options
            )
            yield staging_table
        finally:
            self.define(f"DROP TABLE {staging_table}")

    def staged_columns(self, schema: StructType) -> str:
        """Build a select list that casts a `staged` table's columns back to their original types."""

        def cast_column_sql(column: StructField) -> str:
            text = self.dialect.staged_text.format(column.name)
            if _is_timestamp_ntz(column):
                return self.dialect.time_from_text.format(text)
            return text if _is_text(column) else column.name

        return ", ".join(map(cast_column_sql, schema))

    def _connect(self) -> closing:
        jvm, database = self.spark._jvm, self.database
        properties = getattr(jvm, "java.util.Properties")()
        for name, value in database.properties.items():
            properties.setProperty(name, value)
        if database.jdbc_class:
            loader = (
                getattr(jvm, "java.lang.Thread").currentThread().getContextClassLoader()
            )
            connect = loader.loadClass(database.jdbc_class).newInstance().connect
        else:
            connect = getattr(jvm, "java.sql.DriverManager").getConnection
        return closing(connect(database.url, properties))


class DatabaseTable:
    """A table with the message key as its primary key, created if it doesn't exist.

    Executors load a staging table. Its rows are then deduplicated and inserted concurrently, with
    one transaction per key range. Writes are therefore idempotent: task retries are safe, and a
    partial write is completed by rerunning it. A table that isn't ``strict`` declares no text
    lengths and allows null identifiers.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: DatabaseConfig,
        name: str,
        schema: StructType,
        strict: bool = True,
    ):
        self.spark = spark
        self.name = validate_table_name(name)
        self.schema = schema
        self._strict = strict
        self._client = JdbcClient(spark, database)
        if not self._client.has_table(name):
            self._create(name)

    def read(self) -> DataFrame:
        """Read all rows over parallel connections, in key ranges of roughly equal size."""
        predicates = self._client.key_ranges(self.name)
        return self._client.read(self.name, self.schema.names, self.schema, predicates)

    def is_new(self) -> bool:
        """Return whether the table is empty."""
        return self._client.query(f"SELECT MIN(src_partition) FROM {self.name}") == [
            (None,)
        ]

    def append(self, rows: DataFrame, batch: BatchLabel) -> None:
        """Append a batch. The message key makes this idempotent, so the label isn't stored."""
        self.insert_new(rows)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose message key isn't stored yet."""
        is_stored = f"EXISTS (SELECT 1 FROM {self.name} WHERE {self._same_key()})"
        self._load(rows, self.name, "" if self.is_new() else f" AND NOT {is_stored}")

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from it.

        The rows are loaded into a shadow table with the same definition, which is then swapped in.
        """
        shadow = f"shadow_{uuid4().hex}"
        self._create(shadow)
        try:
            self._load(rows, shadow)
        except BaseException:
            self._client.define(f"DROP TABLE {shadow}")
            raise
        swap_templates = self._client.dialect.swap_in
        self._client.define(
            *(sql.format(table=self.name, shadow=shadow) for sql in swap_templates)
        )

    def drop_keys(self, keys: DataFrame) -> None:
        """Delete the rows with the given message keys."""
        self.exchange(keys, create_local_df(self.spark, [], self.schema))

    def exchange(self, removed: DataFrame, added: DataFrame) -> None:
        """Atomically delete the rows with the message keys in ``removed`` and insert ``added``."""
        client = self._client
        with (
            client.staged(removed, MESSAGE_KEY_SCHEMA) as keys_table,
            client.staged(added, self.schema) as staging_table,
        ):
            client.define(
                f"CREATE INDEX {keys_table}_key ON {keys_table} ({', '.join(KEY)})"
            )
            is_removed = (
                f"EXISTS (SELECT 1 FROM {keys_table} staged WHERE {self._same_key()})"
            )
            delete_sql = f"DELETE FROM {self.name} WHERE {is_removed}"
            client.execute(delete_sql, self._insert(self.name, staging_table))

    def _create(self, name: str) -> None:
        self._client.define(
            create_table_sql(name, self.schema, self._client.dialect, self._strict)
        )

    def _load(self, rows: DataFrame, table: str, condition: str = "") -> None:
        # The key ranges are disjoint, so concurrent inserts don't need read locks.
        execute = partial(self._client.execute, read_locks=False)
        with self._client.staged(rows, self.schema) as staging_table:
            sql = self._insert(table, staging_table)
            predicates = self._client.key_ranges(staging_table)
            inserts = (
                partial(execute, f"{sql} WHERE {pred}{condition}")
                for pred in predicates
            )
            run_concurrently(self.spark, *inserts)

    def _insert(self, table: str, staging_table: str) -> str:
        return (
            f"INSERT INTO {table} ({', '.join(self.schema.names)})"
            f" SELECT DISTINCT {self._client.staged_columns(self.schema)} FROM {staging_table} staged"
        )

    def _same_key(self) -> str:
        return " AND ".join(f"{self.name}.{name} = staged.{name}" for name in KEY)


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL unquoted; raise otherwise."""
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def create_table_sql(
    name: str, schema: StructType, dialect: Dialect, strict: bool = True
) -> str:
    """Build the ``CREATE TABLE`` statement with the declared types, lengths and primary key."""
    required = BATCHED_KEY_SCHEMA.names + (REQUIRED_COLUMNS if strict else [])
    column_defs = ", ".join(
        f"{column.name} {column_type(column, dialect, strict)}"
        + (" NOT NULL" if column.name in required else "")
        for column in schema
    )
    return f"CREATE TABLE {name} ({column_defs}, PRIMARY KEY ({', '.join(KEY)}))"


def column_type(column: StructField, dialect: Dialect, strict: bool = True) -> str:
    if _is_timestamp_ntz(column):
        return dialect.local_time_type
    if not _is_text(column):
        return column.dataType.simpleString().upper()
    if strict:
        return dialect.text_type.format(
            MAX_LENGTHS[column.name] * dialect.units_per_code_point
        )
    return dialect.long_text_type


def key_ranges(partition_stats: list[tuple], max_ranges: int) -> list[str]:
    """Build predicates that split the key space into up to ``max_ranges`` ranges of similar size.

    ``partition_stats`` holds each topic partition's number, min and max offset and row count,
    sorted by partition. Large partitions are split by offset. The first and last ranges are
    unbounded, so every possible key falls in exactly one range.
    """
    total = sum(count for *_, count in partition_stats)
    boundaries, rows_before, range_no = set(), 0, 1
    for partition, low, high, count in partition_stats:
        while (
            range_no < max_ranges
            and (row := range_no * total // max_ranges) < rows_before + count
        ):
            boundaries.add(
                (partition, low + (high - low + 1) * (row - rows_before) // count)
            )
            range_no += 1
        rows_before += count

    lower_sql = "src_partition >= {0} AND (src_partition > {0} OR src_offset >= {1})"
    upper_sql = "src_partition <= {0} AND (src_partition < {0} OR src_offset < {1})"
    predicates = []
    for start, end in pairwise([None, *sorted(boundaries), None]):
        bounds = [
            sql.format(*key)
            for sql, key in ((lower_sql, start), (upper_sql, end))
            if key
        ]
        predicates.append(" AND ".join(bounds) or "1 = 1")
    return predicates


def _prepare_statement(connection, statement: str):
    with _CATALOG_LOCK:
        return connection.prepareStatement(statement)


def _is_text(column: StructField) -> bool:
    return isinstance(column.dataType, StringType)


def _is_timestamp_ntz(column: StructField) -> bool:
    return isinstance(column.dataType, TimestampNTZType)
