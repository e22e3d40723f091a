"""Serving layer tables for the home market, other markets and rejected lines."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import (
    HOME_LINES_SCHEMA,
    KEY,
    OTHER_LINES_SCHEMA,
    REJECTED_LINES_SCHEMA,
    SALE_COLUMNS,
    schema_for_dialect,
)
from tillstream.sources.database import DatabaseConfig, DatabaseTable
from tillstream.sources.folder_table import FolderTable

Table = FolderTable | DatabaseTable

WRITE_MODES = ("append", "overwrite")


@dataclass(frozen=True)
class ServingTables:
    """The serving tables. Rejects always go to a folder, as they don't fit the database schema."""

    home: Table
    other: Table
    rejects: FolderTable

    @classmethod
    def in_folder(
        cls, spark: SparkSession, path: str, dialect: str = "quoted"
    ) -> "ServingTables":
        """Open ``home_lines``, ``other_lines`` and ``rejected_lines`` under ``path``."""
        return cls(
            FolderTable(
                spark,
                f"{path}/home_lines",
                schema_for_dialect(HOME_LINES_SCHEMA, dialect),
            ),
            FolderTable(
                spark,
                f"{path}/other_lines",
                schema_for_dialect(OTHER_LINES_SCHEMA, dialect),
            ),
            open_rejects_table(spark, path, dialect),
        )

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        database: DatabaseConfig,
        path: str,
        home_name: str = "home_lines",
        other_name: str = "other_lines",
        dialect: str = "quoted",
    ) -> "ServingTables":
        """Open both market tables in ``database``, and ``rejected_lines`` under ``path``."""
        strict = dialect != "legacy"
        return cls(
            DatabaseTable(
                spark,
                database,
                home_name,
                schema_for_dialect(HOME_LINES_SCHEMA, dialect),
                strict,
            ),
            DatabaseTable(
                spark,
                database,
                other_name,
                schema_for_dialect(OTHER_LINES_SCHEMA, dialect),
                strict,
            ),
            open_rejects_table(spark, path, dialect),
        )

    @classmethod
    def for_one_run(
        cls, spark: SparkSession, database: DatabaseConfig, path: str
    ) -> "ServingTables":
        """Like `in_database`, but with unique names to avoid colliding with existing tables."""
        run_id = uuid4().hex[:12]
        return cls.in_database(
            spark, database, path, f"home_lines_{run_id}", f"other_lines_{run_id}"
        )

    @property
    def spark(self) -> SparkSession:
        return self.home.spark

    def read(self) -> DataFrame:
        """Read both market tables as a single DataFrame; see `union_markets`."""
        return union_markets(self.home.read(), self.other.read())


def open_rejects_table(
    spark: SparkSession, path: str, dialect: str = "quoted"
) -> FolderTable:
    """Open the table under ``path`` that stores rejected lines and their rejection reasons."""
    return FolderTable(
        spark,
        f"{path}/rejected_lines",
        schema_for_dialect(REJECTED_LINES_SCHEMA, dialect),
    )


def union_markets(home_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Union the home and other market rows, tagging each with its ``target``.

    ``country`` is null for home rows, and ``prediction`` is null for all others.
    """
    common_cols = [*KEY, "batch_no", *SALE_COLUMNS]
    home_df = home_df.selectExpr(
        "'home' AS target", *common_cols, "string(NULL) AS country", "prediction"
    )
    other_df = other_df.selectExpr(
        "'other' AS target", *common_cols, "country", "int(NULL) AS prediction"
    )
    return home_df.union(other_df)


def validate_write_mode(mode: str) -> str:
    """Validate ``mode``: ``append`` adds each batch, ``overwrite`` replaces the table with it."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    return mode
