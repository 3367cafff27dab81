"""Reading the issue export and its lookups from a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from effortlens.schema import (
    MEMBER_COLUMNS,
    PROJECT_COLUMNS,
    REQUIRED_ISSUE_COLUMNS,
    ROSTER_COLUMNS,
    STATUS_MATRIX_COLUMNS,
)


# The five tables the effort report reads, with the columns it needs of each.
REPORT_INPUT_COLUMNS = {
    "issues": REQUIRED_ISSUE_COLUMNS,
    "status_matrix": STATUS_MATRIX_COLUMNS,
    "projects": PROJECT_COLUMNS,
    "roster": ROSTER_COLUMNS,
    "members": MEMBER_COLUMNS,
}


class MissingColumnsError(ValueError):
    """A table lacks columns a job reads."""


def require_columns(df: DataFrame, required, table: str) -> DataFrame:
    """Return ``df`` unchanged, or fail naming every required column it lacks."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ReportInputs:
    """The five tables the effort report reads."""

    issues: DataFrame
    status_matrix: DataFrame
    projects: DataFrame
    roster: DataFrame
    members: DataFrame

    def checked(self) -> "ReportInputs":
        """Fail early, naming the columns, if any input lacks one the report reads."""
        for table, columns in REPORT_INPUT_COLUMNS.items():
            require_columns(getattr(self, table), columns, table)
        return self


def load_report_inputs(spark: SparkSession, base_dir: str) -> ReportInputs:
    """The five report inputs stored as Parquet tables in ``base_dir``."""
    return ReportInputs(
        issues=read_table(spark, base_dir, "issues"),
        status_matrix=read_table(spark, base_dir, "status_matrix"),
        projects=read_table(spark, base_dir, "projects"),
        roster=read_table(spark, base_dir, "roster"),
        members=read_table(spark, base_dir, "members"),
    ).checked()
