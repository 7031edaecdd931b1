"""Reports on the managed tables from their recorded commit log and storage listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.maintenance import commit_log
from tillroll.plans import inputs


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.table(spark, source_dir, "table_log")


def _storage(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.table(spark, source_dir, "table_files")


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per table and committed version with row and file metrics, newest first."""
    return commit_log.load_history(_log(spark, source_dir))


def live_table_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files of each table's current version, flagging those storage no longer holds."""
    return commit_log.live_files(_log(spark, source_dir), _storage(spark, source_dir))


def table_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live files, rows and bytes of each table after every version."""
    return commit_log.table_growth(_log(spark, source_dir))


def noop_merge_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: merges that inserted nothing and the empty files left behind."""
    return commit_log.noop_merge_report(_log(spark, source_dir))


def expired_files(spark: SparkSession, source_dir: str, retention_hours: int = commit_log.DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Files a vacuum with this retention (as of the latest commit) would delete."""
    return commit_log.expired_files(_log(spark, source_dir), _storage(spark, source_dir), retention_hours)


def table_log_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit-log and storage issues per table: repeats, gaps, clock going back, missing and untracked files."""
    return commit_log.table_log_audit(_log(spark, source_dir), _storage(spark, source_dir))


def table_schema_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns that a load added to, removed from or retyped in a managed table, and whether it was allowed to."""
    return commit_log.schema_changes(inputs.table(spark, source_dir, "table_schemas"), _log(spark, source_dir))


def restorable_versions(spark: SparkSession, source_dir: str, retention_hours: int = commit_log.DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Versions of each managed table that storage can still restore, and until when retention leaves them so."""
    return commit_log.restorable_versions(_log(spark, source_dir), _storage(spark, source_dir), retention_hours)
