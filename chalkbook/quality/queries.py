"""Entry points for the data quality checks that run against a data directory.

Checks that take a ``target`` write invalid rows to that warehouse's quarantine layer. By default
they create a new warehouse under the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkbook.models.queries import stage_sets, stage_weights
from chalkbook.models.sessions import workout_sessions
from chalkbook.operators.relational import union_all
from chalkbook.quality import accounting, entries, expectations, files, names, repair
from chalkbook.schemas import LOGS, WORKOUT_LOG
from chalkbook.sources.inputs import read_exercise_plan, read_log, read_uploads
from chalkbook.sources.warehouse import Warehouse


def model_tests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate sets, readings and sessions against their documented ranges and grains."""
    sets = stage_sets(spark, data_dir)
    readings = stage_weights(spark, data_dir)
    return expectations.run_model_tests(
        Warehouse(spark, target), sets, readings, workout_sessions(sets)
    )


def staging_losses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the rows dropped during staging by athlete, log and reason."""
    warehouse = Warehouse(spark, target)
    return union_all(
        accounting.audit_dropped_rows(warehouse, read_log(spark, data_dir, log), log)
        for log in LOGS
    )


def csv_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return every value that prevents an uploaded file from loading, so the athlete can fix it."""
    return files.quarantine_rejects(
        Warehouse(spark, target), read_uploads(spark, data_dir)
    )


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each upload kept, added and removed relative to the athlete's previous workout file."""
    return files.diff_uploads(read_uploads(spark, data_dir), WORKOUT_LOG)


def repeated_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return set numbers logged more than once in a session, as exact duplicates or conflicting entries."""
    return entries.find_duplicate_sets(stage_sets(spark, data_dir))


def side_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the list of unilateral exercises and the sides that athletes log."""
    return entries.audit_side_rules(stage_sets(spark, data_dir))


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return body-weight outliers, such as values in kilograms or with a misplaced decimal point."""
    return entries.find_weight_outliers(stage_weights(spark, data_dir))


def exercise_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the plan's standard name for each misspelled exercise."""
    return names.match_exercise_names(
        stage_sets(spark, data_dir), read_exercise_plan(spark, data_dir)
    )


def exercise_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each exercise without a reference list of standard names."""
    return names.cluster_exercise_names(stage_sets(spark, data_dir))


def repaired_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workout log with spellings corrected, sides normalized and duplicates removed."""
    return repair.repair_sets(
        stage_sets(spark, data_dir), read_exercise_plan(spark, data_dir)
    )
