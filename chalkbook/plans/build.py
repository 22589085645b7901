"""Build the staging views and marts from the raw tables."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from chalkbook.concurrency import run_concurrently
from chalkbook.models.marts import (
    RECORD_MART,
    SESSION_MART,
    WEIGHT_MART,
    build_record_mart,
    session_mart_rows,
)
from chalkbook.models.staging import build_staging_query
from chalkbook.models.weight import daily_weight
from chalkbook.operators.crowding import group_sizes
from chalkbook.operators.relational import union_all
from chalkbook.plans.load import load_uploads
from chalkbook.rules import DEFAULT_RULES, Rules
from chalkbook.schemas import LOGS, WEIGHT_LOG, WORKOUT_LOG, LogSpec
from chalkbook.scratch import cached
from chalkbook.sources.tables import TableSpec, publish_view
from chalkbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class _Model(NamedTuple):
    """A staging view, or a mart and the function that derives it from its upstream model."""

    name: str
    mart: TableSpec | None = None
    derive: Callable[[DataFrame, Rules], DataFrame] | None = None


# Each log's models in build order, starting with its staging view.
_MODELS_BY_LOG = {
    WORKOUT_LOG: (
        _Model("stg_workout_log"),
        _Model(SESSION_MART.name, SESSION_MART, session_mart_rows),
        _Model(
            RECORD_MART.name,
            RECORD_MART,
            lambda sessions_df, rules: build_record_mart(sessions_df),
        ),
    ),
    WEIGHT_LOG: (
        _Model("stg_weight_log"),
        _Model(WEIGHT_MART.name, WEIGHT_MART, daily_weight),
    ),
}

MODEL_RUNS = TableSpec(
    "model_runs",
    "recorded_at timestamp, model string, status string, seconds double, row_count bigint, error string",
)


class ModelRun(NamedTuple):
    """The result of building one model: ``built``, ``failed``, or ``skipped`` after an upstream failure."""

    model: str
    status: str
    seconds: float = 0.0
    row_count: int | None = None
    error: str | None = None


class BuildError(RuntimeError):
    """Raised when some models were not built and keep their previous data. ``runs`` holds each model's result."""

    def __init__(self, runs: Sequence[ModelRun]):
        super().__init__(
            "; ".join(
                f"{run.model} {run.status}" for run in runs if run.status != "built"
            )
        )
        self.runs = runs


def full_refresh(
    warehouse: Warehouse, uploads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load both logs, rebuild every model, and return each file's load outcome."""
    outcomes_df = load_uploads(warehouse, uploads)
    build_models(warehouse, rules)
    return outcomes_df


def build_models(
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    sources: Mapping[LogSpec, str] | None = None,
) -> list[ModelRun]:
    """Publish both staging views and overwrite all three marts.

    A failed model keeps its existing table and its downstream models are skipped, while the other log's
    models are still built. Every result is appended to the audit layer before ``BuildError`` is raised.

    Args:
        warehouse: The warehouse to publish the models to.
        rules: The training programme rules used to evaluate sessions.
        sources: SQL relations to read instead of the warehouse's raw tables.
    """

    def build_log(log: LogSpec) -> list[ModelRun]:
        return _build_log_models(warehouse, log, rules, (sources or {}).get(log))

    runs = [
        run
        for log_runs in run_concurrently(warehouse.spark, build_log, LOGS)
        for run in log_runs
    ]
    runs_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist([run._asdict() for run in runs])
    )
    warehouse.table("audit", MODEL_RUNS).append(
        runs_df.withColumn("recorded_at", current_timestamp())
    )
    if any(run.status != "built" for run in runs):
        raise BuildError(runs)
    return runs


def publish_staging(
    warehouse: Warehouse,
    log: LogSpec,
    rules: Rules = DEFAULT_RULES,
    source: str | None = None,
) -> DataFrame:
    """Publish a log's staging view. It references its source by name, so new loads are visible immediately."""
    if source is None:
        raw_table = warehouse.raw(log)
        raw_table.create_if_absent()
        source = raw_table.catalog_name
    view_name = staging_view_name(warehouse, log)
    publish_view(warehouse.spark, view_name, build_staging_query(log, source, rules))
    return warehouse.spark.table(view_name)


def staging_view_name(warehouse: Warehouse, log: LogSpec) -> str:
    """Return the catalog name of a log's staging view."""
    return f"{warehouse.database('staging')}.{_MODELS_BY_LOG[log][0].name}"


def model_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ``model``, ``kind`` and ``row_count`` of the five published models."""

    def count_rows(log: LogSpec, model: _Model) -> DataFrame:
        if model.mart:
            return _labelled_row_count(
                warehouse.mart(model.mart).read(), model=model.name, kind="table"
            )
        return _labelled_row_count(
            warehouse.spark.table(staging_view_name(warehouse, log)),
            model=model.name,
            kind="view",
        )

    return union_all(
        count_rows(log, model)
        for log, models in _MODELS_BY_LOG.items()
        for model in models
    )


def relation_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ``relation`` and ``row_count`` of both raw tables and all five models."""
    raw_counts = [
        _labelled_row_count(warehouse.raw(log).read(), relation=f"raw_{log.name}")
        for log in LOGS
    ]
    return union_all(
        [
            *raw_counts,
            model_row_counts(warehouse).select(
                col("model").alias("relation"), "row_count"
            ),
        ]
    )


def _build_log_models(
    warehouse: Warehouse, log: LogSpec, rules: Rules, source: str | None
) -> list[ModelRun]:
    """Build one log's models in dependency order, skipping the rest after the first failure."""
    # The marts inherit the raw table's journal position, so no entry is merged into them twice.
    position = 0 if source else warehouse.raw(log).position
    runs, df = [], None
    with ExitStack() as cache_stack:
        for model in _MODELS_BY_LOG[log]:
            if runs and runs[-1].status != "built":
                runs.append(ModelRun(model.name, "skipped"))
                continue
            start_time = time.monotonic()
            try:
                if model.mart:
                    mart = warehouse.mart(model.mart)
                    df = mart.replace(model.derive(df, rules), position)
                    row_count = mart.count()
                else:
                    df = publish_staging(warehouse, log, rules, source)
                    # Cache the group sizes so one scan serves both the row count and the first mart's skew detection.
                    group_sizes_df = cache_stack.enter_context(
                        cached(group_sizes(df, ["athlete_id"]))
                    )
                    row_count = group_sizes_df.agg(F.sum("count")).first()[0] or 0
            except Exception as error:
                logger.exception("Could not build %s", model.name)
                runs.append(
                    ModelRun(
                        model.name,
                        "failed",
                        time.monotonic() - start_time,
                        error=str(error),
                    )
                )
            else:
                logger.info("Built %s with %d rows", model.name, row_count)
                runs.append(
                    ModelRun(
                        model.name, "built", time.monotonic() - start_time, row_count
                    )
                )
    return runs


def _labelled_row_count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(
        *(lit(value).alias(name) for name, value in labels.items()),
        count("*").alias("row_count"),
    )
