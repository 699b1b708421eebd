"""Model evaluation on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from touchline.operators.frames import create_small_dataframe
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OUTCOMES = ("home", "draw", "away")


def outcome_baseline(training: DataFrame) -> list[str]:
    """Return SQL for ``baseline_<outcome>`` columns: each outcome's share of the training set."""
    counts = dict(training.groupBy("outcome").count().collect()) or dict.fromkeys(
        OUTCOMES, 1
    )
    total = sum(counts.values())
    return [
        f"{counts.get(outcome, 0)} / {total} AS baseline_{outcome}"
        for outcome in OUTCOMES
    ]


def log_loss(prefix: str) -> str:
    """Return SQL for the mean log loss of the ``<prefix><outcome>`` probability columns."""
    decode_args = ", ".join(f"'{outcome}', {prefix}{outcome}" for outcome in OUTCOMES)
    return f"avg(-ln(decode(outcome, {decode_args})))"


def poisson_deviance(expected: str) -> str:
    """Return SQL for the mean Poisson deviance between ``goals`` and ``expected``."""
    return f"avg(2 * (if(goals > 0, goals * ln(goals / {expected}), 0) - goals + {expected}))"


def publish_with_metrics(
    warehouse: Warehouse,
    table_name: str,
    predictions: DataFrame,
    held_out: str,
    measure: str,
    model: str,
    baseline: str,
) -> DataFrame:
    """Store predictions, and in ``model_quality/<name>`` their error beside a naive baseline's.

    ``held_out`` selects the rows to score; ``model`` and ``baseline`` are SQL aggregates. Columns
    whose name starts with ``baseline`` serve only this report and are not returned.
    """
    stored = warehouse.table(table_name).replace(predictions)
    metrics = stored.where(held_out).selectExpr("count(*)", model, baseline).first()
    log.info(
        "%s: %s on %d held-out rows is %s, baseline %s", table_name, measure, *metrics
    )
    report = create_small_dataframe(
        warehouse.spark,
        [(measure, *metrics)],
        "measure string, held_out_rows bigint, model double, baseline double",
    )
    warehouse.table(f"model_quality/{table_name}").replace(report.coalesce(1))
    return stored.drop(
        *(column for column in stored.columns if column.startswith("baseline"))
    )
