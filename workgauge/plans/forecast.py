"""Publish forecasts together with their evaluation metrics on held-out data."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from workgauge.operators import forecasts
from workgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def forecast_unemployment(
    unemployment: DataFrame, start_date: date, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Publish and return six months of forecasts from `start_date`, and the model and naive baseline errors."""
    predictions = forecasts.forecast_rates(unemployment, start_date)
    return _publish(
        warehouse, "unemployment_forecasts", predictions, forecasts.forecast_errors
    )


def predict_tightening(
    vacancy_facts: DataFrame, start_date: date, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Publish and return the probability of tightening per quarter from `start_date`, and the evaluation metrics."""
    predictions = forecasts.predict_tightening(vacancy_facts, start_date)
    return _publish(
        warehouse, "tightening_predictions", predictions, forecasts.prediction_quality
    )


def _publish(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    draft = warehouse.draft()
    predictions = draft.write(name, predictions)
    scores = draft.write(f"{name}_scores", evaluate(predictions))
    draft.publish()
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s on held-out figures: %s",
            name,
            [row.asDict() for row in scores.collect()],
        )
    return predictions, scores
