"""Model evaluation on holdout data against a naive baseline."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def approx_median(column: str) -> Column:
    """Approximate the median to within 0.1% rank error. As a baseline it performs almost like the exact median."""
    return F.percentile_approx(column, 0.5, 1000)


def compute_mae(
    df: DataFrame, actual: str, predicted: str, baseline: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and the mean absolute errors `model_mae` and `baseline_mae`."""
    predictions = {"model_mae": F.col(predicted), "baseline_mae": baseline}
    mae_exprs = [
        F.avg(F.abs(prediction - F.col(actual))).alias(name)
        for name, prediction in predictions.items()
    ]
    return df.groupBy(*by).agg(F.count("*").alias("n"), *mae_exprs)


def report_errors(warehouse: Warehouse, table_name: str, metrics: DataFrame) -> None:
    """Save and log a model's error metrics, overall or per fleet."""
    warehouse.write(table_name, metrics)
    for row in warehouse.read(table_name).collect():
        log.info("%s: %s", table_name, row.asDict())
