"""Additive effects of hour, weekday and month on CO2 per trip, which are confounded in unadjusted means."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fleetcarbon.catalog import query
from fleetcarbon.dataset import TripData
from fleetcarbon.functions.aggregates import total_co2, trip_count
from fleetcarbon.functions.periods import HOUR, MONTH, WEEKDAY

EFFECTS_SCHEMA = "vehicle_type string, grain string, period bigint, n bigint, avg_co2 double, adjusted_co2 double"


def additive_effects(trips: DataFrame) -> DataFrame:
    """Fit a least-squares model per fleet of CO2 as the mean plus hour, weekday and month effects.

    `adjusted_co2` is the mean plus a period's effect; each grain's effects have a trip-weighted mean of zero.
    The count and sum per combination of periods are sufficient statistics, so Spark aggregates each fleet
    to at most 24 x 7 x 12 rows, and the fit on those rows is exact.
    """
    grains = {grain.name: grain.column for grain in (HOUR, WEEKDAY, MONTH)}

    def fit_effects(cells: pd.DataFrame) -> pd.DataFrame:
        n = cells["n"].to_numpy(float)
        kg = cells["total_co2_kg"].to_numpy(float)
        mean = kg.sum() / n.sum()
        indicators = pd.concat(
            {name: pd.get_dummies(cells[column]) for name, column in grains.items()},
            axis=1,
        )
        design_matrix = indicators.to_numpy(float)
        weights = np.sqrt(n)
        result = indicators.columns.to_frame(index=False, name=["grain", "period"])
        result["n"] = indicators.to_numpy("int64").T @ cells["n"].to_numpy()
        result["avg_co2"] = design_matrix.T @ kg / result["n"]
        effects = np.linalg.lstsq(
            design_matrix * weights[:, None], (kg / n - mean) * weights, rcond=1e-10
        )[0]
        offset = (effects * result["n"]).groupby(result["grain"]).transform(
            "sum"
        ) / n.sum()
        return result.assign(
            vehicle_type=cells["vehicle_type"].iloc[0],
            adjusted_co2=mean + effects - offset,
        )

    trips_with_co2 = trips.dropna(subset=["trip_co2_kgs"])
    cells = trips_with_co2.groupBy("vehicle_type", *grains.values()).agg(
        trip_count(), total_co2()
    )
    return cells.groupBy("vehicle_type").applyInPandas(fit_effects, EFFECTS_SCHEMA)


@query
def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean CO2 per trip by hour, weekday and month, both unadjusted and controlling for the other two."""
    return additive_effects(TripData(spark, data_dir).enriched())
