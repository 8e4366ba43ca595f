"""A lookup-table model that estimates a target's mean and variance within groups (cells) of similar trips.

Fitting is a single aggregation and scoring is a few joins, so the model scales without sampling, tolerates
missing inputs and is interpretable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetcarbon.operators.frames import join_nulls_equal
from fleetcarbon.sources.warehouse import Warehouse

# Weight of the pooled variance, as a pseudo-count of trips, when smoothing a cell's own variance.
VARIANCE_PRIOR_TRIPS = 5

# Targets are log-transformed, so this floor corresponds to a relative uncertainty of about 3%.
MIN_VARIANCE = 0.001


@dataclass(frozen=True)
class Grouping:
    """Two integer keys that group trips into cells, and a target to estimate. All three are SQL expressions."""

    name: str
    first: str
    second: str
    target: str

    @property
    def keys(self) -> list[str]:
        return [f"CAST({key} AS BIGINT)" for key in (self.first, self.second)]

    @property
    def mean(self) -> str:
        return f"{self.name}_mean"

    @property
    def variance(self) -> str:
        return f"{self.name}_variance"


class CellModel:
    """A model stored as a table of the target's count, mean and variance per grouping and cell.

    Estimates follow a random-effects model: cells with fewer trips shrink more towards the global mean
    and have higher uncertainty. Unseen cells fall back to the global mean.
    """

    def __init__(self, warehouse: Warehouse, name: str, groupings: Sequence[Grouping]):
        self.warehouse = warehouse
        self.name = name
        self.groupings = groupings

    def fit(self, df: DataFrame) -> None:
        """Fit the model and overwrite its table. Null keys form regular cells; null targets are excluded."""
        stack_rows = [
            f"'{g.name}', {', '.join(g.keys)}, CAST({g.target} AS DOUBLE)"
            for g in self.groupings
        ]
        cells = (
            df.selectExpr(
                f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (grouping, first, second, target)"
            )
            .filter(F.col("target").isNotNull())
            .groupBy("grouping", "first", "second")
            .agg(
                F.count("*").alias("n"),
                F.avg("target").alias("mean"),
                F.var_pop("target").alias("variance"),
            )
        )
        self.warehouse.write(self.name, cells)

    def expect(self, df: DataFrame) -> DataFrame:
        """Add each grouping's estimated mean and variance from the saved model, or nulls if it had no training rows.

        The cells have no broadcast hint, so Spark only broadcasts them when the stored table is small enough.
        """
        cells = self.warehouse.read(self.name)
        summaries = {row.grouping: row for row in _summarize(cells).collect()}
        for g in self.groupings:
            if g.name in summaries:
                df = _with_estimates(
                    df, g, cells.filter(F.col("grouping") == g.name), summaries[g.name]
                )
            else:
                df = df.withColumns(
                    dict.fromkeys([g.mean, g.variance], F.lit(None).cast("double"))
                )
        return df

    def consensus(self) -> Column:
        """Return the weighted mean of the estimates added by `expect`. The groupings must share one target.

        The groupings overlap, so estimates are weighted by inverse squared variance rather than inverse variance.
        """
        weighted_sum = " + ".join(
            f"{g.mean} / pow({g.variance}, 2)" for g in self.groupings
        )
        total_weight = " + ".join(f"1 / pow({g.variance}, 2)" for g in self.groupings)
        return F.expr(f"({weighted_sum}) / ({total_weight})")


def _summarize(cells: DataFrame) -> DataFrame:
    """Compute the target's global mean, global variance and pooled within-cell variance per grouping."""
    return cells.groupBy("grouping").agg(
        F.expr("sum(n * mean) / sum(n) AS overall_mean"),
        F.expr(
            "sum(n * (variance + mean * mean)) / sum(n) - pow(sum(n * mean) / sum(n), 2) AS overall_variance"
        ),
        F.expr("try_divide(sum(n * variance), sum(n - 1)) AS within"),
    )


def _with_estimates(
    df: DataFrame, grouping: Grouping, cells: DataFrame, summary: Row
) -> DataFrame:
    within_var = max(
        summary.overall_variance if summary.within is None else summary.within,
        MIN_VARIANCE,
    )
    between_var = max(summary.overall_variance - within_var, MIN_VARIANCE)
    # Weight of the global mean, as a pseudo-count of trips added to each cell.
    prior_trips = within_var / between_var
    smoothed_var = f"(n * variance + {VARIANCE_PRIOR_TRIPS * within_var!r}D) / (n - 1 + {VARIANCE_PRIOR_TRIPS})"
    estimates = cells.selectExpr(
        "first AS _first",
        "second AS _second",
        f"(n * mean + {prior_trips * summary.overall_mean!r}D) / (n + {prior_trips!r}D) AS {grouping.mean}",
        f"greatest({smoothed_var}, {MIN_VARIANCE}D) * (1 + 1 / (n + {prior_trips!r}D)) AS {grouping.variance}",
    )
    join_keys = ["_first", "_second"]
    keyed = df.withColumns(dict(zip(join_keys, map(F.expr, grouping.keys))))
    defaults = {
        grouping.mean: summary.overall_mean,
        grouping.variance: within_var + between_var,
    }
    return (
        join_nulls_equal(keyed, estimates, join_keys, "left")
        .drop(*join_keys)
        .fillna(defaults)
    )
