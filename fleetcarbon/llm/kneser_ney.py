"""Per-class interpolated Kneser-Ney bigram models that back off to counts pooled across all classes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.scratch import keep

DISCOUNT = 0.75

# Symbol for all out-of-vocabulary (OOV) words.
OTHER_WORD = 0


@dataclass(frozen=True)
class BigramModel:
    """P(symbol | previous) = discounted bigram probability (`shares`) + backoff[previous] * lower-order probability.

    An in-vocabulary context backs off to the OOV context, which in turn backs off to `continuation`.
    `bigrams` holds the keys `previous * vocabulary size + symbol` in ascending order, followed by a larger sentinel.
    """

    bigrams: np.ndarray
    shares: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    def probabilities(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        p_given_oov = (
            self._own_shares(OTHER_WORD, symbols)
            + self.backoff[OTHER_WORD] * self.continuation[symbols]
        )
        p_given_previous = (
            self._own_shares(previous, symbols) + self.backoff[previous] * p_given_oov
        )
        return np.where(previous == OTHER_WORD, p_given_oov, p_given_previous)

    def _own_shares(
        self, previous: np.ndarray | int, symbols: np.ndarray
    ) -> np.ndarray:
        keys = previous * len(self.continuation) + symbols
        indices = self.bigrams.searchsorted(keys)
        return np.where(self.bigrams[indices] == keys, self.shares[indices], 0.0)


def fit_bigram_models(
    counts: DataFrame, n_classes: int, n_symbols: int, max_bigrams: int
) -> list[BigramModel]:
    """Fit one model per class from a materialized table of counts `n` keyed by `label`, `previous` and `symbol`.

    Each class's bigrams back off to its continuation counts, then to the pooled continuation counts, and finally
    to a uniform distribution. This smoothing keeps a phrase that is rare in one class from dominating the
    prediction. Totals are computed over all rows, but only the `max_bigrams` most frequent bigrams are collected
    to the driver. The pruned probability mass goes to the backoff weight, so probabilities still sum to 1.
    """

    def to_class_matrix(table: pa.Table) -> np.ndarray:
        matrix = np.zeros((n_classes, n_symbols))
        labels, symbols, values = (column.to_numpy() for column in table.columns)
        matrix[labels, symbols] = values
        return matrix

    context_totals = to_class_matrix(
        counts.groupBy("label", "previous").agg(F.sum("n")).toArrow()
    )
    continuation_counts = to_class_matrix(
        counts.groupBy("label", "symbol").count().toArrow()
    )
    pooled_counts = to_class_matrix(
        counts.groupBy(F.lit(0).alias("all"), "symbol")
        .agg(F.count_distinct("previous"))
        .toArrow()
    )[0]
    pooled_probs = _apply_discount(pooled_counts, np.full(n_symbols, 1 / n_symbols))
    top_bigrams = (
        counts.orderBy(F.desc("n"), "label", "previous", "symbol")
        .limit(max_bigrams)
        .toArrow()
    )
    top_bigrams = top_bigrams.sort_by(
        [("previous", "ascending"), ("symbol", "ascending")]
    )

    models = []
    for label in range(n_classes):
        class_mask = top_bigrams["label"].to_numpy() == label
        previous, symbol, n = (
            top_bigrams[name].to_numpy()[class_mask]
            for name in ("previous", "symbol", "n")
        )
        discounted_probs = (n - DISCOUNT) / context_totals[label, previous]
        models.append(
            BigramModel(
                bigrams=np.append(previous * n_symbols + symbol, n_symbols**2),
                shares=np.append(discounted_probs, 0.0),
                backoff=1 - np.bincount(previous, discounted_probs, n_symbols),
                continuation=_apply_discount(continuation_counts[label], pooled_probs),
            )
        )
    return models


def _apply_discount(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    if not counts.any():
        return lower_order
    discounted_probs = np.maximum(counts - DISCOUNT, 0) / counts.sum()
    return discounted_probs + (1 - discounted_probs.sum()) * lower_order


@dataclass(frozen=True)
class BigramTables:
    """Bigram models for all classes, held in materialized tables of any size with one column per class index i.

    `shares` has the discounted probability `share_i` by `previous` and `symbol`, `backoffs` has `backoff_i` by
    `previous`, and `after_other` has `after_other_i`, the probability given an OOV context, by `symbol`.
    """

    n_classes: int
    shares: DataFrame
    backoffs: DataFrame
    after_other: DataFrame

    def with_probabilities(self, bigrams: DataFrame) -> DataFrame:
        """Add a `p_i` column for each class i with the probability of `symbol` given `previous`."""
        joined = bigrams.join(self.shares, ["previous", "symbol"], "left").join(
            self.backoffs, "previous", "left"
        )
        joined = joined.join(self.after_other, "symbol", "left")

        def class_probability(i: int) -> Column:
            p_given_oov = F.col(f"after_other_{i}")
            p_given_previous = (
                F.coalesce(f"share_{i}", F.lit(0.0))
                + F.coalesce(f"backoff_{i}", F.lit(1.0)) * p_given_oov
            )
            return (
                F.when(F.col("previous") == OTHER_WORD, p_given_oov)
                .otherwise(p_given_previous)
                .alias(f"p_{i}")
            )

        return joined.select(
            *bigrams.columns, *map(class_probability, range(self.n_classes))
        )


def fit_bigram_tables(
    counts: DataFrame, n_classes: int, symbols: DataFrame
) -> BigramTables:
    """Fit the same models as `fit_bigram_models` without pruning, computing and storing them on the cluster.

    `symbols` must list each `symbol` once, including `OTHER_WORD`. Symbol IDs can be arbitrary numbers.
    """
    classes = range(n_classes)
    class_counts = [F.when(F.col("label") == i, F.col("n")) for i in classes]
    context_stats = counts.groupBy("previous").agg(
        *[F.sum(class_counts[i]).alias(f"total_{i}") for i in classes],
        *[
            F.coalesce(
                DISCOUNT * F.count(class_counts[i]) / F.sum(class_counts[i]), F.lit(1.0)
            ).alias(f"backoff_{i}")
            for i in classes
        ],
    )
    context_stats = keep(context_stats)
    discounted_probs = counts.join(context_stats, "previous").groupBy(
        "previous", "symbol"
    )
    discounted_probs = keep(
        discounted_probs.agg(
            *[
                F.max((class_counts[i] - DISCOUNT) / F.col(f"total_{i}")).alias(
                    f"share_{i}"
                )
                for i in classes
            ]
        )
    )

    continuation_aggs = {f"contexts_{i}": F.count(class_counts[i]) for i in classes} | {
        "pooled": F.count_distinct("previous")
    }
    continuation_counts = counts.groupBy("symbol").agg(
        *[expr.alias(name) for name, expr in continuation_aggs.items()]
    )
    symbol_stats = symbols.join(continuation_counts, "symbol", "left").fillna(0)
    totals = symbol_stats.agg(
        F.count("*").alias("n_symbols"),
        *[
            F.struct(F.sum(name), F.count_if(F.col(name) > 0)).alias(name)
            for name in continuation_aggs
        ],
    ).first()

    def smooth_counts(count_col: str, lower_order: Column) -> Column:
        total, n_seen = totals[count_col]
        if not total:
            return lower_order
        return (
            F.greatest(F.col(count_col) - DISCOUNT, F.lit(0.0))
            + DISCOUNT * n_seen * lower_order
        ) / total

    pooled_probs = smooth_counts("pooled", F.lit(1 / totals["n_symbols"]))
    oov_stats = context_stats.filter(F.col("previous") == OTHER_WORD).first()
    p_given_oov = {
        f"after_other_{i}": F.coalesce(f"share_{i}", F.lit(0.0))
        + (oov_stats[f"backoff_{i}"] if oov_stats else 1.0)
        * smooth_counts(f"contexts_{i}", pooled_probs)
        for i in classes
    }
    symbol_stats = symbol_stats.join(
        discounted_probs.filter(F.col("previous") == OTHER_WORD), "symbol", "left"
    ).withColumns(p_given_oov)
    backoffs = context_stats.select("previous", *[f"backoff_{i}" for i in classes])
    return BigramTables(
        n_classes,
        discounted_probs,
        backoffs,
        keep(symbol_stats.select("symbol", *p_given_oov)),
    )
