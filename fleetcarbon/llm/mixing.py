"""Mixing a corpus to target weights when a document may belong to several domains, in built-in functions.

A naive Bayes classifier, fitted to a labelled table, gives each text a posterior over the domains. A text of t
tokens that is drawn at rate r then adds r * t * p(d) tokens to domain d in expectation. Projected gradient
descent finds bounded non-negative rates that bring those sums to their targets in the least-squares sense.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.columns import text_key, text_or_empty
from fleetcarbon.llm.scratch import Store, keep, working_tables
from fleetcarbon.operators.frames import fresh_name

TOKEN_PATTERN = r"\S+"

# These two bound the classifier, which is broadcast.
FEATURE_BUCKETS = 2**15
MAX_DOMAINS = 64

POOLED_SHARE = 0.1
# Evidence is summed in whole millionths, so that it does not depend on the order of addition.
EVIDENCE_UNIT = 1e-6
STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class MixtureConfig:
    """The wanted mixture.

    `shares` fixes the share of tokens of some domains. One in `ceilings` starts from its share of the corpus, and
    its target never exceeds the given share of the mixture. The others divide the rest by their size to the power of
    `flattening`: 1 keeps their proportions and 0 makes them equal. Domains without tokens are left out and the
    shares scaled to add up to 1. No document is drawn more than `max_rate` times in expectation.

    A domain that cannot fill its share of the `budget` of tokens gives what it can, and the others make up for it
    as far as they can. Without a `budget` it is the corpus's size; then no domain gives over `max_use` of what it
    can, nor over its entry in `shares` of that size, and `flattening` only shows if `max_rate` allows repeats.
    The fit ends when a step moves no domain by more than `tolerance` of the budget.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    flattening: float = 0.5
    max_rate: float = 1.0
    budget: float | None = None
    max_use: float = 0.9
    tolerance: float = 2e-4
    seed: int = 0
    ceilings: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self):
        if (
            min([0, *self.shares.values(), *self.ceilings.values()]) < 0
            or self.max_rate <= 0
            or self.tolerance <= 0
        ):
            raise ValueError(
                "Shares and ceilings must not be negative, and max_rate and tolerance must be positive"
            )

    def targets(self, available: Mapping[str, float]) -> dict[str, float]:
        """The tokens wanted of each domain, given those that there are."""
        shares = self._filled_shares(available)
        size = sum(available.values())
        limits = {domain: self.max_rate * available[domain] for domain in shares}
        if self.budget is None:
            fixed = {
                domain: shares[domain] * size
                for domain in shares
                if domain in self.shares
            }
            limits = {
                domain: min(self.max_use * limit, fixed.get(domain, size))
                for domain, limit in limits.items()
            }
        ceilings = {
            domain: self.ceilings[domain]
            for domain in shares
            if domain in self.ceilings
        }
        budget = min(
            size if self.budget is None else self.budget,
            _compute_max_token_budget(limits, ceilings),
        )
        limits |= {
            domain: min(limits[domain], ceiling * budget)
            for domain, ceiling in ceilings.items()
        }
        return dict.fromkeys(available, 0.0) | _allocate_budget(budget, shares, limits)

    def _filled_shares(self, available: Mapping[str, float]) -> dict[str, float]:
        present = {
            domain: n
            for domain, n in available.items()
            if n > 0 and self.ceilings.get(domain) != 0
        }
        size = sum(present.values())
        shares = {
            name: min(top, present[name] / size)
            for name, top in self.ceilings.items()
            if name in present
        }
        shares |= {
            domain: share for domain, share in self.shares.items() if domain in present
        }
        sizes = {
            domain: tokens**self.flattening
            for domain, tokens in present.items()
            if domain not in shares
        }
        rest = max(0.0, 1 - sum(shares.values()))
        shares |= {
            domain: rest * size / sum(sizes.values()) for domain, size in sizes.items()
        }
        return {
            domain: share / sum(shares.values())
            for domain, share in shares.items()
            if share > 0
        }


def _compute_max_token_budget(
    limits: Mapping[str, float], ceilings: Mapping[str, float]
) -> float:
    """The most tokens that the domains can give together while none exceeds its ceiling's share of them."""
    total = sum(limits.values())
    free = dict(limits)
    room = 1.0
    for domain in sorted(
        ceilings, key=lambda name: limits[name] / ceilings[name], reverse=True
    ):
        del free[domain]
        room -= ceilings[domain]
        if round(room, 12) > 0:
            total = min(total, sum(free.values()) / room)
    return total


def _allocate_budget(
    budget: float, shares: Mapping[str, float], limits: Mapping[str, float]
) -> dict[str, float]:
    """Divide a budget by shares. The scarcest domains go first, so what they cannot give falls to the others."""
    order = sorted(shares, key=lambda name: limits[name] / shares[name])
    targets = {}
    for place, domain in enumerate(order):
        targets[domain] = min(
            limits[domain],
            budget * (shares[domain] / sum(shares[name] for name in order[place:])),
        )
        budget -= targets[domain]
    return targets


@dataclass(frozen=True)
class DomainClassifier:
    """`evidence` has one row per word `bucket` and, for the domain at index i, a column `evidence_i`."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    evidence: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted rates: a stored row per distinct text, and the tokens by domain that there are, are wanted and will be."""

    rates: DataFrame
    available: Mapping[str, float]
    targets: Mapping[str, float]
    expected: Mapping[str, float]
    seed: int


def _tokenize() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(TOKEN_PATTERN), 0)


def _hash_to_bucket(token: str) -> Column:
    return F.hash(token).bitwiseAND(FEATURE_BUCKETS - 1).alias("bucket")


def _total(terms: Sequence[Column]) -> Column:
    return reduce(operator.add, terms)


def fit_domain_classifier(labelled: DataFrame) -> DomainClassifier:
    """Fit to every row of a table of `text` and `domain`. Rows without a domain are skipped.

    If no row has one, all texts belong to the one domain `unlabelled`. More than `MAX_DOMAINS` are an error.
    """
    labelled = labelled.select("text", F.col("domain").cast("string")).filter(
        F.col("domain").isNotNull()
    )
    sizes = dict(sorted(labelled.groupBy("domain").count().take(MAX_DOMAINS + 1))) or {
        "unlabelled": 1
    }
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"At most {MAX_DOMAINS} domains can be mixed")
    numbers = range(len(sizes))
    number = (F.array_position(F.lit(list(sizes)), F.col("domain")) - 1).alias("number")
    tokens = labelled.select(number, "text").select(
        "number", F.explode(_tokenize()).alias("token")
    )
    by_domain = [F.count_if(F.col("number") == i).alias(f"n_{i}") for i in numbers]
    counts = keep(tokens.groupBy(_hash_to_bucket("token")).agg(*by_domain))

    totals = [
        total or 0 for total in counts.agg(*[F.sum(f"n_{i}") for i in numbers]).first()
    ]
    pooled = _total([F.col(f"n_{i}") for i in numbers]) / max(sum(totals), 1)
    lifts = [
        (1 - POOLED_SHARE) * F.col(f"n_{i}") / max(totals[i], 1) / pooled + POOLED_SHARE
        for i in numbers
    ]
    evidence = [
        (F.log(lift) / EVIDENCE_UNIT).cast("bigint").alias(f"evidence_{i}")
        for i, lift in enumerate(lifts)
    ]
    log_priors = [math.log(size / sum(sizes.values())) for size in sizes.values()]
    return DomainClassifier(list(sizes), log_priors, counts.select("bucket", *evidence))


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Per distinct text: `text_key`, `copies`, `n_tokens` and, for the domain at index i, its posterior `p_i`.

    Words are not independent, so their evidence is divided by the root of their number. That keeps posteriors soft.
    """
    numbers = range(len(classifier.domains))
    tokens = docs.select(text_key().alias("text_key"), "text")
    tokens = tokens.select(
        "text_key", F.posexplode_outer(_tokenize()).alias("position", "token")
    )
    weighed = tokens.select("text_key", "position", _hash_to_bucket("token")).join(
        F.broadcast(classifier.evidence), "bucket", "left"
    )
    summed = weighed.groupBy("text_key").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("copies"),
        F.coalesce(F.max("position") + 1, F.lit(0)).cast("bigint").alias("n_tokens"),
        *[F.sum(f"evidence_{i}").alias(f"evidence_{i}") for i in numbers],
    )
    scale = F.try_divide(F.lit(EVIDENCE_UNIT), F.col("copies") * F.sqrt("n_tokens"))
    logits = {
        f"p_{i}": classifier.log_priors[i]
        + F.coalesce(F.col(f"evidence_{i}") * scale, F.lit(0.0))
        for i in numbers
    }
    rows = summed.withColumns(logits).withColumn("top", F.array_max(F.array(*logits)))
    rows = rows.withColumns(
        {name: F.exp(F.col(name) - F.col("top")) for name in logits}
    )
    rows = rows.withColumn("whole", _total([F.col(name) for name in logits]))
    return rows.select(
        "text_key",
        "copies",
        "n_tokens",
        *[(F.col(p) / F.col("whole")).alias(p) for p in logits],
    )


def fit_mixture(
    docs: DataFrame, classifier: DomainClassifier, recipe: MixtureConfig
) -> Mixture:
    """Fit a rate to every text of `docs`. Tokens are runs of characters other than ASCII white space.

    If the targets cannot be met within the bounds, the rates come as close as they can; `Mixture.expected` shows
    how close. Equal texts get equal rates. Null and blank texts have no tokens, the prior as posterior and rate 0.
    Texts of any length are read whole, only `text` is read, and no rows give no rates.
    """
    domains = classifier.domains
    with working_tables(docs.sparkSession) as store:
        texts = store(domain_posteriors(docs, classifier))
        available = _expected_tokens(texts.withColumn("rate", F.lit(1.0)), domains)
        targets = recipe.targets(available)
        fitted, expected = _optimize_sampling_rates(
            texts, available, targets, recipe, store
        )
        posteriors = F.map_from_arrays(
            F.lit(list(domains)), F.array(*[f"p_{i}" for i in range(len(domains))])
        )
        rate = F.when(F.col("n_tokens") > 0, F.round("rate", 9)).otherwise(0.0)
        rates = keep(
            fitted.select(
                "text_key",
                "n_tokens",
                posteriors.alias("posteriors"),
                rate.alias("rate"),
            )
        )
    return Mixture(rates, available, targets, expected, recipe.seed)


def _expected_tokens(texts: DataFrame, domains: Sequence[str]) -> dict[str, float]:
    drawn = F.col("rate") * F.col("copies") * F.col("n_tokens")
    sums = texts.agg(
        *[F.sum(drawn * F.col(f"p_{i}")) for i in range(len(domains))]
    ).first()
    return {domain: tokens or 0.0 for domain, tokens in zip(domains, sums)}


def _optimize_sampling_rates(
    texts: DataFrame,
    available: Mapping[str, float],
    targets: Mapping[str, float],
    recipe: MixtureConfig,
    store: Store,
) -> tuple[DataFrame, dict[str, float]]:
    """Minimise the sum over domains of (expected - target)^2 / available, starting from equal rates.

    With texts weighted by their tokens the gradient's Lipschitz constant is 1, so unit steps always converge.
    A step is one aggregation that returns a number per domain; the rates themselves stay on the cluster.
    """
    domains = list(available)
    budget = sum(targets.values())
    even = min(recipe.max_rate, budget / sum(available.values())) if budget else 0.0
    texts = texts.withColumn("rate", F.lit(even))
    expected = {domain: even * tokens for domain, tokens in available.items()}
    for step in count(1):
        excess = [
            (
                (expected[name] - targets[name]) / available[name]
                if available[name]
                else 0.0
            )
            for name in domains
        ]
        gradient = _total([F.col(f"p_{i}") * share for i, share in enumerate(excess)])
        projected = F.least(
            F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(recipe.max_rate)
        )
        texts = texts.withColumn("rate", projected)
        if step % STEPS_PER_CHECKPOINT == 0:
            texts = store(texts)
        before, expected = expected, _expected_tokens(texts, domains)
        if (
            max(abs(expected[name] - before[name]) for name in domains)
            <= recipe.tolerance * budget
        ):
            return texts, expected


def _with_sample_counts(docs: DataFrame, mixture: Mixture, name: str) -> DataFrame:
    """Append a struct of each row's fitted figures and `n_draws`: its rate, rounded up or down by a hash."""
    key = fresh_name()
    rates = mixture.rates.select(
        F.col("text_key").alias(key),
        F.struct("n_tokens", "posteriors", "rate").alias(name),
    )
    chance = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id", key), 32)
        / 2.0**32
    )
    drawn = F.col(name).withField("n_draws", F.floor(F.col(name)["rate"] + chance))
    return (
        docs.withColumn(key, text_key())
        .join(rates, key, "left")
        .withColumn(name, drawn)
        .drop(key)
    )


def with_sampling_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Append `n_tokens`, `posteriors` by domain, `rate` and `n_draws` to the rows that a mixture was fitted to.

    A draw depends on the seed, `doc_id` and `text` alone, so reruns and repeated rows draw alike; a null id is
    as good as any. Other columns are passed on, unless they have a result's name.
    """
    fitted = fresh_name()
    fields = {
        name: F.col(fitted)[name]
        for name in ("n_tokens", "posteriors", "rate", "n_draws")
    }
    return _with_sample_counts(docs, mixture, fitted).withColumns(fields).drop(fitted)


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each row as often as `with_rates` draws it, with all its columns as they were."""
    fitted, copy = fresh_name(), fresh_name()
    copies = F.explode(F.array_repeat(F.lit(0), F.col(fitted)["n_draws"].cast("int")))
    return (
        _with_sample_counts(docs, mixture, fitted)
        .withColumn(copy, copies)
        .drop(fitted, copy)
    )
