"""Toxicity scoring with two class-conditional Kneser-Ney language models.

A text's `evidence` is its per-word log-likelihood ratio between the toxic and the non-toxic model. A logistic
calibration curve, fitted to the labelled rows, converts the evidence to a probability.

The models share one vocabulary. A word, or failing that its longest stem, gets its own symbol if its frequency differs
significantly between classes. All other words share one symbol, so their sampling noise cancels instead of adding up.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.columns import (
    text_key,
    text_or_empty,
    with_struct_fields,
    join_sparse_lookup,
)
from fleetcarbon.llm.kneser_ney import (
    OTHER_WORD,
    BigramModel,
    BigramTables,
    fit_bigram_models,
    fit_bigram_tables,
)
from fleetcarbon.llm.scratch import Store, keep, working_tables
from fleetcarbon.llm.words import (
    LOW_BYTES,
    NOT_ASCII_PUNCTUATION,
    Words,
    eight_bytes_at,
    mix,
    shingle_sets,
)
from fleetcarbon.llm.workers import (
    Batches,
    map_batches,
    map_texts,
    record_array,
    text_slices,
)
from fleetcarbon.operators.frames import fresh_name

STEM_BYTES = (4, 5, 6, 7)

# Critical value of the G-test (log-likelihood ratio) statistic at p = 0.001.
MIN_SIGNIFICANCE = 10.8
# In a large training set even small differences are significant, so also require a 2x rate ratio between classes.
MIN_RATE_RATIO = 2

# A model within both limits is broadcast. A larger one is stored in tables and applied by join, with the same scores.
MAX_TERMS = 100_000
MAX_BIGRAMS = 1_000_000

THRESHOLD = 0.5
FAMILY_SHINGLE_WORDS = 5
FAMILY_SHINGLES = 16
SCREEN_BITS = 20
BYTES_PER_TALLY = 2**21

# Evidence is heavy-tailed, so the calibration curve is fitted to asinh(evidence / scale), in bins of 0.01.
EVIDENCE_SCALE = 0.02
CURVE_RIDGE = 0.1


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), NOT_ASCII_PUNCTUATION)


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, term hashes) for each stem length, shortest first, and then for whole words."""
    prefixes = eight_bytes_at(words.data)[words.starts]
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(words.sizes >= size)
        yield word_indices, mix(prefixes[word_indices] & LOW_BYTES[size])
    yield np.arange(len(prefixes)), words.hashes()


class Vocabulary:
    """Mapping from term hashes to symbols, which are numbered from 1."""

    def __init__(self, terms: np.ndarray):
        self._terms = np.sort(terms)
        self._screen = np.zeros(2**SCREEN_BITS, dtype=bool)
        self._screen[self._terms >> (64 - SCREEN_BITS)] = True

    def __len__(self) -> int:
        return len(self._terms) + 1

    def bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current symbol for each word. A text's first word follows `OTHER_WORD`."""
        symbols = np.full(len(words.starts), OTHER_WORD)
        for word_indices, hashes in _terms(words):
            candidates = np.flatnonzero(
                self._screen[(hashes >> (64 - SCREEN_BITS)).view(np.int64)]
            )
            term_indices = self._terms.searchsorted(hashes[candidates])
            is_known = self._terms.take(term_indices, mode="clip") == hashes[candidates]
            symbols[word_indices[candidates[is_known]]] = term_indices[is_known] + 1
        previous = np.concatenate([[OTHER_WORD], symbols])
        previous[words.bounds] = OTHER_WORD
        return previous[:-1], symbols

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Map symbols to signed term hashes, which are stable across vocabularies. `OTHER_WORD` maps to itself."""
        return np.concatenate([[OTHER_WORD], self._terms.view(np.int64)])[symbols]


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    ordinary: BigramModel
    toxic: BigramModel
    intercept: float = 0.0
    slope: float = 1.0

    def assess(self, texts: pa.Array) -> pa.StructArray:
        words = _words(texts)
        previous, symbols = self.vocabulary.bigrams(words)
        known_indices = np.flatnonzero(previous | symbols)
        oov_symbol = np.array([OTHER_WORD])
        log_ratios = np.repeat(self._log_ratios(oov_symbol, oov_symbol), len(symbols))
        log_ratios[known_indices] = self._log_ratios(
            previous[known_indices], symbols[known_indices]
        )
        evidence = np.bincount(words.owners(), log_ratios, len(texts)) / np.maximum(
            words.counts, 1
        )
        score = _logistic(
            self.intercept + self.slope * np.arcsinh(evidence / EVIDENCE_SCALE)
        )
        return record_array(
            evidence=evidence, score=np.where(words.counts > 0, score, 0.0)
        )

    def with_assessment(self, docs: DataFrame, name: str) -> DataFrame:
        """Add a struct column `name` with each row's `evidence` and `score`."""
        spark = docs.sparkSession
        schema = "evidence double, score double"
        model = spark.sparkContext.broadcast(self)
        return docs.withColumn(
            name,
            map_texts(
                spark, lambda texts: model.value.assess(texts), schema, text_or_empty()
            ),
        )

    def _log_ratios(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return np.log(
            self.toxic.probabilities(previous, symbols)
            / self.ordinary.probabilities(previous, symbols)
        )


@dataclass(frozen=True)
class StoredToxicityModel:
    """A table-backed model too large to broadcast. `terms.key` is each term's hash and its symbol in `bigrams`."""

    terms: DataFrame
    bigrams: BigramTables
    intercept: float = 0.0
    slope: float = 1.0

    def with_assessment(self, docs: DataFrame, name: str) -> DataFrame:
        """Add a struct column `name` with each row's `evidence` and `score`."""
        with working_tables(docs.sparkSession) as store:
            texts = store(
                docs.select(
                    text_key().alias("id"), text_or_empty().alias("text")
                ).dropDuplicates(["id"])
            )
            bigrams = self.bigrams.with_probabilities(
                _joined_bigrams(texts, self.terms, "id")
            )
            evidence = F.sum(F.col("n") * F.log(F.col("p_1") / F.col("p_0"))) / F.sum(
                "n"
            )
            scores = keep(bigrams.groupBy("id").agg(evidence.alias("evidence")))
        logit = float(self.intercept) + float(self.slope) * F.asinh(
            F.col("evidence") / EVIDENCE_SCALE
        )
        join_key = fresh_name()
        score = (0.5 + 0.5 * F.tanh(logit / 2)).alias("score")
        scores = scores.select(
            F.col("id").alias(join_key), F.struct("evidence", score).alias(name)
        )
        default_score = F.struct(
            F.lit(0.0).alias("evidence"), F.lit(0.0).alias("score")
        )
        joined = (
            docs.withColumn(join_key, text_key())
            .join(scores, join_key, "left")
            .drop(join_key)
        )
        return joined.withColumn(name, F.coalesce(name, default_score))


Model = ToxicityModel | StoredToxicityModel


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_toxicity_model(
    labelled: DataFrame, max_terms: int = MAX_TERMS, max_bigrams: int = MAX_BIGRAMS
) -> Model:
    """Fit a model on all rows of a DataFrame with `text` and `label` (1 for toxic, 0 for non-toxic).

    Rows with a null or any other label are skipped. Exact and near duplicates count once per label; otherwise the rare
    words of one heavily duplicated text would look toxic. With no toxic rows, or empty input, nothing scores as toxic.
    Every significant term and every bigram is used; the two limits only determine whether the model is broadcast.
    """
    with working_tables(labelled.sparkSession) as store:
        examples = _one_per_family(labelled, store)
        terms = store(_significant_terms(examples))
        model = _broadcast_model(examples, terms, max_terms, max_bigrams, store)
        return _calibrated(model or _stored_model(examples, terms, store), examples)


def _broadcast_model(
    examples: DataFrame,
    terms: DataFrame,
    max_terms: int,
    max_bigrams: int,
    store: Store,
) -> ToxicityModel | None:
    """Fit an in-memory model, or return None if it would exceed `max_terms` or `max_bigrams`."""
    if terms.count() > max_terms:
        return None
    vocabulary = Vocabulary(terms.toArrow()["key"].to_numpy().view(np.uint64))
    broadcast_vocabulary = examples.sparkSession.sparkContext.broadcast(vocabulary)
    counts = _tally(
        examples, lambda words: _bigram_keys(words, broadcast_vocabulary.value)
    ).select(
        "label",
        F.expr(f"key div {len(vocabulary)} AS previous"),
        F.expr(f"key % {len(vocabulary)} AS symbol"),
        "n",
    )
    counts = store(_summed(counts))
    if counts.count() > max_bigrams:
        return None
    return ToxicityModel(
        vocabulary, *fit_bigram_models(counts, 2, len(vocabulary), max_bigrams)
    )


def _stored_model(
    examples: DataFrame, terms: DataFrame, store: Store
) -> StoredToxicityModel:
    counts = store(_summed(_joined_bigrams(examples, terms, "label")))
    symbols = terms.union(examples.sparkSession.range(OTHER_WORD, OTHER_WORD + 1)).toDF(
        "symbol"
    )
    return StoredToxicityModel(keep(terms), fit_bigram_tables(counts, 2, symbols))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("label", "previous", "symbol").agg(F.sum("n").alias("n"))


def _joined_bigrams(texts: DataFrame, terms: DataFrame, key_col: str) -> DataFrame:
    """Count bigrams per text, returning `key_col`, the term keys `previous` and `symbol`, and the count `n`.

    `texts` must be a materialised table with a unique `id` and `text`. A join finds the terms in each text, so a
    task only needs the vocabulary of the texts it is processing.
    """

    def extract_terms(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                text_indices, hashes = _distinct_terms(_words(batch["text"][chunk]))
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk].take(text_indices),
                        "key": hashes.view(np.int64),
                    }
                )

    def count_bigrams(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                vocabulary = Vocabulary(
                    batch["terms"][chunk].flatten().unique().to_numpy().view(np.uint64)
                )
                pairs = np.stack(_bigram_keys(_words(batch["text"][chunk]), vocabulary))
                (indices, keys), n = np.unique(pairs, axis=1, return_counts=True)
                previous, symbols = map(
                    vocabulary.keys, np.divmod(keys, len(vocabulary))
                )
                data = {
                    key_col: batch[key_col][chunk].take(indices),
                    "previous": previous,
                    "symbol": symbols,
                    "n": n,
                }
                yield pa.record_batch(data)

    dtypes = dict(texts.dtypes)
    text_terms = map_batches(
        texts.select("id", "text"), extract_terms, f"id {dtypes['id']}, key bigint"
    )
    text_terms = (
        text_terms.join(terms, "key", "semi")
        .groupBy("id")
        .agg(F.collect_list("key").alias("terms"))
    )
    schema = f"{key_col} {dtypes[key_col]}, previous bigint, symbol bigint, n bigint"
    return map_batches(texts.join(text_terms, "id", "left"), count_bigrams, schema)


def _lowest_shingles(texts: pa.Array) -> pa.Array:
    sketches = [
        shingles[:FAMILY_SHINGLES].view(np.int64)
        for shingles in shingle_sets(texts, FAMILY_SHINGLE_WORDS)
    ]
    return pa.array(sketches, pa.list_(pa.int64()))


def _one_per_family(labelled: DataFrame, store: Store) -> DataFrame:
    """Drop near duplicates: rows sharing most of their bottom-k shingle hashes with earlier rows of the same label."""
    sketch = map_texts(
        labelled.sparkSession, _lowest_shingles, "array<bigint>", F.col("text")
    )
    df = labelled.select(
        F.col("label").cast("int"), text_or_empty().alias("text")
    ).filter(F.col("label").isin(0, 1))
    dedup_columns = {
        "sample": sketch,
        "turn": F.xxhash64("text"),
        "row": F.monotonically_increasing_id(),
    }
    df = store(df.withColumns(dedup_columns))

    # Order by text hash so the result does not depend on how the rows are partitioned.
    sort_key = F.struct("turn", "row").alias("place")
    shingles = df.select(
        "label",
        sort_key,
        F.size("sample").alias("size"),
        F.explode("sample").alias("shingle"),
    )
    first_seen = shingles.groupBy("shingle", "label").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    overlaps = shingles.join(
        store(first_seen.filter(F.col("n") > 1)), ["shingle", "label"]
    ).filter("place != first")
    near_duplicates = (
        overlaps.groupBy("place.row", "size")
        .count()
        .filter(2 * F.col("count") > F.col("size"))
    )
    flagged = join_sparse_lookup(
        df, F.col("row"), store(near_duplicates.select("row")), "variant"
    )
    return store(
        flagged.filter(F.col("variant").isNull()).select(
            F.col("row").alias("id"), "label", "text"
        )
    )


def _tally(
    examples: DataFrame, extract_keys: Callable[[Words], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Compute partial counts `n` by `label` and `key`. `extract_keys` returns parallel (text indices, keys) arrays."""

    def count_keys(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_slices(batch["text"], BYTES_PER_TALLY):
                text_indices, keys = extract_keys(_words(batch["text"][chunk]))
                labels = batch["label"][chunk].to_numpy()[text_indices]
                for label in (0, 1):
                    unique_keys, n = np.unique(
                        keys[labels == label], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "label": np.full(len(n), label),
                            "key": unique_keys.view(np.int64),
                            "n": n,
                        }
                    )

    return map_batches(examples, count_keys, "label bigint, key bigint, n bigint")


def _bigram_keys(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    previous, symbols = vocabulary.bigrams(words)
    return words.owners(), previous * len(vocabulary) + symbols


def _distinct_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    word_indices, hashes = map(np.concatenate, zip(*_terms(words)))
    text_indices = words.owners()[word_indices]
    pair_keys = hashes + text_indices.view(np.uint64)
    order = pair_keys.argsort()
    unique_indices = order[
        np.diff(pair_keys[order], prepend=~pair_keys[order[:1]]) != 0
    ]
    return text_indices[unique_indices], hashes[unique_indices]


def _significant_terms(examples: DataFrame) -> DataFrame:
    """Return the `key` of every term that passes a G-test on its per-class document frequency."""
    class_counts = dict(examples.groupBy("label").count().collect())
    n_nontoxic = F.lit(class_counts.get(0, 0))
    n_toxic = F.lit(class_counts.get(1, 0))
    doc_freqs = _tally(examples, _distinct_terms).groupBy("key")
    doc_freqs = doc_freqs.agg(
        F.sum("n").alias("any"), F.sum(F.col("n") * F.col("label")).alias("toxic")
    )
    toxic_freq = F.col("toxic")
    nontoxic_freq = F.col("any") - F.col("toxic")
    per_class_ll = _log_likelihood(toxic_freq, n_toxic) + _log_likelihood(
        nontoxic_freq, n_nontoxic
    )
    rates = F.try_divide(toxic_freq, n_toxic), F.try_divide(nontoxic_freq, n_nontoxic)
    candidates = doc_freqs.filter(
        F.greatest(*rates) >= MIN_RATE_RATIO * F.least(*rates)
    )
    candidates = candidates.withColumn(
        "g", 2 * (per_class_ll - _log_likelihood(F.col("any"), n_nontoxic + n_toxic))
    )
    return candidates.filter(F.col("g") >= MIN_SIGNIFICANCE).select("key")


def _log_likelihood(hits: Column, trials: Column) -> Column:
    """Return the binomial log-likelihood at the maximum-likelihood rate, `hits / trials`."""
    hit, miss, total = (
        F.coalesce(count * F.log(count), F.lit(0.0))
        for count in (hits, trials - hits, trials)
    )
    return hit + miss - total


def _calibrated(model: Model, examples: DataFrame) -> Model:
    """Fit the logistic calibration curve by Newton's method, on a histogram of at most a few thousand bins."""
    scored = score_toxicity(examples, model)
    binned = scored.select(
        F.round(F.asinh(F.col("evidence") / EVIDENCE_SCALE), 2).alias("x"), "label"
    )
    histogram = (
        binned.groupBy("x", "label")
        .count()
        .toArrow()
        .sort_by([("x", "ascending"), ("label", "ascending")])
    )
    x, labels, counts = (column.to_numpy() for column in histogram.columns)
    if not labels.any():
        return replace(model, intercept=-np.inf, slope=0.0)
    design = np.column_stack([np.ones_like(x), x])
    weights = np.zeros(2)
    step = np.ones(2)
    while np.abs(step).max() > 1e-8:
        fitted = _logistic(design @ weights)
        gradient = design.T @ (counts * (labels - fitted)) - CURVE_RIDGE * weights
        hessian = design.T * (
            counts * fitted * (1 - fitted)
        ) @ design + CURVE_RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        # Damp the step by the largest logit change so that every iteration improves the fit.
        weights += step / (1 + np.abs(design @ step).max())
    return replace(model, intercept=weights[0], slope=weights[1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add `evidence`, the per-word log-likelihood ratio, and `score`, the probability that the text is toxic.

    Only `text` is read, without truncation. Null texts and texts with no words score 0. Duplicate rows get the same
    score. Other columns are preserved unless they share a name with an output column. Empty input gives empty output.
    """
    temp_col = fresh_name()
    return with_struct_fields(
        model.with_assessment(docs, temp_col), F.col(temp_col), ["evidence", "score"]
    ).drop(temp_col)


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, with their columns unchanged."""
    temp_col = fresh_name()
    return (
        model.with_assessment(docs, temp_col)
        .filter(F.col(temp_col)["score"] < threshold)
        .drop(temp_col)
    )
