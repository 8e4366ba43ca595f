"""Rule-based quality filtering: scan the texts once, then evaluate any number of policies on the stored metrics.

The metrics table holds each document's quality metrics and a bitmask of failed rules. A policy is a pair of
masks over those bits, so changing the policy or running a rule ablation only reads the metrics table.
"""

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.columns import text_or_empty, with_struct_fields
from fleetcarbon.llm.workers import map_texts
from fleetcarbon.session import scratch_path

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "·", "‣"))
ELLIPSES = (b"...", "…".encode())
UPPERCASE_LETTERS = string.ascii_uppercase.encode()
LETTERS = string.ascii_letters.encode()
WHITESPACE = string.whitespace.encode()
NON_LETTERS = bytes(byte for byte in range(128) if byte not in LETTERS + WHITESPACE)
REPEAT_WINDOW = 5


class QualityMetrics(NamedTuple):
    """Per-document metrics. Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_letter_words: int
    n_top_word: int
    n_ascii_letters: int
    n_ascii_capitals: int


QUALITY_METRICS_TYPE = pa.struct(dict.fromkeys(QualityMetrics._fields, pa.int64()))

# Failure condition for each rule. A rule's position sets its bit in stored metrics tables, so only append new rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_ascii_capitals > 60 * n_ascii_letters AND 2 * n_ascii_letters > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "one_dominant_word": "n_top_word > 5 AND 100 * n_top_word > 30 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


def build_rule_mask(rules: Sequence[str]) -> int:
    return reduce(operator.or_, (RULE_BITS[name] for name in rules), 0)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule, or more than `max_warnings` of the `warning` rules."""

    version: int
    fatal: tuple[str, ...]
    warning: tuple[str, ...] = ()
    max_warnings: int = 1

    def accepts(self, failure_mask: Column) -> Column:
        n_warnings = F.bit_count(failure_mask.bitwiseAND(build_rule_mask(self.warning)))
        return (failure_mask.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.max_warnings
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "few_letter_words", "shouting"),
    warning=(
        "repeated_lines",
        "odd_word_length",
        "one_dominant_word",
        "mostly_bullets",
        "many_ellipses",
    ),
)
STRICT_POLICY = QualityPolicy(3, fatal=STANDARD_POLICY.fatal + STANDARD_POLICY.warning)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams that occur more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + sum(
        min(next_start - start, REPEAT_WINDOW)
        for start, next_start in zip(starts, starts[1:])
    )


def measure(text: str) -> QualityMetrics:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return QualityMetrics(
        n_words=len(words),
        word_chars=len(text) - count_chars(WHITESPACE),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        n_letter_words=len(data.translate(None, NON_LETTERS).split()),
        n_top_word=max(Counter(words).values(), default=0),
        n_ascii_letters=count_chars(LETTERS),
        n_ascii_capitals=count_chars(UPPERCASE_LETTERS),
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    return pa.array(map(measure, texts.to_pylist()), QUALITY_METRICS_TYPE)


def write_quality_metrics(
    docs: DataFrame,
    path: str | None = None,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write and return a table of `passthrough_cols`, quality metrics and `failed_rules` for each row of `docs`.

    `path` defaults to the shared scratch directory. Null text is treated as empty: all its metrics are 0 and it
    fails only `too_few_words`. Texts are never truncated, and a value exactly at a rule's threshold passes.
    Duplicate rows and null ids are preserved. Input columns outside `passthrough_cols` are dropped. Empty input
    produces an empty table.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark)
    schema = ", ".join(f"{name} bigint" for name in QualityMetrics._fields)
    measured = with_struct_fields(
        docs,
        map_texts(spark, _measure_batch, schema, text_or_empty()),
        QualityMetrics._fields,
    )
    bits = [
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0).cast("bigint")
        for name, condition in RULES.items()
    ]
    metrics = measured.select(
        *passthrough_cols,
        *QualityMetrics._fields,
        reduce(operator.add, bits).alias("failed_rules"),
    )
    metrics.write.parquet(path)
    return spark.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Append `kept`, `policy_version` and the names of all failed rules as `reasons`."""
    failure_mask = F.col("failed_rules")
    reasons = F.array_compact(
        F.array(
            *[
                F.when(failure_mask.bitwiseAND(bit) != 0, name)
                for name, bit in RULE_BITS.items()
            ]
        )
    )
    result_cols = {
        "kept": policy.accepts(failure_mask),
        "policy_version": F.lit(policy.version),
        "reasons": reasons,
    }
    return metrics.withColumns(result_cols)


def _aggregate_by_failure_mask(metrics: DataFrame) -> DataFrame:
    """Count documents and words for each distinct combination of failed rules."""
    return metrics.groupBy("failed_rules").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each `rule`, count failing documents and the documents and words recovered by removing it from the policy.

    `always_with` is the bitmask of other rules that all the failing documents fail; `ever_with`, that any of them fail.
    """
    failure_mask = F.col("failed_rules")
    bit = F.col("bit")
    rules = F.explode(
        F.map_from_arrays(F.lit(list(RULE_BITS)), F.lit(list(RULE_BITS.values())))
    ).alias("rule", "bit")
    fails_rule = failure_mask.bitwiseAND(bit) != 0
    other_failures = failure_mask.bitwiseAND(F.bitwise_not(bit))
    is_recovered = policy.accepts(other_failures) & ~policy.accepts(failure_mask)
    return (
        _aggregate_by_failure_mask(metrics)
        .select("*", rules)
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_recovered, F.col("n_docs")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(is_recovered, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
            F.bit_or(F.when(fails_rule, other_failures)).alias("ever_with"),
        )
    )


def compare_policies(
    metrics: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words by their outcome under the old (`kept_before`) and new (`kept_after`) policies."""
    failure_mask = F.col("failed_rules")
    outcomes = old.accepts(failure_mask).alias("kept_before"), new.accepts(
        failure_mask
    ).alias("kept_after")
    return (
        _aggregate_by_failure_mask(metrics)
        .groupBy(*outcomes)
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )
