"""Queries that run each operator with default settings on a directory of tables, one row per document or page."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.llm.columns import text_or_empty, with_labels
from fleetcarbon.llm.decontamination import mark_contamination
from fleetcarbon.llm.html_text import extract_main_text
from fleetcarbon.llm.language import fit_language_profiles, identify_language
from fleetcarbon.llm.mixing import fit_mixture, with_sampling_rates
from fleetcarbon.llm.near_duplicates import near_duplicate_groups
from fleetcarbon.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    write_quality_metrics,
)
from fleetcarbon.llm.repeats import remove_repeats
from fleetcarbon.llm.tables import (
    DEFAULT_MIXTURE_CONFIG,
    read_table,
    fit_default_domain_classifier,
)
from fleetcarbon.llm.token_files import read_token_files, write_token_files
from fleetcarbon.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from fleetcarbon.llm.warc import normalise_archives, read_records, write_archives
from fleetcarbon.session import scratch_path


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, similarity 0.75) and whether it is retained."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def domain_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted domain, sampling rate and sample count under the default mixture config.

    `domain` is the most likely domain, `posterior` its probability and `target_share` its share of the mixture.
    """
    docs = read_table(spark, sf_dir, "documents")
    mixture = fit_mixture(
        docs, fit_default_domain_classifier(spark, sf_dir), DEFAULT_MIXTURE_CONFIG
    )
    budget = sum(mixture.targets.values()) or 1.0
    domain_structs = [
        F.struct(
            F.col("posteriors")[domain].alias("posterior"),
            F.lit(domain).alias("domain"),
            F.lit(round(tokens / budget, 9)).alias("target_share"),
        )
        for domain, tokens in mixture.targets.items()
    ]
    docs_with_rates = with_sampling_rates(docs, mixture).withColumn(
        "top", F.array_max(F.array(*domain_structs))
    )
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", "top.*", "rate", "n_draws"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` when fitting the profiles."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_language(docs, fit_language_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 200-byte substrings, with a digest of the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda n, span: n + span["end"] - span["begin"],
    )
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def web_archive_records(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, normalise and index them, and read back each record's metadata via the index."""
    out_dir = out_dir or scratch_path(spark)
    write_archives(read_table(spark, sf_dir, "pages"), f"{out_dir}/whole")
    normalise_archives(spark, f"{out_dir}/whole", f"{out_dir}/indexed")
    records = read_records(spark, f"{out_dir}/indexed")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a fifth of the documents are `held_out`."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        with_labels(
            docs, read_table(spark, sf_dir, "labels").filter(~held_out), "toxic"
        )
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask and base and standard policy outcomes."""
    results = apply_policy(
        write_quality_metrics(read_table(spark, sf_dir, "documents"), out_dir)
    )
    base_failed = (~BASE_POLICY.accepts(F.col("failed_rules"))).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *metric_cols, base_failed, "kept", "failed_rules")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matching item ids."""
    marked = mark_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def describe_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read a directory of token files and return each document's `start`, `n_tokens` and CRC-32 of its token ids."""
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_token_ids(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as compressed token files, then read them back and summarise each document."""
    out_dir = out_dir or scratch_path(spark)
    write_token_files(read_table(spark, sf_dir, "documents"), out_dir)
    return describe_token_files(spark, out_dir)


QUERIES = (
    page_main_texts,
    web_archive_records,
    language_predictions,
    quality_verdicts,
    toxicity_scores,
    minhash_near_duplicates,
    repeated_passage_removal,
    benchmark_contamination,
    domain_mixing_rates,
    packed_token_ids,
)


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it cannot be expressed in SQL."""
    path = Path(__file__).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text("utf-8") if path.exists() else None
