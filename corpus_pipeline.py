"""Prepare training tokens from raw documents: toxicity filtering, deduplication, decontamination, mixing and packing.

Each stage takes a session, the previous stage's output, and the corpus directory, from which it reads labels and
benchmark items. Every stage except the last returns a subset of its input rows with the schema unchanged,
including any extra columns. All stages process the full text and return an empty result for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetcarbon.llm.columns import with_labels
from fleetcarbon.llm.decontamination import drop_contaminated
from fleetcarbon.llm.mixing import sample_mixture, fit_mixture
from fleetcarbon.llm.near_duplicates import drop_near_duplicates
from fleetcarbon.llm.queries import describe_token_files
from fleetcarbon.llm.tables import (
    DEFAULT_MIXTURE_CONFIG,
    read_table,
    fit_default_domain_classifier,
)
from fleetcarbon.llm.token_files import write_token_files
from fleetcarbon.llm.toxicity import drop_toxic, fit_toxicity_model
from fleetcarbon.session import build_session, scratch_path
from fleetcarbon.sources.files import fingerprint
from fleetcarbon.sources.warehouse import Warehouse

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null, empty and duplicate rows are kept."""
    training_df = with_labels(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        "toxic",
    )
    return drop_toxic(docs, fit_toxicity_model(training_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group (the lowest id). Rows without words are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows sharing an n-gram with a benchmark item, including duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to match the default domain mixture.

    Rows without tokens are dropped. Identical rows get the same sampling decision.
    """
    return sample_mixture(
        docs,
        fit_mixture(
            docs, fit_default_domain_classifier(spark, sf_dir), DEFAULT_MIXTURE_CONFIG
        ),
    )


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files and describe them as read back. Null text yields only the EOS token."""
    folder = folder or scratch_path(spark)
    write_token_files(docs, folder)
    return describe_token_files(spark, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_domains),
    ("token_ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet for the next stage to read.

    Stage outputs and the `tokens` directory go to `out_dir`, or to the shared directory by default. A rerun with the
    same `out_dir` skips stages already completed for the same input files. Token files are never overwritten:
    files from an interrupted run or from different input raise FileExistsError before any stage starts.
    """
    warehouse = Warehouse(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    version = fingerprint(spark, [f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES])
    tokens_dir, (last_stage, _) = f"{warehouse.root}/tokens", STAGES[-1]
    if warehouse.files.names_in(tokens_dir) and not warehouse.is_marked(
        last_stage, version
    ):
        raise FileExistsError(
            f"{tokens_dir} is left from a stopped run or from other input; remove it and run again"
        )
    for name, stage in STAGES:
        if not warehouse.is_marked(name, version):
            stage_kwargs = {"folder": tokens_dir} if stage is pack_tokens else {}
            warehouse.write(name, stage(spark, docs, sf_dir, **stage_kwargs))
            warehouse.mark(name, version)
        docs = warehouse.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and show the document count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark, each NAME.parquet"
    )
    parser.add_argument(
        "out_dir", help="folder for the stages' results and the token files"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.tables, args.out_dir)
    Warehouse(spark, args.out_dir).row_counts(name for name, _ in STAGES).show()


if __name__ == "__main__":
    main()
