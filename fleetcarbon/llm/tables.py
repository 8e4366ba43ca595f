"""Read corpus tables from a folder and fit the default models on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.llm.columns import with_labels
from fleetcarbon.llm.mixing import (
    DomainClassifier,
    MixtureConfig,
    fit_domain_classifier,
)
from fleetcarbon.session import widen_shuffles

LOW_QUALITY = "low_quality"

# Cap low-quality text at 2% of tokens. Split the rest by the square root of language size, up to the tokens available.
DEFAULT_MIXTURE_CONFIG = MixtureConfig(ceilings={LOW_QUALITY: 0.02}, flattening=0.5)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, raising the shuffle partition count to fit its size unless explicitly configured."""
    path = f"{folder}/{name}.parquet"
    widen_shuffles(spark, [path])
    return spark.read.parquet(path)


def fit_default_domain_classifier(spark: SparkSession, folder: str) -> DomainClassifier:
    """Fit a classifier on quality-labelled documents, with one domain for low-quality text and one per language."""
    labelled = with_labels(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels"),
        "quality",
    )
    domain = F.when(F.col("label") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    return fit_domain_classifier(labelled.select("text", domain.alias("domain")))
