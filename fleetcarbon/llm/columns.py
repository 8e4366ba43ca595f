"""Column expressions and joins shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.operators.frames import fresh_name
from fleetcarbon.operators.key_filter import KeyFilter

KEY_BYTES = 16


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def content_key(content: Column) -> Column:
    """Return SHA-256 truncated to 128 bits. Content keys tolerate null or duplicate IDs and avoid reprocessing copies."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * KEY_BYTES))


def text_key() -> Column:
    """Return the content key of a document's text."""
    return content_key(text_or_empty())


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once. Existing columns with the same names are replaced."""
    tmp_column = fresh_name()
    return (
        df.withColumn(tmp_column, struct)
        .withColumns({name: F.col(tmp_column)[name] for name in fields})
        .drop(tmp_column)
    )


def join_sparse_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_column: str
) -> DataFrame:
    """Left join the `lookup` row whose first column equals `key` as the struct `output_column`; null if unmatched.

    Intended for wide rows of which few match: a size-bounded Bloom filter lets the rest bypass the shuffle.
    `lookup` should be a stored table, so that Spark knows its size and can apply skew join optimization.
    """
    join_key = fresh_name()
    packed = lookup.select(
        F.col(lookup.columns[0]).alias(join_key),
        F.struct(*lookup.columns).alias(output_column),
    )
    keyed = df.withColumn(join_key, key)
    key_filter = KeyFilter(packed, [join_key])
    matched = key_filter.passing(keyed).join(packed, join_key, "left").drop(join_key)
    unmatched = (
        key_filter.failing(keyed)
        .drop(join_key)
        .withColumn(
            output_column, F.lit(None).cast(matched.schema[output_column].dataType)
        )
    )
    return matched.union(unmatched)


def with_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` and its number of `copies` in `docs` to the stored table `keys_df`, joining on `text_key`."""
    texts = KeyFilter(keys_df, ["text_key"]).passing(
        docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
    )
    distinct_texts = texts.groupBy("text_key").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    return distinct_texts.join(keys_df, "text_key")


def with_labels(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Return the labelled documents, with `column` from `labels` as `label`. Multiple labels resolve to the maximum."""
    valid_labels = labels.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.col(column).cast("int")
    ).dropna()
    # Labels grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(column).alias("label"))
        .hint("shuffle_hash")
    )
    return (
        KeyFilter(valid_labels, ["doc_id"])
        .passing(docs.drop("label"))
        .join(doc_labels, "doc_id")
    )
