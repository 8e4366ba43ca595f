"""Small test corpora. All text is synthetic, and the toxic terms are nonsense words."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcarbon.operators.frames import local_frame

SYLLABLES = {
    "north": "ka ru mi to sen val dor is".split(),
    "south": "qué ñi zá llo bu fé jo gü".split(),
    "east": "жа ки ло щу ры не дэ фю".split(),
}
TOXIC_WORDS = ["grobnik", "snarfle", "blixgut"]
BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r"]

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "text_key key label group node words start score Kept rate spans original n_words lang_pred a.b".split()


def prose(seed: object, n_words: int, language: str = "north") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(
    text: str, positions: Iterable[int], replacement: str = "changed"
) -> str:
    words = text.split()
    for position in positions:
        words[position] = replacement
    return " ".join(words)


def insulting(seed: int, n_words: int) -> str:
    return replace_words(
        prose(seed, n_words),
        range(0, n_words, 25),
        TOXIC_WORDS[seed % len(TOXIC_WORDS)],
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame coalesced to three partitions, with null metadata and conflicting columns."""
    return with_conflicting_columns(
        local_frame(spark, list(rows), {"doc_id": "bigint", "text": "string"})
    ).withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string")}
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        local_frame(
            spark, list(rows), {"page_id": "bigint", "url": "string", "html": "string"}
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(
        repr(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )
