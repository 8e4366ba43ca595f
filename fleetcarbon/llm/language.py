"""Language identification by rank-order n-gram profiles and out-of-place distance (Cavnar and Trenkle, 1994)."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.columns import text_or_empty, with_struct_fields
from fleetcarbon.llm.workers import (
    Batches,
    map_batches,
    map_texts,
    plain_rows,
    record_array,
    text_slices,
)
from fleetcarbon.operators.ranking import top_rows

UNDETERMINED = "und"

# These two limits cap the size of the broadcast profiles.
MAX_PROFILE_NGRAMS = 4000
MAX_LANGUAGES = 256

MAX_DOCUMENT_NGRAMS = 400
LETTERS_PER_PASS = 2**19
RANKING_SALTS = 64
WORD_BOUNDARY = ord(" ")

NgramCounts = tuple[np.ndarray, np.ndarray]


@cache
def _build_letter_lookup() -> np.ndarray:
    """Map code points to 16-bit lowercase letters or `WORD_BOUNDARY`. Non-BMP letters hash into the surrogate range."""
    codes = np.full(sys.maxunicode + 1, WORD_BOUNDARY, dtype=np.uint16)
    for letter in filter(str.isalpha, map(chr, range(sys.maxunicode + 1))):
        lower = ord(letter.lower()[0])
        codes[ord(letter)] = lower if lower < 2**16 else 0xD800 + lower % 2048
    return codes


def _merge_ngram_counts(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts, len(unique_ngrams)).astype(
        np.int64
    )


def count_ngrams(text: str) -> NgramCounts:
    """Return the sorted, distinct character 1- to 4-grams of a text's space-padded words, along with their counts.

    Each n-gram is packed into an integer using 16 bits per character.
    """
    codes = _build_letter_lookup()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    ]
    is_letter = codes != WORD_BOUNDARY
    codes = codes[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    partial_counts = []
    for start in range(0, len(codes), LETTERS_PER_PASS):
        unigrams = codes[start : start + LETTERS_PER_PASS + 3].astype(np.uint64)
        in_word = unigrams != WORD_BOUNDARY
        chunk = slice(LETTERS_PER_PASS)
        bigrams = unigrams[:-1] << 16 | unigrams[1:]
        trigrams = bigrams[:-1] << 16 | unigrams[2:]
        fourgrams = bigrams[:-2] << 32 | bigrams[2:]
        ngrams = [
            unigrams[chunk][in_word[chunk]],
            bigrams[chunk],
            trigrams[chunk][in_word[1:-1][chunk]],
            fourgrams[in_word[1:-2] & in_word[2:-1]],
        ]
        partial_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    return (
        partial_counts[0]
        if len(partial_counts) == 1
        else _merge_ngram_counts(partial_counts)
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """`ranks[i, j]` is the rank of `grams[i]` in language `j`, or `size` if absent. Unknown n-grams use the last row."""

    languages: Sequence[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def distances(
        self, text: str, max_ngrams: int = MAX_DOCUMENT_NGRAMS
    ) -> np.ndarray | None:
        """Return the out-of-place distance to each language, scaled to [0, 1], or None if the text has no letters."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams):
            return None
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: min(max_ngrams, self.size)]
        ]
        indices = self.grams.searchsorted(top_ngrams)
        ranks = self.ranks[
            np.where(self.grams.take(indices, mode="clip") == top_ngrams, indices, -1)
        ]
        out_of_place = np.where(
            ranks < self.size,
            np.abs(ranks - np.arange(len(top_ngrams))[:, None]),
            self.size,
        )
        return out_of_place.mean(axis=0) / self.size

    def identify(self, texts: pa.Array) -> pa.StructArray:
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts.to_pylist() if self.languages else []):
            if (distances := self.distances(text)) is not None:
                nearest, second_nearest = sorted([*distances.tolist(), 1.0])[:2]
                predictions[i] = self.languages[distances.argmin()]
                scores[i] = 1 - nearest / second_nearest if second_nearest else 0.0
        return record_array(lang_pred=pa.array(predictions), score=scores)


def _count_ngrams_by_language(batches: Batches) -> Batches:
    for batch in batches:
        counts_by_language = defaultdict(list)
        for batch_slice in text_slices(batch["text"], 4 * LETTERS_PER_PASS):
            texts_by_language = defaultdict(list)
            for language, text in plain_rows([batch[batch_slice]]):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                counts_by_language[language].append(count_ngrams(" ".join(texts)))
        for language, partial_counts in counts_by_language.items():
            ngrams, counts = _merge_ngram_counts(partial_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "n": counts,
                }
            )


def fit_language_profiles(
    labelled_docs: DataFrame, size: int = MAX_PROFILE_NGRAMS
) -> LanguageProfiles:
    """Rank each language's `size` most frequent n-grams over all rows of a DataFrame with `text` and `lang` columns.

    Rows with a null language or no letters are skipped, and duplicate rows are all counted. Ties are broken by
    n-gram value. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    train_df = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    counts = map_batches(
        train_df, _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order_by = [F.desc("n"), "gram"]
    salted = counts.withColumn("salt", F.pmod(F.xxhash64("gram"), F.lit(RANKING_SALTS)))
    ranked = top_rows(
        top_rows(salted, ["lang", "salt"], order_by, size), ["lang"], order_by, size
    )
    table = (
        ranked.select("lang", "gram", "place").limit(MAX_LANGUAGES * size + 1).toArrow()
    )

    languages, language_indices = np.unique(
        table["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be profiled")
    ngrams, ngram_indices = np.unique(
        table["gram"].to_numpy().view(np.uint64), return_inverse=True
    )
    ranks = np.full(
        (len(ngrams) + 1, len(languages)), size, dtype=np.min_scalar_type(size)
    )
    ranks[ngram_indices, language_indices] = table["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the nearest language, and `score`, its relative margin (0 to 1) over the second nearest.

    Only `text` is used, without truncation. Texts that are null or have no letters get `und` with score 0, as do all
    texts if `profiles` has no languages. Ties go to the first language by name, with score 0. Duplicate rows get
    identical results. Other columns are preserved unless named like an output column.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    prediction = map_texts(
        docs.sparkSession,
        lambda texts: broadcast_profiles.value.identify(texts),
        "lang_pred string, score double",
        text_or_empty(),
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])
