"""Finding benchmark passages in a corpus with a prefix-filtered set join (Xiao et al., 2008), in built-in functions.

Each window of an item is a set of word shingles, ordered by how rare they are in the corpus. Containment asks
for all of them, so the prefix that a match must share is one shingle long: the rarest. Only that one is joined.
Its position fixes where the window would have to start, the text's length must leave room for it, and what
passes both bounds is verified word for word.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.columns import (
    text_key,
    text_or_empty,
    join_sparse_lookup,
    with_texts,
)
from fleetcarbon.llm.scratch import Store, keep, working_tables
from fleetcarbon.operators.frames import fresh_name
from fleetcarbon.operators.key_filter import KeyFilter

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def mark_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Append `n_words`, `hit_words`, `item_ids` and `contaminated` to each row of `docs`.

    `items` has `item_id` and `text`. A window is `window_words` consecutive words of an item, or all of a
    shorter one; A-Z match their lower case. `hit_words` lists the positions, from 0, of the text's words inside
    any occurrence of a window, and `item_ids` the distinct items that those windows are from. Both are sorted.

    Null and empty texts, on either side, have no words and match nothing. Texts of any length are read whole.
    Repeated rows get the same marks, and repeated items count once. An item with a null id hits words but is not
    listed. Other columns are passed on, unless they have a result's name. With no items, nothing is hit.
    """
    facts = fresh_name()
    hits = _find_matches_by_text(docs, items, window_words)
    lists = {
        name: F.coalesce(F.col(facts)[name], F.array().cast(hits.schema[name].dataType))
        for name in ("hit_words", "item_ids")
    }
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    marks = {"n_words": n_words, **lists, "contaminated": F.col(facts).isNotNull()}
    return (
        join_sparse_lookup(docs, text_key(), hits, facts).withColumns(marks).drop(facts)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows in which `mark_contamination` finds nothing, with all their columns as they were."""
    facts = fresh_name()
    hits = _find_matches_by_text(docs, items, window_words).select("text_key")
    return (
        join_sparse_lookup(docs, text_key(), hits, facts)
        .filter(F.col(facts).isNull())
        .drop(facts)
    )


def _words() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")


def _word_ngrams(words: str, width: int) -> Column:
    """All runs of `width` consecutive words, or the one shorter run that there is."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(words, start, width))


def _find_matches_by_text(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    with working_tables(docs.sparkSession) as store:
        runs = F.explode(_word_ngrams("words", window_words)).alias("window")
        windows = items.select("item_id", _words()).select("item_id", runs)
        windows = store(windows.filter(F.size("window") > 0).distinct())
        candidates = store(
            _find_candidate_windows(docs, windows.select("window").distinct(), store)
        )

        def is_there(candidate: Column) -> Column:
            return (
                F.slice("words", candidate["start"] + 1, F.size(candidate["window"]))
                == candidate["window"]
            )

        verified = with_texts(candidates, docs).select(
            "text_key", "candidates", _words()
        )
        verified = store(
            verified.select("text_key", F.inline(F.filter("candidates", is_there)))
        )
        covered = F.sequence("start", F.col("start") + F.size("window") - 1)
        return keep(
            verified.join(windows, "window")
            .groupBy("text_key")
            .agg(
                F.sort_array(F.array_distinct(F.flatten(F.collect_set(covered)))).alias(
                    "hit_words"
                ),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, store: Store
) -> DataFrame:
    """For each distinct text, the windows that may occur in it and where they would start."""
    parts = windows.select(
        "window",
        F.posexplode(_word_ngrams("window", SHINGLE_WORDS)).alias("offset", "run"),
    )
    width = F.size("run")
    tokens = store(
        parts.select(
            "window",
            "offset",
            width.alias("width"),
            F.xxhash64(width, "run").alias("shingle"),
        )
    )
    widths = [row.width for row in tokens.select("width").distinct().collect()] or [
        SHINGLE_WORDS
    ]
    postings = store(
        KeyFilter(tokens, ["shingle"]).passing(_hash_shingles(docs, sorted(widths)))
    )

    frequencies = store(
        postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    )
    by_rarity = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    rarest = (
        tokens.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(F.min(by_rarity).alias("prefix"))
    )
    prefixes = store(
        rarest.filter(F.col("prefix.frequency") > 0).select(
            "window", "prefix.shingle", "prefix.offset"
        )
    )

    start = F.col("position") - F.col("offset")
    fitting = postings.join(prefixes, "shingle").filter(
        (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    )
    return fitting.groupBy("text_key").agg(
        F.collect_set(F.struct(start.alias("start"), "window")).alias("candidates")
    )


def _hash_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """The hash of the shingle of each width at each position of every text."""
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(max(widths))
    ]
    runs = docs.select(text_key().alias("text_key"), _words()).select(
        "text_key",
        F.size("words").alias("n_words"),
        F.arrays_zip(*shifted).alias("runs"),
    )
    runs = runs.select(
        "text_key", "n_words", F.posexplode_outer("runs").alias("position", "run")
    )
    hashes = [
        F.xxhash64(F.lit(width), *[f"run.word_{offset}" for offset in range(width)])
        for width in widths
    ]
    return runs.select(
        "text_key", "n_words", "position", F.explode(F.array(*hashes)).alias("shingle")
    )
