"""Tests that the prefix-filtered join finds the same matches as a brute-force search."""

from fleetcarbon.llm.decontamination import drop_contaminated, mark_contamination
from fleetcarbon.operators.frames import local_frame
from tests.llm import plain
from tests.llm.corpus import (
    BLANK_TEXTS,
    to_multiset,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)

ITEM = prose("item", 30)
STOCK_PHRASE = "which of the following is"
BENCHMARK_ITEMS = [
    *[(1, ITEM), (1, ITEM), (10, ITEM[40:]), (None, prose("unnamed", 10))],
    *[
        (2, "Zyx!"),
        (3, "Émile, was"),
        (4, "one two three four five six"),
        (5, "ha " * 12),
    ],
    *enumerate([*BLANK_TEXTS, "?!"], start=6),
    *[(20 + seed, f"{STOCK_PHRASE} {prose(seed, 6)}") for seed in range(10)],
]
WORDS = ITEM.split()
TEXTS = [
    *BLANK_TEXTS,
    *[
        ITEM,
        ITEM.upper().replace(" ", "_,\n"),
        " ".join(WORDS[3:13]),
        " ".join(WORDS[3:12]),
        " ".join(WORDS[::-1]),
    ],
    *[
        replace_words(ITEM, [9, 19]),
        f"{prose('long', 50_000)} {ITEM} {ITEM}",
        prose("unnamed", 12),
    ],
    *[
        "a ZYX b zyx",
        "zyxw",
        "Émile WAS",
        "émile was",
        "Émile was",
        "one two three four five",
        "ha " * 25,
    ],
    *[f"{STOCK_PHRASE} {prose(seed, 20)}" for seed in range(7, 40)],
]
ROWS = [*enumerate(TEXTS), (None, ITEM), (3, ITEM)]


def items(spark, rows):
    return with_conflicting_columns(
        local_frame(spark, rows, {"item_id": "bigint", "text": "string"})
    )


def test_mark_contamination_matches_reference(spark):
    actual = mark_contamination(documents(spark, ROWS), items(spark, BENCHMARK_ITEMS))
    expected = plain.find_contamination([text for _, text in ROWS], BENCHMARK_ITEMS)
    assert to_multiset(
        actual.select(
            "doc_id", "words", "n_words", "hit_words", "item_ids", "contaminated"
        )
    ) == to_multiset(
        (doc_id, "extra", *result, bool(result[1]))
        for (doc_id, _), result in zip(ROWS, expected)
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = documents(spark, ROWS)
    reference = plain.find_contamination([text for _, text in ROWS], BENCHMARK_ITEMS)
    clean_docs = documents(
        spark, [row for row, (_, hits, _) in zip(ROWS, reference) if not hits]
    )
    assert to_multiset(
        drop_contaminated(docs, items(spark, BENCHMARK_ITEMS))
    ) == to_multiset(clean_docs)
    assert to_multiset(drop_contaminated(docs, items(spark, []))) == to_multiset(docs)
