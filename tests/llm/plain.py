"""Brute-force reference implementations of the operators: slow, but easy to verify."""

import re
import string
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(LOWER_CASE))
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def lowest_reachable(n_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def find_near_duplicates(docs: Sequence[tuple]) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text), using all-pairs Jaccard similarity."""
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0]))
    shingle_sets = [shingles_of(text) for _, text in docs]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (n_common := len(left & right))
        and 100 * n_common >= 75 * (len(left) + len(right) - n_common)
    ]
    roots = [docs[label][0] for label in lowest_reachable(len(docs), edges)]
    return [
        (doc[0], len(shingles), root, doc[0] == root)
        for doc, shingles, root in zip(docs, shingle_sets, roots)
    ]


def remove_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text, by counting every window of `length` bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def find_contamination(
    texts: Sequence[str | None], items: Sequence[tuple]
) -> list[tuple[int, list[int], list[int]]]:
    """Return each text's word count, matched word positions and matching benchmark item IDs, by exhaustive search."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
            )
        )

    item_ids_by_ngram: dict[tuple[str, ...], set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (len(words), sorted(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    sorted_ngrams = sorted(
        (words[start : start + 5], start) for start in range(len(words) - 4)
    )
    occurrences = [
        [start for _, start in group]
        for _, group in groupby(sorted_ngrams, lambda pair: pair[0])
    ]
    repeated = {
        start + offset
        for starts in occurrences
        if len(starts) > 1
        for start in starts
        for offset in range(5)
    }
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        n_dup_lines,
        len(repeated),
    )
