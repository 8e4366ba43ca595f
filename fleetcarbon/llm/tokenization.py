"""Tokenize text with the `tokenizers` library, caching token ids per word to avoid repeated encoding."""

import json
import os
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetcarbon.llm.words import Words, spread_ranges

DEFAULT_TOKENIZER = "word_bpe_49k.json"

CACHE_BITS = 22
MAX_CACHED_IDS = 2**24
WORDS_PER_CALL = 128
WORD_DELIMITER = "`"

# Normalizers and split patterns that process each word independently of context and drop surrounding whitespace.
CHARACTER_NORMALIZERS = ("Lowercase", "NFC", "NFD", "NFKC", "NFKD", "StripAccents")
COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
WHITESPACE_PRE_TOKENIZERS = ("BertPreTokenizer", "Whitespace", "WhitespaceSplit")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file; by default `word_bpe_49k.json` in the folder that `TOKENIZER_DIR` names."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text("utf-8")


def _PLACEHOLDER_(definition: str) -> bool:
    """Return whether encoding whitespace-delimited words separately is known to match encoding the whole text."""
    config = json.loads(definition)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    if not pre_tokenizer or config["model"].get("dropout"):
        return False
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    keeps_matches = (
        first["type"] == "Split" and first["invert"] and first["behavior"] == "Removed"
    )
    drops_whitespace = keeps_matches and first["pattern"].get("Regex") in WORD_PATTERNS
    return (
        all(
            step["type"] in CHARACTER_NORMALIZERS
            or step == COLLAPSE_WHITESPACE_NORMALIZER
            for step in normalizers
        )
        and (first["type"] in WHITESPACE_PRE_TOKENIZERS or drops_whitespace)
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encode texts to the same ids as the underlying tokenizer, without special tokens, truncation or padding.

    If the tokenizer supports per-word encoding, words are looked up in a fixed-size direct-mapped cache keyed by
    a 64-bit hash, and only cache misses are tokenized.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _PLACEHOLDER_(definition)
        self._divider_ids, _ = self._encode_each([WORD_DELIMITER])
        self.vocabulary = max(self._tokenizer.get_vocab().values()) + 1
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must be non-null."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        if self._n_ids > MAX_CACHED_IDS:
            self._forget()
        words = Words.of(texts)
        locations = self._places(words)
        sizes = locations & (2**32 - 1)
        token_offsets = np.concatenate([[0], np.cumsum(sizes)])
        return self._ids.take(spread_ranges(locations >> 32, sizes)), np.diff(
            token_offsets[words.bounds]
        )

    def _forget(self) -> None:
        # Each slot holds a word's hash and its location in `_ids`: offset in the high 32 bits, length in the low 32.
        self._slots = np.zeros((2**CACHE_BITS, 2), dtype=np.int64)
        self._ids = np.empty(MAX_CACHED_IDS, dtype=np.min_scalar_type(self.vocabulary))
        self._n_ids = 0

    def _places(self, words: Words) -> np.ndarray:
        hashes = words.hashes().view(np.int64)
        entries = self._slots.take(hashes & (2**CACHE_BITS - 1), axis=0)
        locations = entries[:, 1].copy()
        misses = np.flatnonzero(entries[:, 0] != hashes)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            spans = zip(
                words.starts[misses[first_indices]].tolist(),
                words.sizes[misses[first_indices]].tolist(),
            )
            new_locations = self._add(
                [words.data[start : start + size].decode() for start, size in spans]
            )
            locations[misses] = new_locations[inverse]
            slots, first_per_slot = np.unique(
                new_hashes & (2**CACHE_BITS - 1), return_index=True
            )
            self._slots[slots] = np.column_stack([new_hashes, new_locations])[
                first_per_slot
            ]
        return locations

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), np.int32), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in delimited batches to reduce call overhead, or individually if the delimiter is ambiguous."""
        ids, _ = self._encode_each(
            [
                f" {WORD_DELIMITER} ".join([*batch, ""])
                for batch in batched(words, WORDS_PER_CALL)
            ]
        )
        is_delimiter = np.isin(ids, self._divider_ids)
        if len(self._divider_ids) != 1 or is_delimiter.sum() != len(words):
            return self._encode_each(words)
        return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1

    def _add(self, words: list[str]) -> np.ndarray:
        ids, sizes = self._encode_words(words)
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids)
        self._ids[start : self._n_ids] = ids
        return (start + np.cumsum(sizes) - sizes) << 32 | sizes


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return this worker process's encoder, so its word cache is reused across tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
