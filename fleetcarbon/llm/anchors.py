"""Content-defined anchors (minimizers) in byte strings, and duplicate detection on the suffixes around them.

A window is any `length` consecutive bytes. Its anchor is the position, among its first `reach`, whose 8-byte
n-gram has the lowest hash (leftmost on ties). The anchor's symbol is the `reach + 8` bytes starting there.
Two properties make anchors a sound basis for a sparse suffix array (cf. Kempa and Kociumaka, 2019):

- Identical windows have their anchors at the same offset and contain the entire symbol.
- A symbol determines the next anchor's position, so anchored suffixes sort in the order of their symbol sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetcarbon.llm.words import GOLDEN_GAMMA, eight_bytes_at, mix
from fleetcarbon.llm.workers import record_array

GRAM_BYTES = 8
POSITIONS_PER_BATCH = 2**16
PIECE_TYPE = pa.struct(
    {
        "offset": pa.int64(),
        "bytes": pa.binary(),
        "anchors": pa.list_(pa.int32()),
        "first_windows": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for fixed-length windows. Each piece contains the windows of at most `piece_anchors` anchors."""

    length: int
    piece_anchors: int = 48

    def __post_init__(self):
        if self.length < GRAM_BYTES + 2:
            raise ValueError(f"Windows must be at least {GRAM_BYTES + 2} bytes long")

    @property
    def reach(self) -> int:
        return (self.length - GRAM_BYTES) // 2

    @property
    def symbol_bytes(self) -> int:
        return self.reach + GRAM_BYTES

    @property
    def depth(self) -> int:
        """The number of symbols needed to cover a window in the worst case, with anchors one byte apart."""
        return self.length - self.symbol_bytes + 1

    def locate(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors whose symbols cover `data` to its end, and the first window start that selects each."""
        minimizers = []
        n_positions = len(data) - self.symbol_bytes + 1
        for start in range(0, n_positions, POSITIONS_PER_BATCH):
            size = min(POSITIONS_PER_BATCH, n_positions - start) + self.reach - 1
            keys = (
                eight_bytes_at(data[start : start + size + GRAM_BYTES])[:size]
                * GOLDEN_GAMMA
            )
            keys = keys >> 32 << 32 | np.arange(start, start + size, dtype=np.uint64)
            width = 1
            while width < self.reach:
                step = min(width, self.reach - width)
                keys = np.minimum(keys[:-step], keys[step:])
                width = width + step
            minimizers.append(keys.astype(np.int32))
        minimizers = np.concatenate([[-1], *minimizers], dtype=np.int32)
        window_starts = (minimizers[1:] != minimizers[:-1]).nonzero()[0]
        return minimizers[window_starts + 1], window_starts

    def _fingerprints(
        self, data: bytes, anchors: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Hash the symbol of each anchor selected by a full-length window."""
        valid_anchors = anchors[
            : window_starts.searchsorted(len(data) - self.length, "right")
        ]
        offsets = np.minimum(np.arange(0, self.symbol_bytes, GRAM_BYTES), self.reach)
        ngrams = eight_bytes_at(data)
        hashes = np.empty(len(valid_anchors), dtype=np.uint64)
        for start in range(0, len(valid_anchors), POSITIONS_PER_BATCH):
            batch = slice(start, start + POSITIONS_PER_BATCH)
            hashes[batch] = mix(
                ngrams[valid_anchors[batch, None] + offsets] * GOLDEN_GAMMA
                + offsets.view(np.uint64)
            ).sum(axis=1)
        return hashes.view(np.int64)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's symbol hashes, keeping at most two occurrences of each hash."""
        hash_lists = []
        for data in texts.cast(pa.binary()).to_pylist():
            hashes = np.sort(self._fingerprints(data, *self.locate(data)))
            hash_lists.append(
                np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
            )
        return pa.array(hash_lists, pa.list_(pa.int64()))

    def pieces(self, data: bytes, shared_hashes: np.ndarray) -> Iterator[dict]:
        """Yield pieces covering the windows whose symbol hash is in `shared_hashes`, each fully in exactly one piece."""
        anchors, window_starts = self.locate(data)
        hashes = self._fingerprints(data, anchors, window_starts)
        shared_hashes = np.sort(shared_hashes)
        is_shared = (
            shared_hashes.take(shared_hashes.searchsorted(hashes), mode="clip")
            == hashes
        )
        run_bounds = np.flatnonzero(
            np.diff(is_shared, prepend=False, append=False)
        ).tolist()
        offsets = [*window_starts[: len(hashes)].tolist(), len(data) - self.length + 1]
        for run_start, run_end in zip(run_bounds[::2], run_bounds[1::2]):
            for index in range(run_start, run_end, self.piece_anchors):
                start = offsets[index]
                end = (
                    offsets[min(index + self.piece_anchors, run_end)] - 1 + self.length
                )
                anchor_slice = slice(
                    index, window_starts.searchsorted(end - self.symbol_bytes, "right")
                )
                yield {
                    "offset": start,
                    "bytes": data[start:end],
                    "anchors": anchors[anchor_slice] - start,
                    "first_windows": (window_starts[anchor_slice] - start).astype(
                        np.int32
                    ),
                }

    def compare_neighbours(self, suffixes: pa.Table) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows around anchored suffixes. The input must be sorted in suffix order.

        Each row has a `sequence`, an `anchor`, the bytes `before` and `after` the anchor, and a `least_lead`.
        A window's lead is the number of bytes it starts before the anchor, from `least_lead` to `len(before)`.
        For each successive lead, the suffixes are extended left by one byte and stable-sorted on that byte,
        which keeps identical windows adjacent.

        Yields the `begin` and `end` of the span covered by each row's duplicate windows. Rows marked `is_split`
        may have duplicates elsewhere, so each of their distinct windows is also yielded, with its bytes as `window`.
        """
        sequence, anchor, min_lead, is_split = (
            suffixes[name].to_numpy()
            for name in ("sequence", "anchor", "least_lead", "is_split")
        )
        before, max_lead = _to_byte_matrix(
            suffixes["before"], self.reach, align_right=True
        )
        after, _ = _to_byte_matrix(
            suffixes["after"], self.length + 1, align_right=False
        )
        mismatches = after[1:] != after[:-1]
        mismatches[:, -1] = True
        common_prefix_len = np.concatenate([[0], mismatches.argmax(axis=1)])

        order = np.arange(len(anchor))
        lead_rank = np.zeros(len(anchor), dtype=np.int64)
        min_dup_lead = np.full(len(anchor), self.reach)
        max_dup_lead = np.full(len(anchor), -1)
        for lead in range(max_lead.max() + 1):
            if lead:
                in_range = max_lead[order] >= lead
                order = order[in_range]
                lead_rank = lead_rank[in_range]
                lead_byte = before[order, -lead]
                sort_idx = lead_byte.argsort(kind="stable")
                order = order[sort_idx]
                lead_rank = _find_run_starts(
                    lead_byte[sort_idx], lead_rank[sort_idx]
                ).cumsum()
            has_window = min_lead[order] <= lead
            rows = order[has_window]
            tail_rank = (common_prefix_len < self.length - lead).cumsum()
            is_run_start = _find_run_starts(lead_rank[has_window], tail_rank[rows])
            dup_rows = rows[~(is_run_start & np.roll(is_run_start, -1))]
            min_dup_lead[dup_rows], max_dup_lead[dup_rows] = (
                np.minimum(min_dup_lead[dup_rows], lead),
                lead,
            )
            if len(split_rows := rows[is_run_start & is_split[rows]]):
                windows = np.hstack(
                    [
                        before[split_rows, self.reach - lead :],
                        after[split_rows, : self.length - lead],
                    ]
                )
                start = anchor[split_rows] - lead
                yield _build_span_batch(
                    sequence[split_rows],
                    start,
                    start + self.length,
                    pa.array(map(bytes, windows)),
                )
        has_dup = max_dup_lead >= 0
        start = anchor[has_dup] - max_dup_lead[has_dup]
        end = anchor[has_dup] - min_dup_lead[has_dup] + self.length
        yield _build_span_batch(
            sequence[has_dup], start, end, pa.nulls(len(start), pa.binary())
        )


def _to_byte_matrix(
    strings: pa.ChunkedArray, width: int, align_right: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per byte string, and the original string lengths."""
    strings = strings.to_numpy()
    lengths = np.fromiter(map(len, strings), np.int32, len(strings))
    pad = bytes.rjust if align_right else bytes.ljust
    padded = b"".join([pad(string, width, b"\0") for string in strings])
    return np.frombuffer(padded, np.uint8).reshape(-1, width), lengths


def _find_run_starts(first_key: np.ndarray, second_key: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(first_key), dtype=bool)
    is_start[1:] = (first_key[1:] != first_key[:-1]) | (
        second_key[1:] != second_key[:-1]
    )
    return is_start


def _build_span_batch(
    sequence: np.ndarray, start: np.ndarray, end: np.ndarray, window: pa.Array
) -> pa.RecordBatch:
    spans = record_array(
        sequence=sequence,
        begin=start.astype(np.int64),
        end=end.astype(np.int64),
        window=window,
    )
    return pa.RecordBatch.from_struct_array(spans)
