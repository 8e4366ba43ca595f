"""An adaptive context-mixing range coder for token ids.

Each id is coded with a linear mixture of three models. Order 0 uses the frequencies of all ids seen so far. Orders 1
and 2 each predict the id that recently followed the previous one or two ids, with a confidence counter. The mixing
weights are selected by those counters and learned from each order's past contribution. The model is not serialized:
the decoder rebuilds it from the same initial state, using the same integer arithmetic.

The input is split into lanes that advance in lockstep. Each lane has its own coder state and all share one model,
so each step is a few vectorized operations instead of a Python loop over ids.
"""

import struct

import numpy as np

STEPS_PER_LANE = 512
MAX_VOCABULARY = 2**19

FREQUENCY_BITS = 20
WEIGHT_BITS = 6
TOTAL_BITS = FREQUENCY_BITS + WEIGHT_BITS
ORDER_2_BITS = 18
PAIR_MULTIPLIER = 40_503
MAX_CONFIDENCE = 3
N_MIXER_CONTEXTS = 32
STEPS_PER_WEIGHT_UPDATE = 8
STEPS_PER_REFRESH = 128

# Each coder's range stays between 2^30 and 2^62, and is renormalized one 32-bit digit at a time.
DIGIT_BITS = 32
NARROW_BITS = 30
SIZE_HEADER = struct.Struct("<QI")


class _MixingModel:
    """Adaptive probability model. At each step, call `predict`, then `interval` and `learn` with the actual ids."""

    def __init__(self, n_lanes: int, vocab_size: int):
        self._counts = np.zeros(vocab_size, dtype=np.int64)
        self._unseen: list[np.ndarray] = []
        # Each slot packs a predicted id with a confidence in the two low bits. Order-2 slots precede order-1 slots.
        self._slots = np.zeros(2**ORDER_2_BITS + vocab_size, dtype=np.int32)
        self._contexts = np.zeros((2, n_lanes), dtype=np.intp)
        self._contexts[0] = 2**ORDER_2_BITS
        self._credit = np.zeros((2, N_MIXER_CONTEXTS), dtype=np.int64)
        self._trials = np.ones(N_MIXER_CONTEXTS, dtype=np.int64)
        self._step = 0
        self._refresh()

    def predict(self) -> None:
        self._entries = self._slots.take(self._contexts)
        self._guesses, self._confidence = (
            self._entries >> 2,
            self._entries & MAX_CONFIDENCE,
        )
        orders_agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            self._confidence[0] << 3 | self._confidence[1] << 1 | orders_agree
        ).astype(np.intp)
        self._mass = self._masses.take(self._situation, axis=1)
        self._scale = 2**WEIGHT_BITS - (
            (self._mass[0] + self._mass[1]) >> FREQUENCY_BITS
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the cumulative frequency interval for each lane's id, out of 2^TOTAL_BITS."""
        self._hits = self._guesses == ids
        self._earned, mass_below = self._mass * self._hits, self._mass * (
            self._guesses < ids
        )
        self._index = ids.astype(np.intp)
        self._size = (
            self._scale * self._frequencies.take(self._index)
            + self._earned[0]
            + self._earned[1]
        )
        return (
            self._scale * self._starts.take(self._index)
            + mass_below[0]
            + mass_below[1],
            self._size,
        )

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Map cumulative frequencies to ids by subtracting both predictions' mass and indexing the order-0 table."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        offsets = targets - self._scale * self._starts.take(self._guesses)
        first_is_greater = self._guesses[0] > self._guesses[1]
        offsets[0] -= self._mass[1] * first_is_greater
        offsets[1] -= self._mass[0] * ~first_is_greater
        mass_below = np.minimum(
            np.maximum(offsets, 0, out=offsets), self._mass, out=offsets
        )
        return self._owners.take(
            ((targets - mass_below[0] - mass_below[1]) / self._scale).astype(np.intp),
            mode="clip",
        )

    def learn(self, ids: np.ndarray) -> None:
        # A hit increments the confidence. A miss decrements it or, if it is already zero, replaces the prediction.
        misses = ~self._hits
        zero_confidence = self._confidence == 0
        entries = (
            self._entries
            + (self._hits & (self._confidence < MAX_CONFIDENCE))
            - (misses & ~zero_confidence)
        )
        entries += (misses & zero_confidence) * ((ids << 2) - entries)
        self._slots.put(self._contexts, entries)
        self._contexts[1] = (self._contexts[0] * PAIR_MULTIPLIER + self._index) & (
            2**ORDER_2_BITS - 1
        )
        self._contexts[0] = self._index + 2**ORDER_2_BITS

        self._unseen.append(self._index)
        self._step += 1
        if self._step % STEPS_PER_WEIGHT_UPDATE == 0:
            self._trials += np.bincount(self._situation, minlength=N_MIXER_CONTEXTS)
            for credit, hit_mass in zip(self._credit, self._earned):
                np.add.at(
                    credit,
                    self._situation,
                    (hit_mass.astype(np.int64) << WEIGHT_BITS) // self._size,
                )
        if self._step % STEPS_PER_REFRESH == 0 or self._step.bit_count() == 1:
            self._refresh()

    def _refresh(self) -> None:
        """Recompute the order-0 table and mixing weights. All frequencies and the order-0 weight stay nonzero."""
        if self._unseen:
            self._counts += np.bincount(
                np.concatenate(self._unseen), minlength=len(self._counts)
            )
        smoothed = 16 * self._counts + 1
        self._frequencies = (
            1 + smoothed * (2**FREQUENCY_BITS - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._unseen, self._owners = [], None
        weights = (
            (self._credit + 2**WEIGHT_BITS // 4)
            * (2**WEIGHT_BITS - 3)
            // (self._trials << WEIGHT_BITS)
        )
        self._masses = ((1 + weights) << FREQUENCY_BITS).astype(np.int32)


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of steps per lane."""
    n_lanes = max(1, -(-n_ids // STEPS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids below `vocab_size`. The output holds the id count, vocab size, per-lane digit counts and digits."""
    if not 0 < vocab_size <= MAX_VOCABULARY or (
        len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY}"
        )
    n_lanes, n_steps = _get_lane_shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, dtype=np.int32)
    padded[: len(ids)] = ids
    model = _MixingModel(n_lanes, vocab_size)
    low = np.zeros(n_lanes, dtype=np.int64)
    width = np.full(n_lanes, 2 ** (NARROW_BITS + DIGIT_BITS))
    digits = np.zeros((n_steps + 1) * n_lanes, dtype=np.int64)
    cursor = np.arange(n_lanes)
    for step_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        model.predict()
        start, size = model.interval(step_ids)
        model.learn(step_ids)
        width >>= TOTAL_BITS
        low += width * start
        width *= size
        renorm_lanes = (width < 2**NARROW_BITS).nonzero()[0]
        renorm_low = low.take(renorm_lanes)
        position = cursor.take(renorm_lanes)
        digits[position] = renorm_low >> NARROW_BITS
        low[renorm_lanes] = (renorm_low & (2**NARROW_BITS - 1)) << DIGIT_BITS
        width[renorm_lanes] <<= DIGIT_BITS
        cursor[renorm_lanes] = position + n_lanes
    digits[cursor] = -(-low >> NARROW_BITS)

    lengths = cursor // n_lanes + 1
    digits = digits.reshape(-1, n_lanes)[: lengths.max()]
    for position in range(len(digits) - 1, 0, -1):
        digits[position - 1] += digits[position] >> DIGIT_BITS
    payload = digits[np.arange(len(digits))[:, None] < lengths]
    return (
        SIZE_HEADER.pack(len(ids), vocab_size)
        + lengths.astype("<u2").tobytes()
        + payload.astype("<u4").tobytes()
    )


def decode(data: bytes) -> np.ndarray:
    """Decode the output of `encode` back into token ids."""
    n_ids, vocab_size = SIZE_HEADER.unpack_from(data)
    n_lanes, n_steps = _get_lane_shape(n_ids)
    lengths = np.frombuffer(data, "<u2", n_lanes, SIZE_HEADER.size)
    digits = np.zeros((int(lengths.max()) + 2, n_lanes), dtype=np.uint32)
    digits[np.arange(len(digits))[:, None] < lengths] = np.frombuffer(
        data, "<u4", -1, SIZE_HEADER.size + lengths.nbytes
    )
    # The decoder reads 62 bits ahead, so each input word spans two digits.
    input_words = (
        digits[:-1] << NARROW_BITS | digits[1:] >> (DIGIT_BITS - NARROW_BITS)
    ).ravel()
    value = digits[0].astype(np.int64) << NARROW_BITS | digits[1] >> (
        DIGIT_BITS - NARROW_BITS
    )

    model = _MixingModel(n_lanes, vocab_size)
    width = np.full(n_lanes, 2 ** (NARROW_BITS + DIGIT_BITS))
    cursor = np.arange(n_lanes) + n_lanes
    decoded = np.empty((n_steps, n_lanes), dtype=np.int32)
    for step_ids in decoded:
        width >>= TOTAL_BITS
        model.predict()
        step_ids[:] = model.locate((value // width).astype(np.int32))
        start, size = model.interval(step_ids)
        model.learn(step_ids)
        value -= width * start
        width *= size
        renorm_lanes = (width < 2**NARROW_BITS).nonzero()[0]
        position = cursor.take(renorm_lanes)
        value[renorm_lanes] = value.take(renorm_lanes) << DIGIT_BITS | input_words.take(
            position, mode="clip"
        )
        width[renorm_lanes] <<= DIGIT_BITS
        cursor[renorm_lanes] = position + n_lanes
    return decoded.T.ravel()[:n_ids]
