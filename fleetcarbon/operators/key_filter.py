"""A bounded-size Bloom filter for scan-time pruning of rows that cannot match a downstream join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.operators.frames import fresh_name

# At most 2,097,152 rows of two longs are broadcast. With 16 million keys, the false positive rate is about 3%.
WORD_BITS = 21
BITS_PER_KEY = 4


class KeyFilter:
    """A Bloom filter built from one DataFrame's key columns and used to filter another without a shuffle.

    Each key sets a few bits in one 64-bit word. Only non-zero words are stored, so the filter is small for few
    keys and bounded for any number. There are no false negatives, but the false positive rate rises as the
    filter fills, so an exact join must follow. Matching is null-safe. The key columns must have the same names
    and types on both sides.
    """

    def __init__(
        self,
        keys: DataFrame,
        columns: Sequence[str | Column],
        word_bits: int = WORD_BITS,
    ):
        key_hash = F.xxhash64(*columns)
        self._word = key_hash.bitwiseAND(2**word_bits - 1)
        self._mask = F.lit(0).cast("bigint")
        for i in range(BITS_PER_KEY):
            bit_position = (
                F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            )
            self._mask = self._mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
            )
        self._word_name = fresh_name()
        self._bits_name = fresh_name()
        self._words = keys.groupBy(self._word.alias(self._word_name)).agg(
            F.bit_or(self._mask).alias(self._bits_name)
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._tested(df, True)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._tested(df, False)

    def _tested(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        probed = df.join(
            F.broadcast(self._words), self._word == F.col(self._word_name), "left"
        )
        might_contain = (
            F.col(self._bits_name).bitwiseAND(self._mask).eqNullSafe(self._mask)
        )
        return probed.filter(might_contain if keep_matches else ~might_contain).drop(
            self._word_name, self._bits_name
        )
