"""Cache expensive computations so they run once per distinct word instead of per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Memoizes ``compute``, a vectorized function that maps distinct strings to one value each.

    Results are cached across calls. When the cache exceeds ``max_bytes``, the least frequently used
    half is evicted, which affects performance but not results.
    """

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], max_bytes: int = 24 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([""])
        self._values = compute(self._words)
        self._uses = np.zeros(1, np.int32)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        encoded = pc.dictionary_encode(words)
        slots = self._slots_of(encoded.dictionary)
        values = self._values.take(slots).take(encoded.indices)
        self._uses[slots] += 1
        while (
            len(self._uses) > 1
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._values = self._words.take(retained), self._values.take(
                retained
            )
            self._uses = self._uses[retained]
        return values

    def _slots_of(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Return each word's cache slot, computing and inserting values for cache misses."""
        indices = pc.index_in(self._words, value_set=distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[indices.drop_null().to_numpy()] = pc.indices_nonzero(
            indices.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new_words = distinct_words.take(missing)
            values = pa.concat_arrays([self._values, self._compute(new_words)])
            slots[missing] = len(self._words) + np.arange(len(missing))
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
            self._uses = np.concatenate([self._uses, np.zeros(len(missing), np.int32)])
        return slots
