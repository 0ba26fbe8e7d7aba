"""A character 4-gram language model of words, trained on a full corpus.

The alphabet is fixed, so the model has at most ``SYMBOLS ** 4`` counts regardless of corpus size.
Context resets at each word boundary, so the model captures spelling but not word order.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from footprint_mart.llm.batches import sum_arrays
from footprint_mart.llm.corpus import sanitize_text

# Letters with a dedicated symbol: English plus common Western European letters.
ALPHABET = "abcdefghijklmnopqrstuvwxyzßàáâäçèéêíîñóôöúü"
BOUNDARY, OTHER_LETTER = 0, len(ALPHABET) + 1
SYMBOLS = len(ALPHABET) + 2
ORDER = 4


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def from_code_points(codes: np.ndarray) -> str:
    return codes.astype("<i4").tobytes().decode("utf-32-le", "surrogatepass")


@cache
def symbol_table() -> np.ndarray:
    """Map each code point to a symbol; all but letters and combining marks are word boundaries."""
    table = np.full(sys.maxunicode + 1, BOUNDARY, np.uint8)
    for match in regex.finditer(
        r"[\p{L}\p{M}]+", from_code_points(np.arange(len(table)))
    ):
        table[match.start() : match.end()] = OTHER_LETTER
    table[code_points(ALPHABET)] = np.arange(1, OTHER_LETTER)
    return table


def extract_ngrams(text: str) -> np.ndarray:
    """Encode the within-word n-gram ending at each letter or word end as a base-SYMBOLS integer."""
    symbols = symbol_table().take(code_points(f"{' ' * ORDER}{text.lower()} "))
    ngrams = symbols[ORDER:].astype(np.int32)
    in_word = True
    for lag in range(1, ORDER):
        prev_symbols = symbols[ORDER - lag : -lag] * in_word
        ngrams += prev_symbols * np.int32(SYMBOLS**lag)
        in_word = prev_symbols != BOUNDARY
    return ngrams[ngrams != 0]


@dataclass(frozen=True)
class CharacterModel:
    """The n-grams observed in a corpus and their counts."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame) -> CharacterModel:
        """Build a model by counting character n-grams across all documents."""

        def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
            return np.bincount(
                extract_ngrams(" ".join(batch[0].to_pylist())), minlength=SYMBOLS**ORDER
            )

        counts = sum_arrays(
            docs.select(sanitize_text()), count_ngrams, (SYMBOLS**ORDER,)
        )
        return cls(np.flatnonzero(counts), counts[counts > 0])

    def costs(self) -> np.ndarray:
        """Return the Witten-Bell smoothed negative log probability of each n-gram's last symbol."""
        counts = np.zeros(SYMBOLS**ORDER, np.float32)
        counts[self.grams] = self.counts
        probs = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
        for order in range(1, ORDER + 1):
            freqs = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
            n_distinct = np.maximum(
                (freqs > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
            )
            probs = (freqs + n_distinct * probs) / (
                freqs.sum(axis=-1, keepdims=True) + n_distinct
            )
        # A repeated boundary does not end a word, so it has zero cost.
        probs.flat[0] = 1
        return -np.log(np.maximum(probs.ravel(), np.finfo(np.float32).tiny))
