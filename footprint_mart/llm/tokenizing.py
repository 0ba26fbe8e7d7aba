"""Encode text as token ids using ``tokenizers`` and ``tiktoken`` vocabulary files.

Operators exchange token ids as one binary value per row, packed as little-endian uint32. Spark
transfers this much faster than an array column, and a trainer can read it with ``np.frombuffer``.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from footprint_mart.llm.batches import nest, lengths_to_offsets, unnest
from footprint_mart.llm.word_cache import WordCache
from footprint_mart.llm.worker_state import get_or_create_cached

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern for GPT-2 style rank files. Splits text into contractions, words,
# numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_CALL = 256

Loaded = TypeVar("Loaded")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def narrowest_id_type(tokenizer_file: str, end_id: int) -> np.dtype:
    """Return the smallest unsigned dtype for ``end_id`` and all ids in a ``tokenizers`` file."""
    max_id = max(Tokenizer.from_file(tokenizer_file).get_vocab().values())
    return np.min_scalar_type(max(max_id, end_id))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, broadcast to the executors so that it only has to exist on the driver."""

    version: str
    contents: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        contents = Path(path).read_bytes()
        version = f"{Path(path).stem}@{hashlib.sha256(contents).hexdigest()[:12]}"
        return cls(version, spark.sparkContext.broadcast(contents))

    def load(self, kind: Callable[[bytes], Loaded]) -> Loaded:
        """Call ``kind`` on the file contents, caching the result per Python worker."""
        return get_or_create_cached(
            (kind, self.version), lambda: kind(self.contents.value)
        )


def parse_ranks(contents: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
    lines = filter(None, map(bytes.split, contents.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TextEncoder:
    """Encodes text to the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    A tokenizer that discards whitespace encodes each word independently of its context. In that
    case words are cached and only cache misses are tokenized, which is several times faster.
    """

    def __init__(self, contents: bytes):
        self._tokenizer = Tokenizer.from_buffer(contents)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = None
        if self._ids(" ab \t1.\r\nc d ") == sum(
            map(self._ids, ["ab", "1.", "c", "d"]), []
        ):
            # Words never contain a newline, so it can delimit many words batched into one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._word_end = self._tokenizer.token_to_id("\n")
            self._by_word = WordCache(self._encode_words)

    def encode(
        self, texts: pa.StringArray, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``end_id`` to each text if given."""
        if self._by_word:
            words, text_offsets = unnest(pc.ascii_split_whitespace(texts))
            ids, word_offsets = unnest(self._by_word(words))
            ids = ids.to_numpy()
            offsets = word_offsets[text_offsets]
        else:
            ids_per_text = [
                np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()
            ]
            ids = np.concatenate(ids_per_text)
            offsets = lengths_to_offsets([*map(len, ids_per_text)])
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        # Unlike ``Tokenizer.encode``, this skips computing token strings and offsets.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        batches = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, words), "\n"
        ).to_pylist()
        ids = np.concatenate(
            [np.array(self._ids(f"{text}\n"), ID_TYPE) for text in batches]
        )
        ends = np.flatnonzero(ids == self._word_end)
        return nest(
            np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])
        )
