from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa

from footprint_mart.llm.tokenizing import TextEncoder
from tests.llm.samples import WORD_TOKENIZER, encode_with_reference_tokenizer


def test_uncached_words_are_batch_encoded_without_offsets():
    encoder = TextEncoder(Path(WORD_TOKENIZER).read_bytes())
    tokenizer_spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    text = " ".join(f"Größe{n}" for n in range(512))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == encode_with_reference_tokenizer(text)
    assert (
        tokenizer_spy.encode_batch_fast.call_count == 2
        and not tokenizer_spy.encode.called
    )
