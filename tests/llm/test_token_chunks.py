"""Chunked encoding gives the same ids as the tokenizer on whole texts."""

import itertools

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotewise.llm.jobs import tokenizer_file
from quotewise.llm.textarrays import text_buffer
from quotewise.llm.tokens import ChunkEncoder


def test_chunks_agree_with_whole_texts():
    # Made-up fragments: every pair meets, so each cut lies between all kinds of neighbours.
    parts = ["word", "It", "'s", "'", "'ll", ",", "...", "-", "_", "<|", "|>", "12", "\u00e9t\u00e9", "\u4e2d", " ", "  ", "\n", "\t", "\u00a0", "!\"", "\U0001f600"]
    texts = ["".join(p) for p in itertools.product(parts, repeat=3)] + [None, "", "<|endoftext|>", "don't, x'll. 'tis,"]
    texts += ["".join(p) for p in itertools.product(["<|endoftext|>", "end", " a", " ", "\n\n", "'s", "<|endof", "text|>"], repeat=3)]
    data, offsets = text_buffer(pa.array(texts))
    encoder = ChunkEncoder(tokenizer_file())
    plain = Tokenizer.from_file(tokenizer_file())
    for _ in range(2):  # learned, then looked up
        ids, begin = encoder.encode(data, offsets)
        for k, text in enumerate(texts):
            expected = plain.encode(text or "", add_special_tokens=False).ids
            assert np.array_equal(ids[begin[k] : begin[k + 1]], expected), text
