"""Every character before a contraction gets the ids that tiktoken gives it."""

import os

import numpy as np
import tiktoken

from clickstat.llm import byte_bpe


def test_every_character_splits_as_in_tiktoken():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    whole = tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    codes = [code for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    # Hundreds of characters a text, each between letters, numbers and a contraction.
    texts = ["\n".join(f"a{chr(code)}'s 1{chr(code)} x" for code in codes[i : i + 500]) for i in range(0, len(codes), 500)]
    for text, packed in zip(texts, byte_bpe.Codec(ranks).encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == whole.encode_ordinary(text), hex(ord(text[1]))
