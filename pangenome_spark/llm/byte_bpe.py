"""Byte-level BPE encoding inside tasks."""

from __future__ import annotations

import base64
import os

import tiktoken

#: The split pattern published with the vocabulary; possessive runs only save backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"


class ByteEncoder:
    """Encodes texts with the ``byte_bpe_50k`` vocabulary of a tokenizer folder.

    The special token's string is one id where it stands in a text, as the vocabulary's own
    tokenizer has it.
    """

    def __init__(self, tokenizer_dir: str) -> None:
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def encode(self, text: str) -> list[int]:
        if END_OF_TEXT in text:
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)
