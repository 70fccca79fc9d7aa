"""Byte-level BPE over a published vocabulary, loaded once per Python worker.

The vocabulary file is read from ``folder``, or where it is None from the folder
that the environment variable TOKENIZER_DIR names on the machine that runs the task.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Splits text into the pieces that merges never cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_bpe(folder: str | None = None) -> tiktoken.Encoding:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``; the end-of-text marker written out in a text becomes its own id."""
    return bpe.encode(text, allowed_special="all") if END_OF_TEXT in text else bpe.encode_ordinary(text)
