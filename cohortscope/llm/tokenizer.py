"""Byte-pair encoding (BPE) with a pretrained vocabulary."""

import base64
import os
import re
from pathlib import Path

import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenizer pattern used to train the byte-level vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long texts are segmented at word boundaries, where the pre-tokenizer splits anyway. Only a run of
# this length with no boundary is split elsewhere, since its BPE merges would take quadratic time.
MAX_SEGMENT_CHARS = 16_384
SEGMENT_PATTERN = re.compile(
    rf"(?s).{{1,{MAX_SEGMENT_CHARS}}}(?:\Z|(?<=\S)(?=[ \n]))|.{{{MAX_SEGMENT_CHARS}}}"
)


class Tokenizer:
    """A BPE tokenizer loaded from a `.tiktoken` rank file, by default under `TOKENIZER_DIR`.

    The file is read once by the calling process; tasks receive the vocabulary in their closure.
    """

    def __init__(self, path: str | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        lines = map(bytes.split, file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            file.name,
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: bytes | None) -> list[int]:
        """Encode UTF-8 text as token IDs and append `end_of_text`. Null is treated as empty."""
        tokens = []
        for segment in SEGMENT_PATTERN.findall((text or b"").decode(errors="replace")):
            tokens += self._encoding.encode_ordinary(segment)
        tokens.append(self.end_of_text)
        return tokens
