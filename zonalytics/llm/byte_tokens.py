"""Ids of byte-level tokenizers, and the bytes that each id stands for."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before they join bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteTokenizer:
    """Encodes texts to the ids of a byte-level tokenizer file.

    The file's vocabulary is in the order of its merges, so its ids serve as merge ranks and a
    faster encoder gives the same ids. Very long runs of white space exceed that encoder's
    stack; such texts go to the file's own tokenizer. With ``special``, special tokens written
    in a text become their ids; otherwise they are plain text.
    """

    def __init__(self, path: str, special: bool) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        marks = {token["content"]: token["id"] for token in content["added_tokens"]}
        words = {w: i for w, i in content["model"]["vocab"].items() if w not in marks}
        self.bytes_of = {i: bytes([letters[c] for c in w]) for w, i in words.items()}
        ranks = {b: i for i, b in self.bytes_of.items()}
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=marks)
        self.marks = set(marks) if special else set()
        self.path, self.special = path, special

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit integers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special=self.marks, disallowed_special=())
        except ValueError:
            slow = Tokenizer.from_file(self.path)
            slow.encode_special_tokens = not self.special
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str, special: bool) -> ByteTokenizer:
    return ByteTokenizer(path, special)
