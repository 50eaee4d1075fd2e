"""Words of a text, shared by the operators that compare wordings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, punctuation

WORD_LETTERS = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(), (ascii_lowercase + " " * len(punctuation)).encode()
)


def words_of(text: str) -> list[bytes]:
    """Words without ASCII punctuation, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_LETTERS).split()
