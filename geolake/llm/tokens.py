"""Token ids of single words, with caches that live as long as a Python worker.

Both tokenizer families used here split a text at every space that stands before a word, so the ids
of a text are those of its space-separated pieces in order. A piece is encoded once per worker.
"""

from __future__ import annotations

import json
import re
from struct import pack

import numpy as np

#: Pieces a worker remembers before it starts its cache anew.
CACHE_PIECES = 400_000

#: Pieces whose ids a worker keeps, and words and marks that it remembers before it starts anew.
KEPT_PIECES, CACHE_PARTS = 200_000, 300_000

#: A word of Latin letters, and marks behind it, which both tokenizers split into these two parts.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")

#: The same with any marks of ASCII but the apostrophe, which may begin a token with letters.
_MARKED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes pieces by the tokenizer's own merge model; anything but plain words by its full path."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        config = json.loads(tokenizer_json)
        normalizer = json.dumps(config["normalizer"])
        self.lower = "Lowercase" in normalizer
        self.spaces_dropped = config["pre_tokenizer"]["type"] == "Sequence"
        added = config["added_tokens"]
        self.simple = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])) for t in added)
        self.letters = {chr(b): c for b, c in _byte_letters().items()}
        self.table = str.maketrans(self.letters)

    def full(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, piece: str, led: bool) -> list[int]:
        """Ids of a piece; ``led``: a space stands before it."""
        plain = _PLAIN.fullmatch(piece)
        if not plain:
            return self.full(" " + piece if led else piece)
        word, marks = plain.groups()
        word = word.lower() if self.lower else word
        parts = [(" " if led and not self.spaces_dropped else "") + word, *([marks] if marks else [])]
        return [t.id for part in parts for t in self.model.tokenize(self.bytewise(part))]

    def bytewise(self, part: str) -> str:
        """The characters that stand for the bytes of a text; letters of ASCII stand for themselves."""
        return part if part.isascii() and part.isalpha() else part.encode().decode("latin-1").translate(self.table)


class TokenLengths(dict):
    """Token counts by piece: the frequent pieces, which stay, and the others met by this worker."""

    def __init__(self, encoder: WordEncoder, frequent: dict[str, int]):
        super().__init__(frequent)
        self.encoder, self.frequent = encoder, frequent

    def __missing__(self, piece: str) -> int:
        if len(self) > CACHE_PIECES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        n = self[piece] = len(self.encoder.ids(piece, led=True))
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not self.encoder.simple or self.encoder.spaces_dropped:
            return len(self.encoder.full(text))
        head, *rest = pieces(text)
        return (len(self.encoder.ids(head, led=False)) if head else 0) + sum(map(self.__getitem__, rest))


_SPACE_BETWEEN_SPACES = re.compile(r"\s \s")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def pieces(text: str) -> list[str]:
    """Split a text at spaces; within longer white space only before a word, where tokens split too."""
    return _SPACE_BEFORE_WORD.split(text) if _SPACE_BETWEEN_SPACES.search(text) else text.split(" ")


class TokenIds(dict):
    """Ids by piece as little-endian 32-bit bytes, for tokenizers that drop white space.

    Such a tokenizer encodes a word and the marks behind it apart, so both are looked up by themselves
    when they meet in a new piece. Only pieces met among the first are kept: these include the frequent ones.
    """

    def __init__(self, encoder: WordEncoder):
        super().__init__()
        self.encoder = encoder
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        out = self.parts.get(part)
        if out is None:
            if len(self.parts) >= CACHE_PARTS:
                self.parts.clear()
            ids = self.encoder.ids(part, led=False)
            out = self.parts[part] = pack(f"<{len(ids)}I", *ids)
        return out

    def __missing__(self, piece: str) -> bytes:
        plain = _MARKED.fullmatch(piece)
        if plain:
            word, marks = plain.groups()
            out = self._part(word.lower() if self.encoder.lower else word) + (self._part(marks) if marks else b"")
        else:
            out = self._part(piece) if piece else b""
        if len(self) < KEPT_PIECES:
            self[piece] = out
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if not self.encoder.simple or not self.encoder.spaces_dropped:
            return np.array(self.encoder.full(text), "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
