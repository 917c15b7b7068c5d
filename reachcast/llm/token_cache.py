"""Encoding texts piece by piece with a cache, to the same ids as encoding them whole.

A tokenizer never merges across the start of white space that follows another
character. So a text may be cut before such a space or line break, each piece be
encoded once by the tokenizer, and its ids be reused wherever it occurs. Texts
that cannot be cut so, as they have runs of white space or special tokens, are
encoded whole.

Byte-level tokenizers keep a run of letters, with one space before it, as one
unit. Such runs go straight to the tokenizer's model, which takes a third of the
time of the full path.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# Pieces in each of the cache's two generations, 100 to 200 bytes each.
GENERATION = 450_000
_RUN = re.compile(r"\s[ \n]")
# Marks a piece without the space before it.
_BARE = "\0"
# Latin letters, then the rest of a piece.
_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)(.*)", re.DOTALL)


class _Alphabet(dict):
    """What the tokenizer's model gets for each character, asked of the tokenizer once."""

    def __init__(self, tokenizer):
        self.prepare = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.prepare(chr(code)))
        return self[code]


class _Pieces(dict):
    """Ids by piece. A piece not found is taken from the generation before, or encoded."""

    def __init__(self, encode, older: dict):
        self.encode, self.older = encode, older

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.older.get(piece) or self.encode(piece)
        return ids


class PieceEncoder:
    """Token ids as bytes, four per id, little-endian."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = _Pieces(self._piece, {})
        self.model = self.tokenizer.model
        self.byte_level = self.tokenizer.normalizer is None and type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel"
        self.alphabet = _Alphabet(self.tokenizer)
        self.space = self.alphabet[32] if self.byte_level else " "

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece; its first character says whether a space stood before it."""
        space = "" if piece[:1] in (_BARE, "\n") else " "
        piece = piece.removeprefix(_BARE)
        if self.byte_level:
            if piece[:1] == "\n" and piece != "\n" and not piece[1].isspace():
                return self.pieces["\n"] + self.pieces[_BARE + piece[1:]]
            if run := _LETTERS.fullmatch(piece):
                letters, rest = run.groups()
                if rest:
                    return self.pieces[letters if space else _BARE + letters] + self.pieces[_BARE + rest]
                # ASCII letters stand for themselves.
                unit = self.space * bool(space) + letters if letters.isascii() else (space + letters).translate(self.alphabet)
                return array("I", [token.id for token in self.model.tokenize(unit)]).tobytes()
        return self._encode(space + piece)

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, without begin or end tokens."""
        if _RUN.search(text) or _BARE in text or any(x in text for x in self.special):
            return self._encode(text)
        pieces = text.replace("\n", " \n").split(" ")
        pieces[0] = _BARE + pieces[0]
        if len(self.pieces) > GENERATION:
            # What is still in use moves over as it is met; the rest is forgotten next time.
            self.pieces.older = {}
            self.pieces = _Pieces(self._piece, self.pieces)
        return b"".join(map(self.pieces.__getitem__, pieces))


@lru_cache(2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder per worker and tokenizer, kept from task to task."""
    return PieceEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
