"""Token ids of whole texts by a public tokenizer file, computed once per
distinct piece of text.

A tokenizer never merges across the piece borders used here, so the ids of a
text are those of its pieces in order.  Tokens added to the vocabulary, such as
<|endoftext|>, have one id wherever a text spells them out.  Ids are kept per worker process for
the pieces seen so far, as most pieces of a corpus recur.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: white space as the tokenizers' patterns define it (Unicode White_Space)
_SPACE = "\t-\r \x85\xa0  -     　"
_BYTE_LEVEL_PIECES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: ASCII punctuation that is a unit of its own after a word; an apostrophe may begin a contraction.
_MARKS = frozenset("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")

#: White space at the start, or nothing at all.
_SPACE_FIRST = re.compile(rf"[{_SPACE}]|\Z").match

#: Latin letters, then ASCII punctuation without apostrophes, which may begin a contraction
_LETTERS_AND_TAIL = re.compile(r"( ?[A-Za-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

#: The sign that stands for each byte in byte-level vocabularies: printable
#: Latin-1 signs stand for themselves, the other bytes for signs from 256 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
_SPACE_SIGN = chr(_BYTE_SIGNS[0x20])

#: pieces kept before the store starts afresh; about 150 bytes each
KEPT_PIECES = 1_200_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one $TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Base of the encoders: ``ids(text)`` gives the ids of one text as
    little-endian unsigned 32-bit integers."""

    _open: dict = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # a text is split at added tokens first; what only lower-casing turns into one is plain text
        self._tokenizer.encode_special_tokens = True
        self._added = {t.content: array("I", [i]).tobytes() for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._split_added = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")").split
        self._model = self._tokenizer.model
        self._known: dict = {}
        # few different runs of punctuation follow words
        self._tail_ids = lru_cache(10_000)(self._unit_ids)

    @classmethod
    def open(cls, path: str):
        """The encoder of this worker process for ``path``."""
        key = (cls.__name__, path)
        if key not in cls._open:
            cls._open[key] = cls(path)
        return cls._open[key]

    def _unit_ids(self, unit: str) -> bytes:
        """The ids of a run of letters or of punctuation, by the model alone."""
        signs = unit.replace(" ", _SPACE_SIGN) if unit.isascii() else unit.encode("utf-8").decode("latin-1").translate(_BYTE_SIGNS)
        return array("I", [t.id for t in self._model.tokenize(signs)]).tobytes()

    def _learn(self, pieces: list) -> None:
        """Add the ids of new pieces."""
        if len(self._known) > KEPT_PIECES:
            self._known.clear()
        self._known |= self._encoded({p for p in pieces if p not in self._known})

    def _encoded(self, pieces: set) -> dict:
        """The ids of pieces.  A run of letters is one unit to the tokenizer's own
        splitting, as is the punctuation after it, so both go straight to the
        model; other pieces take the full path."""
        known, rest = {}, []
        for piece in pieces:
            unit = _LETTERS_AND_TAIL.fullmatch(self.as_text(piece))
            if unit is None:
                rest.append(piece)
                continue
            letters, tail = unit.groups()
            known[piece] = self._unit_ids(letters) + self._tail_ids(tail) if tail else self._unit_ids(letters)
        texts = [self.as_text(p) for p in rest]
        for piece, enc in zip(rest, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            known[piece] = array("I", enc.ids).tobytes()
        return known

    def as_text(self, piece) -> str:
        return piece

    def pieces(self, text: str) -> list:
        raise NotImplementedError

    def piece_ids(self, text: str) -> tuple[list, list[bytes]]:
        """The pieces of a text and the ids of each."""
        pieces = self.pieces(text)
        try:
            return pieces, [self._known[p] for p in pieces]
        except KeyError:
            self._learn(pieces)
        known = self._known
        return pieces, [known[p] for p in pieces]

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not any(token in text for token in self._added):
            return self._plain_ids(text)
        # every second part is an added token
        return b"".join(self._added[part] if i % 2 else self._plain_ids(part) for i, part in enumerate(self._split_added(text)))

    def _plain_ids(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        return b"".join(self.piece_ids(text)[1])


class WordEncoder(PieceEncoder):
    """For tokenizers that fold case and drop white space: pieces are
    lower-cased words."""

    def pieces(self, text: str) -> list:
        return text.encode("utf-8").lower().split()

    def as_text(self, piece: bytes) -> str:
        return piece.decode("utf-8")


class ByteLevelEncoder(PieceEncoder):
    """For byte-level tokenizers, which join one space to the next word."""

    def __init__(self, path: str):
        super().__init__(path)
        self._after_space: dict[str, bytes | None] = {}

    def _plain_ids(self, text: str) -> bytes:
        """Cuts at single spaces, which is quicker than finding pieces.  What
        follows a space has ids of its own unless it starts with white space: that
        may belong to a longer run, and then the text is cut into pieces."""
        first, *rest = text.split(" ")
        known = self._after_space
        try:
            ids = b"".join([known[part] for part in rest])
        except TypeError:  # some part has no ids of its own
            return super()._plain_ids(text)
        except KeyError:
            if len(known) > KEPT_PIECES:
                known.clear()
            odd = [part for part in {*rest} if part not in known and not self._learn_word(part)]
            new = {part: None if _SPACE_FIRST(part) else self.pieces(" " + part) for part in odd}
            if new:
                encoded = self._encoded({piece for pieces in new.values() if pieces for piece in pieces})
                known |= {part: pieces and b"".join([encoded[p] for p in pieces]) for part, pieces in new.items()}
            return self._plain_ids(text)
        return super()._plain_ids(first) + ids if first else ids

    def pieces(self, text: str) -> list:
        return _BYTE_LEVEL_PIECES.findall(text)

    def _learn_word(self, part: str) -> bool:
        """Learn what follows a space if it is Latin letters, with one mark at most."""
        mark = part[-1:]
        word = part[:-1] if mark in _MARKS else part
        if not word.isalpha() or not (word.isascii() or max(word) <= "ÿ"):
            return False
        known = self._after_space
        ids = known.get(word) or self._unit_ids(" " + word)
        known[part] = ids + self._tail_ids(mark) if mark in _MARKS else ids
        return True

    def id_lengths(self) -> np.ndarray:
        """The number of bytes that each id stands for: one per sign."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for sign, i in vocabulary.items():
            lengths[i] = len(sign)
        return lengths
