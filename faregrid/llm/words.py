"""Token ids per word, for tokenizers in which white space ends a word and yields no token.

Such a tokenizer gives a text the tokens of its words in a row, so a word that has been seen needs
no second look.  Tasks keep the words they have met in a dictionary of limited size.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

_MOST_WORDS = 400_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"
#: Letters, then marks: these fall into two pieces at most and have no other normal form.
_PLAIN = re.compile(f"([{_LETTERS}]*)([{_MARKS}]*)")


class WordIds(dict):
    """Maps a word (UTF-8, without ASCII white space) to its ids as little-endian unsigned 32-bit
    integers.  ``definition`` is the text of a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        if self._library("a b") != self._library("a") + self._library("b"):
            raise ValueError("this tokenizer does not end words at white space")
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain = [chr(c) for c in range(33, 256) if _PLAIN.fullmatch(chr(c))]
        self.chars = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in plain})
        # Plain words go straight to the model, if that is what this tokenizer does with them.
        self.direct = all(self._model(_PLAIN.fullmatch(w)) == self._library(w) for w in ("The", "Çà!?", "straße,", "|", "x`"))

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model(self, plain: re.Match) -> list[int]:
        return [t.id for part in plain.groups() if part for t in self.model.tokenize(part.lower().translate(self.chars))]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _MOST_WORDS:
            self.clear()
        text = word.decode()
        plain = _PLAIN.fullmatch(text) if self.direct and len(text) < 1000 else None
        ids = self._model(plain) if plain else self._library(text)
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """The dictionary that all tasks of one Python worker share."""
    return WordIds(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file; tasks get it from the driver, so only that needs the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
