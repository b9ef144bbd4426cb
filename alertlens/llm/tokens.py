"""Token ids of whole texts, from a vocabulary file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from operator import attrgetter

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"

#: How that vocabulary splits lower-cased text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for texts of printable ASCII, Latin-1 letters and white space, which are in normal form.
_SIMPLE_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^\s0-9a-zß-öø-ÿ]+")
_OTHER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]|<\|")
_id = attrgetter("id")
_SPACE = re.compile(r"[\t-\r ]")
#: Pieces, and words of other texts, that a worker remembers (about 200 bytes each); it keeps them between tasks.
REMEMBERED = 300_000
#: Longer ones, in characters or bytes, are encoded each time.
LONGEST_REMEMBERED = 60
#: Characters that are split up at a time.
STRETCH = 1 << 20


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class _Memory(dict):
    """Results by key; the older half goes when twice ``REMEMBERED`` are held."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        if len(key) > LONGEST_REMEMBERED:
            return self.compute(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value


def _stretches(text: str) -> Iterator[str]:
    """A long text in parts that end before white space."""
    at = 0
    while len(text) - at > STRETCH and (space := _SPACE.search(text, at + STRETCH)):
        yield text[at:space.start()]
        at = space.start()
    yield text[at:] if at else text


class Encoder:
    """Ids of texts without special tokens.

    Where the vocabulary drops white space, a text's ids are those of its
    pieces in turn, so each piece's ids are remembered and only new ones are
    encoded. Texts with characters that may need normalising go word by word.
    Any other vocabulary encodes whole texts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kinds = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = kinds == ["NFC", "Replace", "Lowercase"] and len(steps) == 2 \
            and steps[0].get("pattern") == {"Regex": PIECES}
        show = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._shown = {x: show(chr(x))[0][0] for x in range(0xC0, 0x100)}  # how the vocabulary spells such letters
        self._tokenize = self.tokenizer.model.tokenize
        self._pieces, self._words = _Memory(self._of_piece), _Memory(self._of_word)

    def _of_piece(self, piece: str) -> bytes:
        tokens = self._tokenize(piece if piece.isascii() else piece.translate(self._shown))
        return array("I", map(_id, tokens)).tobytes()

    def _of_word(self, word: bytes) -> bytes:
        text = word.decode()
        if _OTHER.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._of_simple(text)

    def _of_simple(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _SIMPLE_PIECES.findall(text.lower())))

    def _of_stretch(self, text: str) -> bytes:
        if not _OTHER.search(text):
            return self._of_simple(text)
        words = self._words
        return b"".join([words[x] for x in text.encode().split()])

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; none for null."""
        if not text:
            return np.zeros(0, np.uint32)
        if not self.by_word:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.frombuffer(b"".join(map(self._of_stretch, _stretches(text))), "<u4")


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python process."""
    return Encoder(path)
