"""Encode texts with a tokenizer file, fast enough to run over a whole corpus."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from operator import attrgetter

import numpy as np
import regex
from tokenizers import Tokenizer

BYTE_BPE_FILE = "byte_bpe_50k.json"
#: The split that byte-level BPE makes before it merges.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_id_of = attrgetter("id")
#: Byte-level vocabularies write bytes that have no visible character as U+0100 and on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SHOWN_BYTES = {byte: 0x100 + n for n, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
#: Words whose ids a Python worker remembers at most; then it starts anew.
REMEMBERED_WORDS = 700_000


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the byte-level BPE in ``TOKENIZER_DIR``.

    Operators send this content (a few MB) to the tasks, so executors need no
    copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE), encoding="utf-8") as file:
        return file.read()


class _Pieces(dict):
    """Ids of pieces that the tokenizer's split pattern yields."""

    def __init__(self, model) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.fresh(piece)
        return ids

    def fresh(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha():
            shown = piece.replace(" ", "Ġ")
        else:
            shown = piece.encode().decode("latin-1").translate(_SHOWN_BYTES)
        return array("I", map(_id_of, self.model.tokenize(shown))).tobytes()


class _Words(dict):
    """Ids of words with the space before them; new words are encoded when they are asked for."""

    def __init__(self, model) -> None:
        super().__init__()
        self.pieces = _Pieces(model)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self.pieces.fresh(" " + word)
        elif word[-1:] in (",", ".") and word[:-1].isalpha():
            ids = self[word[:-1]] + self.pieces[word[-1]]
        else:
            first, *rest = SPLIT.findall(" " + word)
            ids = (self[first[1:]] if first[1:].isalpha() else self.pieces[first]) + b"".join(map(self.pieces.__getitem__, rest))
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Byte-level BPE never merges across the start of a space that follows
    something else, so a text's ids are those of its words, each with the space
    before it. Words recur, so their ids are remembered. Texts with two spaces
    in a row or a space at the end, those that contain the string of an added
    token, and tokenizers of any other kind, are encoded whole.
    """

    def __init__(self, content: str) -> None:
        self.tokenizer = Tokenizer.from_str(content)
        kind = json.loads(content)
        added = [re.escape(token["content"]) for token in kind.get("added_tokens") or []]
        self.added = re.compile("|".join(added) or r"(?!)")
        before = kind.get("pre_tokenizer") or {}
        self.by_word = (
            kind.get("normalizer") is None
            and kind["model"]["type"] == "BPE"
            and not kind["model"].get("ignore_merges")
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space", True)
        )
        self.words = _Words(self.tokenizer.model)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) + len(self.words.pieces) > REMEMBERED_WORDS:
            self.words = _Words(self.tokenizer.model)
        ids_of, out = self.words.__getitem__, []
        for text in texts:
            if not self.by_word or "  " in text or text[-1:] == " " or self.added.search(text):
                out.append(self._whole(text))
            else:
                first, *words = text.split(" ")
                out.append((self._whole(first) if first else b"") + b"".join(map(ids_of, words)))
        return out


@lru_cache(maxsize=2)
def encoder(content: str) -> WordEncoder:
    """One encoder for each worker process, kept from task to task."""
    return WordEncoder(content)


def unpacked(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch one after another, and the number of ids of each text."""
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return np.frombuffer(b"".join(packed), "<u4"), lengths
