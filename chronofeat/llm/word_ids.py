"""Encode texts with tokenizers that drop white space, word by word."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from operator import attrgetter
from unicodedata import is_normalized

from tokenizers import Tokenizer

WORD_BPE_FILE = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers at most; then it starts anew.
REMEMBERED_WORDS = 700_000
_id_of = attrgetter("id")
#: Byte-level vocabularies write bytes that have no visible character as U+0100 and on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SHOWN = {byte: 0x100 + n for n, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
#: Letters that Python lowers by their place in the word, or to more than one letter.
_UNEVEN = frozenset("Σİ")


def read_word_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word-end BPE in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE), encoding="utf-8") as file:
        return file.read()


class _WordIds(dict):
    """Ids of what stands between spaces; new words are encoded when they are asked for."""

    def __init__(self, tokenizer: Tokenizer, by_letters: bool) -> None:
        super().__init__()
        self.tokenizer, self.model, self.by_letters = tokenizer, tokenizer.model, by_letters

    def __missing__(self, word: str) -> bytes:
        if self.by_letters and word.isalpha() and (word.isascii() or (is_normalized("NFC", word) and not _UNEVEN & set(word))):
            shown = word.lower()
            if not word.isascii():
                shown = shown.encode().decode("latin-1").translate(_SHOWN)
            ids = array("I", map(_id_of, self.model.tokenize(shown))).tobytes()
        elif self.by_letters and word[-1:] in (",", ".") and word[:-1].isalpha():
            return self[word[:-1]] + self.mark(word[-1])
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def mark(self, mark: str) -> bytes:
        if mark not in self:
            self[mark] = self.whole(mark)
        return self[mark]

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class SpacelessEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    If the tokenizer splits at all white space and drops it, a text's ids are
    those of its words one after another. Words recur, so their ids are
    remembered. With any other tokenizer, texts are encoded whole.
    """

    def __init__(self, content: str) -> None:
        kind = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        steps = (kind.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        pattern = ((steps[0].get("pattern") or {}).get("Regex") or "").split("|")
        self.by_word = steps[0].get("invert", False) and steps[0].get("behavior") == "Removed" and r"[^\s\p{L}\p{N}]+" in pattern
        normalizers = [step["type"] for step in (kind.get("normalizer") or {}).get("normalizers", [])]
        self.by_letters = self.by_word and r"[\p{L}]+" in pattern and normalizers == ["NFC", "Replace", "Lowercase"]
        self.words = _WordIds(self.tokenizer, self.by_letters)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return list(map(self.words.whole, texts))
        if len(self.words) > REMEMBERED_WORDS:
            self.words = _WordIds(self.tokenizer, self.by_letters)
        ids_of = self.words.__getitem__
        return [b"".join(map(ids_of, text.replace("\n", " ").split(" "))) for text in texts]


@lru_cache(maxsize=2)
def spaceless_encoder(content: str) -> SpacelessEncoder:
    """One encoder for each worker process, kept from task to task."""
    return SpacelessEncoder(content)
