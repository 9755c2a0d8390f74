"""Token ids of whole documents, by a public tokenizer file.

The tokenizer drops white space, so a document's ids are the ids of its words
in order. Each worker keeps the ids of the words it has met: natural text
repeats its words, so most of them cost one dictionary lookup.
"""

from __future__ import annotations

import os
import unicodedata
from array import array

# Words and their ids that a worker holds at most; beyond it the cache starts anew.
CACHED_WORDS = 2_000_000

# Marks that the tokenizer always cuts from a preceding letter or digit. The apostrophe is not one: "'s" is a token.
CLOSING_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# Byte-level vocabularies write a byte as the character of its number, and those without a visible one as characters from 256 on.
BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}

_loaded: dict[int, WordTokenizer] = {}


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def plain_letters(word: bytes) -> str | None:
    """A word of letters in lower case, one character for each byte; None for words that need the whole tokenizer."""
    if word.isascii():
        return word.lower().decode() if word.isalpha() else None
    text = word.decode()
    lower = text.lower()
    # The lower case of a capital sigma depends on its place, which the tokenizer doesn't heed.
    if text.isalpha() and lower.isalpha() and "\u03a3" not in text and unicodedata.is_normalized("NFC", text):
        return lower.encode().decode("latin-1").translate(BYTE_LETTERS)
    return None


class WordTokenizer(dict):
    """Ids of words (UTF-8) as little-endian unsigned 32-bit values; new words are encoded when they are looked up."""

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(CLOSING_MARKS)
        lower = stem.lower()
        if stem != word and stem and stem[-1:].isalnum() and b"'" not in word:
            ids = self[lower if stem.isascii() else stem] + self[word[len(stem):]]
        elif letters := plain_letters(word):
            # Letters alone are one piece for the model, as the tokenizer would cut them.
            ids = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text, without special tokens; a null text has none."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, t.split())) if t else b"" for t in texts]


def loaded(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition, made at its first use."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]
