"""Splitting text into the words a word-end BPE vocabulary merges within.

The vocabulary file names its own normaliser and splitting pattern.  Texts of
ASCII and Latin letters, where both are simple, take one compiled pattern;
any other text goes through the library that owns the file, so both give the
same words.
"""

from __future__ import annotations

import functools
import os
import re

from tokenizers import Tokenizer

# Letters, digits and white space below U+0250, as Unicode classes them.
LETTERS = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = "\t-\r \x85\xa0"

# Some capitals below U+0250 have their small letter above it.
_PLAIN = re.compile("[%s]*" % re.escape("".join(
    c for c in map(chr, range(0x250)) if len(c.lower()) == 1 and c.lower() <= "ɏ")))
_WORD = re.compile(
    f"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{DIGITS}]|[^{SPACES}{LETTERS}{DIGITS}]+")


def vocabulary_path(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the file ``name`` in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b) if b in own else chr(next(others)) for b in range(256)}


def spelled(word: str) -> str:
    """``word`` with one printable character for each UTF-8 byte."""
    return word if word.isascii() and word.isprintable() else \
        word.encode().decode("latin-1").translate(byte_letters())


class Known(dict):
    """What is known about words, worked out once in a process for up to ``limit`` of them.

    The first words met are mostly the frequent ones, so a full store turns
    new ones away.  When it has turned away many times its size, the texts
    must have changed, and it starts again.  Very long words are never kept.
    """

    LETTERS = 64

    def __init__(self, limit: int) -> None:
        super().__init__()
        self.limit = limit
        self.turned_away = 0

    def keep(self, word: str, value):
        if len(word) > self.LETTERS:
            return value
        if len(self) < self.limit:
            self[word] = value
        else:
            self.turned_away += 1
            if self.turned_away > 20 * self.limit:
                self.clear()
                self.turned_away = 0
        return value


class WordSplitter:
    """Splits texts as the vocabulary in ``path`` does; special tokens stay whole."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in
                        self.tokenizer.get_added_tokens_decoder().items()}
        self._special = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self._bytes = {c: b for b, c in byte_letters().items()}

    def words(self, text: str) -> list[str]:
        found = []
        at = 0
        for m in self._special.finditer(text):
            found += [*self._plain_words(text[at:m.start()]), m[0]]
            at = m.end()
        return found + self._plain_words(text[at:]) if at else self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if _PLAIN.fullmatch(text):
            return _WORD.findall(text.lower())
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(
            self.tokenizer.normalizer.normalize_str(text))
        return [bytes(map(self._bytes.__getitem__, w)).decode() for w, _ in parts]
