"""Fast, exact encoding with a tokenizer file of the ``tokenizers`` library.

Byte-level and word-end BPE vocabularies never merge across a space or line feed that follows a
visible character, nor letters with the punctuation behind them. So a text's ids are those of its
words and marks in order. Natural text repeats its words: each worker keeps the ids of those that it
has met in two texts. Words of plain letters go straight to the library's BPE model, without the
normalising and splitting that can't change them.
"""

from __future__ import annotations

import os
import re
import string
import weakref
from array import array
from functools import lru_cache

KEPT_BYTES = 80 << 20  # estimated size of the words that a worker keeps
ENTRY_BYTES = 170  # of a kept word besides its characters and ids
SEEN_BYTES = 4 << 20  # for marks of words that a worker has met
MOST_MARKS = 3
# Letters that no neighbour changes when a text is normalised.
LETTERS = "".join(c for c in map(chr, range(0x130)) if c.isalpha() and c not in "ªµº")
PLAIN = re.compile(f"[{LETTERS}]+")


def _visible(text: str) -> bool:
    """Whether a text ends in a letter, digit or ASCII punctuation mark, never white space."""
    return bool(text) and (text[-1].isalnum() or text[-1] in string.punctuation)


class _Words(dict):
    """Ids by word; asks the encoder for those of a word that isn't kept."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = weakref.proxy(encoder)  # so that all memory goes when the encoder does

    def __missing__(self, word: str):
        return self.encoder._new(word)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Special strings such as ``<|endoftext|>`` inside a text get their own ids, as in a plain call of
    the library; with ``special_strings=False`` they count as ordinary text.
    """

    def __init__(self, path: str, special_strings: bool = True):
        from tokenizers import Tokenizer

        # Spark already keeps every core busy; more threads in each task only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_strings
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()
                        if special_strings or not t.special]
        self.tokenize = self.tokenizer.model.tokenize
        self.lead = self._piece(" a")[:-1]  # what stands for a space before a word
        self.letters = {ord(c): self._piece("a" + c)[1:] for c in LETTERS}
        # A key stands for the word after a space, one that begins with a space for what follows
        # that space, as it is: a text's or line's first word, marks, a line feed.
        self.known: dict[str, bytes] = _Words(self)
        self.known[" \n"] = self._ids(["\n"])[0]
        self.fresh: dict[str, bytes] = {}  # words of the present text that aren't known
        self.seen = bytearray(SEEN_BYTES)  # marks words by their hash
        self.size = 0

    def _piece(self, text: str) -> str:
        """What the BPE model gets to see of a text that is one word."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        (piece, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return piece

    _join = staticmethod(b"".join)

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _bytes(self, word: str, ids: bytes) -> int:
        """Estimated memory that a known word takes."""
        return ENTRY_BYTES + len(word) + len(ids)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self._pack(e.ids) for e in found]

    @staticmethod
    def _parts(word: str) -> list[str]:
        """Keys of a word's parts: its lines, and the marks at their ends."""
        if word[:-1].isalpha() and word[-1] in string.punctuation:
            return [word[:-1], f" {word[-1]}"]
        lines = word.split("\n")
        if len(lines) > 1 and not all(_visible(line) and not line[0].isspace() for line in lines):
            return [word]
        parts = []
        for k, line in enumerate(lines):
            key = f" {line}" if k else line
            stem = key.rstrip(string.punctuation)
            marks = key[len(stem):]
            cut = 0 < len(marks) <= MOST_MARKS and stem[-1:].isalpha()
            parts += [" \n"] * (k > 0) + ([stem, f" {marks}"] if cut else [key])
        return parts

    def _new(self, word: str) -> bytes:
        """Ids of a word that isn't known; a KeyError if a text can't be cut behind it."""
        ids = self.fresh.get(word)
        if ids is None:
            if not _visible(word):
                raise KeyError(word)
            parts = [word] if word.isalpha() else self._parts(word)
            ids = (self._find(word) if len(parts) == 1 else
                   self._join([self.known[part] for part in parts]))
            self.fresh[word] = ids
        return ids

    def _find(self, key: str) -> bytes:
        """Ids of a word that has no parts."""
        word, lead = (key[1:], "") if key[0] == " " else (key, self.lead)
        if PLAIN.fullmatch(word):
            return self._pack([t.id for t in self.tokenize(lead + word.translate(self.letters))])
        return self._ids([word if key[0] == " " else f" {word}"])[0]

    def _keep_or_forget(self) -> None:
        """Keeps those of the words just found that an earlier text had too, while there is room."""
        if self.size < 0.99 * KEPT_BYTES:  # else full: looking for room would cost more than it gains
            for word, ids in self.fresh.items():
                at = hash(word) % SEEN_BYTES
                if self.seen[at]:
                    size = self.size + self._bytes(word, ids)
                    if size > KEPT_BYTES:
                        break
                    self.known[word], self.size = ids, size
                self.seen[at] = 1
        self.fresh.clear()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as bytes, four for each id; null encodes like the empty text."""
        if not text:
            return self._join([])
        if any(mark in text for mark in self.special):
            return self._ids([text])[0]
        words = text.split(" ")
        # Only a text that starts with a space has an empty first word; it can't be cut there.
        first = words[0] = f" {words[0]}"
        try:
            out = [*map(self.known.__getitem__, words)]
        except KeyError:
            out = self._joined(first[1:], words[1:])
        self._keep_or_forget()
        return self._join(out)

    def _joined(self, run: str, words: list[str]) -> list[bytes]:
        """Ids of a text where some words end in white space or are empty, between two spaces."""
        out = []
        for word in words:
            if not _visible(run):
                run = f"{run} {word}"  # no safe place to cut
                continue
            out += [self.known[run[1:]]] if out and " " not in run[1:] else self._ids([run])
            run = " " + word
        return out + self._ids([run])


class TokenCounter(WordEncoder):
    """Finds how many ids a text has; of each known word it keeps only their number."""

    _join = staticmethod(sum)
    _pack = staticmethod(len)

    def _bytes(self, word: str, ids: int) -> int:
        return ENTRY_BYTES + len(word)


@lru_cache(maxsize=2)
def encoder(path: str, special_strings: bool = True, count_only: bool = False) -> WordEncoder:
    """The worker's encoder for a tokenizer file, or its counter of ids, kept between tasks."""
    return (TokenCounter if count_only else WordEncoder)(path, special_strings)
