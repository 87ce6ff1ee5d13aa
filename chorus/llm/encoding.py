"""Token ids of whole texts, with each distinct word encoded once per worker.

The ``tokenizers`` library spends most of its time on normalising and merging
words it has already seen.  Both supported tokenizer kinds cut a text into
words before merging, so a text's ids are the ids of its words in order.
``TextEncoder`` finds cuts that no later step can cross, asks the library for
the ids of words it doesn't know yet, and remembers them.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable

from tokenizers import Tokenizer

MEMO_WORDS = 400_000  # distinct words a worker remembers, besides as many older ones
MARKS = frozenset(",.!?;:)|")
ADJACENT_SPACE = re.compile(r"\s\s")
# Python counts these as white space, the tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def tokenizer_json(name_or_path: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; a bare name is looked up in ``folder`` or ``TOKENIZER_DIR``."""
    if not os.path.isabs(name_or_path):
        name_or_path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name_or_path)
    with open(name_or_path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others follow from code
    point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordMemo(dict):
    """Values of words, each made on first use.

    Once ``limit`` words are known they become the older half; those still in
    use come back from there, the others go with the next turn.
    """

    def __init__(self, make: Callable[[str], object], limit: int = MEMO_WORDS):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        self[word] = value
        return value

    def turn(self) -> None:
        """Let go of words that are out of use, if there are too many."""
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        # Byte-level vocabularies keep the space before a word; the others drop white space.
        self.keeps_space = spec["pre_tokenizer"]["type"] == "ByteLevel"
        self.lowers = "Lowercase" in json.dumps(spec["normalizer"])
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.letters = byte_letters()
        self.memo = WordMemo(self.packed_ids)

    def library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def word_ids(self, word: str) -> list[int]:
        """Ids of a word; one of letters only skips the library's normalising and splitting."""
        bare = word[1:] if self.keeps_space and word[:1] == " " else word
        if not bare.isalpha():
            return self.library_ids(word)
        if self.lowers:
            if not bare.isascii() and not (bare.islower() and unicodedata.is_normalized("NFC", bare)):
                return self.library_ids(word)
            word = bare.lower()
        if word.isascii():
            letters = word.replace(" ", self.letters[32])
        else:
            letters = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(letters)]

    def packed_ids(self, word: str) -> bytes:
        """Ids of a word as little-endian unsigned 32-bit integers."""
        if word[-1:] in MARKS and word[-2:-1].isalpha():
            # a mark after a letter is always a word of its own
            return self.memo[word[:-1]] + self.memo[word[-1]]
        if word[:1] == "\n" and word[1:2].isalpha():
            return self.memo["\n"] + self.memo[word[1:]]
        return struct.pack(f"<{len(ids := self.word_ids(word))}I", *ids)

    def segments(self, text: str) -> list[str]:
        """The text cut at the strings of special tokens, which stay as segments."""
        if self.special is None or "<" not in text:
            return [text]
        return [s for s in self.special.split(text) if s]

    def words(self, text: str) -> list[str]:
        """Pieces of a segment that are encoded on their own; special strings are one piece."""
        if self.special is not None and self.special.fullmatch(text):
            return [text]
        if not self.keeps_space:
            return [text] if any(c in text for c in SEPARATORS) else text.split()
        if ADJACENT_SPACE.search(text):
            # Runs of white space are shared out between words, so cut only at lone spaces.
            first, *rest = re.split(r"(?<=\S) (?=\S)", text)
            return [first, *(" " + w for w in rest)] if first else []
        first, *rest = text.replace("\n", " \n").split(" ")
        words = [w if w[:1] == "\n" else " " + w for w in rest]
        return [first, *words] if first else words

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a null text has none."""
        memo = self.memo
        memo.turn()
        return b"".join([memo[w] for s in self.segments(text or "") for w in self.words(s)])


@functools.lru_cache(maxsize=4)
def encoder(content: str) -> TextEncoder:
    """The worker's encoder for a tokenizer, kept across tasks."""
    return TextEncoder(content)
