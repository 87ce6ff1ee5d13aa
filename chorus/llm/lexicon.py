"""Byte-pair encoding through a lexicon automaton of the collection's frequent words.

The frequent words are compiled into a minimal acyclic transducer: words share
their beginnings and, as equal continuations are one state, their endings.
Each arc carries a number; the numbers along a word's path add up to the
word's place in the table of token ids.  The automaton is one file that every
worker on a machine maps into memory.  Words it doesn't hold are merged
exactly by the tokenizer's own rules.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import mmap
import os
import tempfile
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import map_batches, map_frames, materialize
from chorus.llm.encoding import MARKS, TextEncoder, WordMemo, encoder

LEXICON_WORDS = 1 << 15  # most frequent words that are compiled
FREQUENCY_STEPS = 16  # for each doubling of a word's frequency
COUNTED_WORDS = 200_000  # distinct words a task holds before it passes them on
CODED_WORDS = 150_000  # words whose codes a worker remembers, besides as many older ones
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def build_automaton(words: list[bytes]) -> tuple[list[dict[int, int]], list[bool], int]:
    """Minimal acyclic automaton of sorted, distinct words: arcs and finality by state, and the start.

    States are finished from the last letter back as soon as no later word can
    pass through them; a finished state equal to a known one is replaced by it.
    """
    known: dict[tuple, int] = {}
    arcs: list[dict[int, int]] = []
    final: list[bool] = []

    def finish(state: tuple[dict[int, int], bool]) -> int:
        key = (state[1], *state[0].items())
        if key not in known:
            known[key] = len(arcs)
            arcs.append(state[0])
            final.append(state[1])
        return known[key]

    path: list[list] = [[{}, False]]  # unfinished states along the last word
    last = b""
    for word in [*words, b""]:
        common = len(os.path.commonprefix([last, word]))
        while len(path) > common + 1:
            state = finish(tuple(path.pop()))
            path[-1][0][last[len(path) - 1]] = state
        if word:
            path.extend([{}, False] for _ in word[common:])
            path[-1][1] = True
            last = word
    return arcs, final, finish(tuple(path[0]))


def compile_lexicon(ids: dict[bytes, bytes], path: str) -> None:
    """Write the transducer of ``{word: token ids}`` (unsigned 32-bit) to the file ``path``."""
    words = sorted(w for w in ids if w)
    arcs, final, start = build_automaton(words)
    ways = [0] * len(arcs)  # words that end at or after each state; targets come before their sources
    keys, targets, adds = [], [], []
    for state, out in enumerate(arcs):
        passed = int(final[state])
        for letter in sorted(out):
            keys.append(state << 8 | letter)
            targets.append(out[letter])
            adds.append(passed)
            passed += ways[out[letter]]
        ways[state] = passed
    table = [ids[w] for w in words]
    parts = [np.array(keys), np.array(targets), np.array(adds), np.array(final),
             np.cumsum([0, *(len(x) // 4 for x in table)]), np.frombuffer(b"".join(table), "<u4"), np.array([start]),
             np.cumsum([0, *map(len, arcs)])]
    with open(path, "wb") as f:
        np.array([len(p) for p in parts], "<i8").tofile(f)
        for p in parts:
            p.astype("<i8").tofile(f)


class Lexicon:
    """A compiled lexicon mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            data = memoryview(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)).cast("q")
        cuts = list(itertools.accumulate(data[:8], initial=8))
        (self.keys, self.targets, self.adds, self.final, self.starts, self.ids, start,
         self.first) = (data[i:j] for i, j in zip(cuts, cuts[1:]))
        self.start = start[0]

    def find(self, word: bytes) -> list[int] | None:
        """Token ids of a word, or None if the lexicon doesn't hold it."""
        keys, first, state, place = self.keys, self.first, self.start, 0
        for letter in word:
            key, end = state << 8 | letter, first[state + 1]
            arc = bisect_left(keys, key, first[state], end)
            if arc == end or keys[arc] != key:
                return None
            place += self.adds[arc]
            state = self.targets[arc]
        return self.ids[self.starts[place]:self.starts[place + 1]].tolist() if word and self.final[state] else None


class LexiconCodec:
    """Encodes and decodes texts by lexicon, and by merging where a word is new."""

    def __init__(self, lexicon: Lexicon, enc: TextEncoder):
        self.lexicon, self.encoder = lexicon, enc
        size = enc.tokenizer.get_vocab_size()
        self.tokens = [enc.tokenizer.id_to_token(i) for i in range(size)]
        self.memo = WordMemo(self.code, CODED_WORDS)

    def code(self, word: str) -> tuple[int, str, str]:
        """Number of tokens, their ids as text and their strings, each joined by spaces."""
        if word[-1:] in MARKS and word[-2:-1].isalpha():
            # a mark after a letter is always a word of its own
            return tuple(a + b if isinstance(a, int) else f"{a} {b}"
                         for a, b in zip(self.memo[word[:-1]], self.memo[word[-1]]))
        ids = self.lexicon.find(word.encode())
        if ids is None:
            ids = self.encoder.word_ids(word)
        return len(ids), " ".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """Text of ids for a tokenizer without a decoder, which joins token strings by spaces."""
        return " ".join([self.tokens[i] for i in ids])

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens and SHA-256 of the joined ids and of the decoded text."""
        self.memo.turn()
        codes = [self.memo[w] for s in self.encoder.segments(text or "") for w in self.encoder.words(s)]
        codes = [c for c in codes if c[0]]
        sha = lambda k: hashlib.sha256(" ".join([c[k] for c in codes]).encode()).hexdigest()
        return sum(c[0] for c in codes), sha(1), sha(2)


@functools.lru_cache(maxsize=1)
def codec(name: str, tokenizer: str) -> LexiconCodec:
    """The worker's codec, kept across tasks."""
    return LexiconCodec(Lexicon(SparkFiles.get(name)), encoder(tokenizer))


def frequent_words(docs: DataFrame, tokenizer: str, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``limit``.

    Words are ranked by steps of their frequency's logarithm, so that only a
    short list of steps and the chosen words reach the driver.  A step that
    would go over the limit is left out as a whole.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, counts = encoder(content.value), Counter()
        frame = lambda: pd.DataFrame({"word": list(counts), "n": list(counts.values())})
        for batch in batches:
            for text in batch.text:
                for segment in enc.segments(text or ""):
                    counts.update(enc.words(segment))
                if len(counts) > COUNTED_WORDS:
                    yield frame()
                    counts.clear()
        yield frame()

    counts = map_frames(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    step = F.floor(F.log2("n") * FREQUENCY_STEPS).cast("int")
    ranked = materialize(counts.select("word", step.alias("step")), "word_counts")
    steps = ranked.groupBy("step").count().toPandas().sort_values("step", ascending=False)
    chosen = steps.step[steps["count"].cumsum() <= limit]
    return [r.word for r in ranked.where(F.col("step") >= int(chosen.min())).collect()] if len(chosen) else []


def encode_and_decode(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every text, decode it again, and return the digests of both.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Ids and
    decoded text equal those of the ``tokenizers`` library for a tokenizer
    without a decoder, special tokens in a text included.  A null or empty
    text has no tokens.  Repeated and null ids keep a row each; no documents
    give no rows.
    """
    sc = docs.sparkSession.sparkContext
    enc, content = encoder(tokenizer), sc.broadcast(tokenizer)
    ids = {w.encode(): enc.packed_ids(w)
           for w in frequent_words(docs, tokenizer, lexicon_words)}
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    compile_lexicon(ids, path)
    sc.addFile(path)

    def encode(batch: pd.DataFrame) -> pd.DataFrame:
        digest = codec(name, content.value).digest
        rows = [digest(text) for text in batch.text]
        out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        return out.assign(doc_id=batch.doc_id)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode, ENCODED)
