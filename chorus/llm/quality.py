"""Quality rules on whole texts, and how far a text strays from its language.

Each language's reference is the distribution of character classes and of its
most common words over all its documents.  A text is compared with every
reference by Jensen-Shannon distance; text of the wrong shape, such as tables,
markup or shouting, lies far from all of them.
"""

from __future__ import annotations

import functools
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.characters import code_points
from chorus.llm.common import judge_batches, map_frames

COMMON_WORDS = 50  # of each language
COUNTED_WORDS = 200_000  # distinct words a counting task holds before it passes them on
MIN_WORDS = 50  # fewer fail the base rules
JUDGED_WORDS = 100  # shorter texts are too short for their word distance to mean anything
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.2  # besides what chance adds in a text of n words: CHANCE / sqrt(n)
CHANCE = 1.8
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@functools.cache
def character_classes() -> np.ndarray:
    """Class of each code point: 0 white space, 1 small letter, 2 capital, 3 other letter or mark, 4 digit, 5 the rest."""
    kinds = {"Ll": 1, "Lu": 2, "Lt": 2, "L": 3, "M": 3, "N": 4, "Z": 0}
    table = np.full(0x110000, 5, "uint8")
    for code in range(0x30000):
        kind = unicodedata.category(chr(code))
        table[code] = kinds.get(kind, kinds.get(kind[0], 5))
    table[9:14] = 0
    return table


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero([counts[w] > 1 for w in windows])
    for i in range(3):
        covered[at + i] = True
    return int(covered.sum())


def measures(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for a text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms."""
    p, q = counts / max(counts.sum(), 1), reference / max(reference.sum(), 1)
    m = (p + q) / 2
    log = lambda x: np.log2(np.divide(x, m, out=np.ones_like(m), where=x > 0))
    return float(np.sqrt(max(0.0, (p @ log(p) + q @ log(q)) / 2)))


def class_histogram(text: str) -> np.ndarray:
    return np.bincount(character_classes()[code_points(text)], minlength=6)[1:]


def language_references(docs: DataFrame) -> list[tuple[np.ndarray, dict[bytes, int], np.ndarray]]:
    """For each language: its character classes, its common words, and their counts with all others last."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, sums = Counter(), {}

        def frame() -> pd.DataFrame:
            rows = [(lang, word, n) for (lang, word), n in words.items()]
            words.clear()
            return pd.DataFrame(rows, columns=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                found = text.lower().encode().split()
                words.update((lang, w) for w in found)
                sums[lang] = sums.get(lang, 0) + np.append(class_histogram(text), len(found))
            if len(words) > COUNTED_WORDS:
                yield frame()
        yield frame()
        # character classes and the number of words travel as words that no text can hold
        words.update({(lang, b" %d" % i): int(n) for lang, h in sums.items() for i, n in enumerate(h)})
        yield frame()

    counts = (map_frames(docs.where("lang is not null and text is not null").select("lang", "text"), count,
                         "lang string, word binary, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    is_sum = F.substring("word", 1, 1) == F.lit(b" ")
    rank = F.row_number().over(Window.partitionBy("lang", is_sum).orderBy(F.desc("n"), "word"))
    worded = is_sum | F.col("word").cast("string").rlike(r"\p{L}")  # marks of a few odd documents aren't the language's
    top = counts.where(worded).withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).drop("rank")
    found: dict[str, dict[bytes, int]] = {}
    for r in top.collect():
        found.setdefault(r.lang, {})[bytes(r.word)] = r.n
    references = []
    for _, n in sorted(found.items()):
        common = sorted(w for w in n if w[:1] != b" ")
        uses = [n[w] for w in common]
        references.append((np.array([n.get(b" %d" % i, 0) for i in range(5)]),
                           {w: i for i, w in enumerate(common)}, np.array([*uses, n.get(b" 5", 0) - sum(uses)])))
    return references


def strays(text: str, references: list) -> tuple[float, float]:
    """Distances of character classes and of common words to the nearest language."""
    classes, words = class_histogram(text), Counter(text.lower().encode().split())
    total, best = sum(words.values()), (1.0, 1.0)
    for class_reference, common, word_reference in references:
        uses = [words.get(w, 0) for w in common]
        found = (distance(classes, class_reference), distance(np.array([*uses, total - sum(uses)]), word_reference))
        best = min(best, found, key=sum)
    return best


def quality_rules(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``docs`` needs ``text`` and ``lang``; the columns in ``carry`` are returned
    in the struct ``doc``.  Adds the measures, ``base_failed`` (fewer than 50 words, or
    over half of them in repeated passages), the two distances and ``kept``.
    A text is dropped if it fails the base rules or strays too far from every
    language: by its character classes or, from 100 words on, by its words.  Null and empty texts have no words and are
    dropped.  Documents without a language are judged but teach nothing;
    where no document has one, only the base rules count.
    """
    references = docs.sparkSession.sparkContext.broadcast(language_references(docs))

    def judge(batch: pd.DataFrame) -> pd.DataFrame:
        texts = [t or "" for t in batch.text]
        out = pd.DataFrame([measures(t) for t in texts], columns=MEASURES, dtype="int64")
        out[["class_distance", "word_distance"]] = np.array([strays(t, references.value) for t in texts]).reshape(-1, 2)
        out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > 50 * out.n_words)
        far = (out.class_distance > MAX_CLASS_DISTANCE) | ((out.n_words >= JUDGED_WORDS) & (
            out.word_distance > MAX_WORD_DISTANCE + CHANCE / np.sqrt(out.n_words.clip(lower=1))))
        return out.assign(kept=~out.base_failed & ~(far & bool(references.value)))

    return judge_batches(docs, carry, ["text"], judge,
                         "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                         "class_distance double, word_distance double, base_failed boolean, kept boolean")
