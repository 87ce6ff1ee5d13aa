"""Identify languages by cross-parsing with suffix automata.

Each language's sample becomes a suffix automaton, which follows a text for as
long as the sample holds what it has read.  Where that ends a phrase ends, and
the next one begins.  The fewer phrases a text needs, the nearer it is to the
language: text of its own language is made of longer pieces of the sample.
"""

from __future__ import annotations

import functools
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.characters import code_points, symbol_table
from chorus.llm.common import map_batches

SAMPLE_DOCUMENTS = 40  # of each language, picked by a hash of their ids
SAMPLE_CHARS = 600  # taken from each sampled document
SYMBOLS = 64  # 0 for all but letters, 62 for rare letters, 63 fills up short blocks
FILL = SYMBOLS - 1
BLOCK = 256  # symbols of a text that are parsed in one go; a phrase ends with its block
PARSED_CHARS = 4_000_000  # characters parsed side by side
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every piece of ``symbols``; state 0 is the start."""
    arcs, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(arcs)
        arcs.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in arcs[p]:
            arcs[p][c] = new
            p = link[p]
        if p >= 0:
            q = arcs[p][c]
            if length[q] != length[p] + 1:
                # q also stands for longer pieces: give the shorter ones a state of their own
                copy = len(arcs)
                arcs.append(dict(arcs[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and arcs[p].get(c) == q:
                    arcs[p][c] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        last = new
    return arcs


def parser_table(arcs: list[dict[int, int]]) -> np.ndarray:
    """Next state by state and symbol, times two, plus one where a phrase ends.

    A phrase that can't go on ends, and the symbol begins the next one.
    """
    begin = np.array([arcs[0].get(c, 0) for c in range(SYMBOLS)])
    table = np.tile(2 * begin + 1, (len(arcs), 1)).astype("int32")
    for state, out in enumerate(arcs):
        for c, target in out.items():
            table[state, c] = 2 * target
    table[:, FILL] = 2 * np.arange(len(arcs))
    return table


def letters_only(text: str, table: np.ndarray) -> np.ndarray:
    """Symbols of a text's letters, with one 0 for whatever stands between them."""
    symbols = table[code_points(text.lower())]
    gap = symbols == 0
    return symbols[~(gap & np.concatenate([[True], gap[:-1]]))] if len(symbols) else symbols


def count_phrases(texts: list[np.ndarray], parsers: list[np.ndarray]) -> np.ndarray:
    """Phrases that each text needs with each parser."""
    sizes = np.array([-(-len(t) // BLOCK) for t in texts])
    blocks = np.full((sizes.sum(), BLOCK), FILL, "uint8")
    flat, starts = blocks.reshape(-1), np.concatenate([[0], np.cumsum(sizes)])
    for text, start in zip(texts, starts):
        flat[start * BLOCK:start * BLOCK + len(text)] = text
    columns = np.ascontiguousarray(blocks.T).astype("int32")
    out = np.zeros((len(texts), len(parsers)))
    owner = np.repeat(np.arange(len(texts)), sizes)
    for k, parser in enumerate(parsers):
        flat_parser = parser.reshape(-1)
        state, phrases = np.zeros(len(blocks), "int32"), np.ones(len(blocks), "int32")
        for column in columns:
            state = flat_parser[state * SYMBOLS + column]
            phrases += state & 1
            state >>= 1
        out[:, k] = np.bincount(owner, phrases, minlength=len(texts))
    return out


@functools.lru_cache(maxsize=1)
def parsers_of(key: str, broadcast) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """The worker's languages, symbol table and parsers, built once from the samples and kept across tasks."""
    letters, samples = broadcast.value
    table = letter_table(letters)
    return (list(samples), table,
            [parser_table(suffix_automaton(np.concatenate([letters_only(t + " ", table) for t in texts]).tolist()))
             for texts in samples.values()])


def letter_table(letters: list[str]) -> np.ndarray:
    table = symbol_table([], 0)
    table[[c for c in range(0x30000) if chr(c).isalpha()]] = FILL - 1
    table[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    return table


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Predict the language of every text: ``doc_id, lang_pred, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``training`` also ``lang``; other
    columns are ignored.  The sample is bounded by ``SAMPLE_DOCUMENTS`` times
    ``SAMPLE_CHARS`` characters for each language.  ``score`` is how much fewer
    phrases the best language needs than the next, from 0 to 1; ties go to the
    first by name.  A text that is null or has no letter is ``und`` with score
    0, and so is every text if there is nothing to learn from.
    """
    chosen = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = (training.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("nth", chosen)
           .where(F.col("nth") <= SAMPLE_DOCUMENTS).select("doc_id").toPandas().doc_id.dropna().unique().tolist())
    sample = (training.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull())
              .select("doc_id", "lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")).dropna()
              .dropDuplicates(["doc_id", "lang"]).orderBy("lang", "doc_id").toPandas())
    samples = {lang: list(texts) for lang, texts in sample.groupby("lang").text}
    letters = pd.Series([c for t in sample.text for c in t.lower() if c.isalpha()], dtype="object").value_counts()
    sent = docs.sparkSession.sparkContext.broadcast((sorted(letters.index[:SYMBOLS - 3]), samples))
    key = uuid.uuid4().hex

    def predict(batch: pd.DataFrame) -> pd.DataFrame:
        names, table, parsers = parsers_of(key, sent)
        pred, score = np.full(len(batch), UNKNOWN, "object"), np.zeros(len(batch))
        texts = [letters_only(t or "", table) for t in batch.text]
        rows = np.flatnonzero([t.any() for t in texts]) if names else np.array([], int)
        groups = np.cumsum([len(texts[i]) for i in rows]) // PARSED_CHARS
        for group in np.unique(groups):
            part = rows[groups == group]
            phrases = count_phrases([texts[i] for i in part], parsers)
            ranked = np.sort(phrases, axis=1)
            pred[part] = np.array(names, "object")[phrases.argmin(axis=1)]
            score[part] = 1 - ranked[:, 0] / ranked[:, 1] if len(names) > 1 else 1.0
        return pd.DataFrame({"doc_id": batch.doc_id, "lang_pred": pred, "score": score})

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), predict,
                       "doc_id long, lang_pred string, score double")
