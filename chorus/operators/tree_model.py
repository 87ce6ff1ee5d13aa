"""Sentence classes by a recursive tensor network over parse trees.

Every word has a vector of d numbers.  A binary tree tells which two
neighbouring items of a sentence are joined next; the joined item's vector
comes from products of all pairs of the two items' numbers, from the numbers
themselves and from a constant, each with trained weights.  The vector of the
whole sentence gives its class.

The weights of an exported model and the trees of a parser are tables that the
user provides.  Joins of equal height are computed together for a whole batch
of sentences, so the work is a few matrix products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.config import BROADCAST_ROW_LIMIT
from chorus.functions.text import fragments_of, scoring_tokens_of, sentences_of

UNKNOWN = "*UNK*"  # stands for every word without a vector
CLASSES = 5
JOINS_AT_ONCE = 4096  # bounds the memory for products of pairs


@dataclass
class TreeModel:
    """The weights: a row of ``vectors`` for each word, a row of the others for each output."""

    rows: dict[str, int]
    vectors: np.ndarray
    pairs: np.ndarray
    singles: np.ndarray
    constants: np.ndarray
    class_weights: np.ndarray
    class_constants: np.ndarray

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectors of the items that join each row of ``left`` with that of ``right``."""
        both = np.hstack([left, right])
        products = (both[:, :, None] * both[:, None, :]).reshape(len(both), both.shape[1] ** 2)
        return np.tanh(products @ self.pairs.T + both @ self.singles.T + self.constants)


def load_model(words: DataFrame, units: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> TreeModel:
    """The model in the tables ``words`` (``word, vector``) and ``units`` (``unit, weights``).

    Units are ``join0``, ``join1``... for the numbers of a vector and ``class0``
    to ``class4``.  A join unit lists (2d)² weights for pairs of inputs, row by
    row, 2d for single inputs and a constant; a class unit lists d and a
    constant.  A model is held by every worker, so more than ``limit`` words,
    missing units and weights of another length are errors.
    """
    listed = words.select("word", "vector").limit(limit + 1).toPandas()
    if len(listed) > limit:
        raise ValueError(f"the model has more than {limit} words")
    rows = {word: i for i, word in enumerate(listed.word)}
    if UNKNOWN not in rows:
        raise ValueError(f"the model has no vector for {UNKNOWN}")
    vectors = np.stack(listed.vector.to_numpy()).astype("float64")
    d = vectors.shape[1]
    names = [f"join{i}" for i in range(d)] + [f"class{i}" for i in range(CLASSES)]
    weights = {r.unit: r.weights for r in units.where(F.col("unit").isin(names)).limit(len(names) + 1).collect()}
    lengths = [4 * d * d + 2 * d + 1] * d + [d + 1] * CLASSES
    wrong = [name for name, n in zip(names, lengths) if len(weights.get(name) or []) != n]
    if wrong:
        raise ValueError(f"units that are missing or don't fit vectors of {d} numbers: {', '.join(wrong)}")
    join = np.array([weights[name] for name in names[:d]], dtype="float64")
    classes = np.array([weights[name] for name in names[d:]], dtype="float64")
    return TreeModel(rows, vectors, join[:, :4 * d * d], join[:, 4 * d * d:-1], join[:, -1],
                     classes[:, :-1], classes[:, -1])


def fits(tree: Sequence[int] | None, n_tokens: int) -> bool:
    """Whether ``tree`` joins ``n_tokens`` items into one."""
    return (tree is not None and len(tree) == n_tokens - 1
            and all(p is not None and 0 <= p < n_tokens - 1 - i for i, p in enumerate(tree)))


def classify_trees(model: TreeModel, sentences: Sequence[Sequence[str]], trees: Sequence[Sequence[int]]) -> np.ndarray:
    """The class of each sentence, given as its tokens and a tree that fits them; equal classes give the lower."""
    unknown = model.rows[UNKNOWN]
    words = [model.rows.get(token, unknown) for tokens in sentences for token in tokens]
    left, right, height, roots = [], [], [0] * len(words), []
    first = 0
    for tokens, tree in zip(sentences, trees):
        items = list(range(first, first + len(tokens)))
        first += len(tokens)
        for p in tree:
            a, b = items[p:p + 2]
            items[p:p + 2] = [len(height)]
            left.append(a)
            right.append(b)
            height.append(max(height[a], height[b]) + 1)
        roots.append(items[0])
    vectors = np.empty((len(height), model.vectors.shape[1]))
    vectors[:len(words)] = np.tanh(model.vectors[words])
    left, right, joined = np.array(left, "int64"), np.array(right, "int64"), np.array(height[len(words):], "int64")
    order = np.argsort(joined, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(joined[order])) + 1):
        for start in range(0, len(level), JOINS_AT_ONCE):
            some = level[start:start + JOINS_AT_ONCE]
            vectors[len(words) + some] = model.join(vectors[left[some]], vectors[right[some]])
    return (vectors[roots] @ model.class_weights.T + model.class_constants).argmax(axis=1)


def parsed_sentences(comments: DataFrame, trees: DataFrame) -> DataFrame:
    """Sentences with tokens and tree: ``(comment_id, fragment_pos, sentence_pos, tokens, tree)``.

    ``trees`` holds ``comment_id`` and, in text order, a tree for each sentence
    of the comment.  A sentence without one gets a null tree.  If a comment has
    several rows of trees, the greatest counts.
    """
    trees = trees.groupBy("comment_id").agg(F.max("trees").alias("trees"))
    bodies = comments.where(F.col("body").isNotNull()).select("comment_id", "body").join(trees, "comment_id", "left")
    sentences = F.flatten(F.transform(fragments_of(F.col("body")), lambda fragment, f: F.transform(
        sentences_of(fragment), lambda sentence, s: F.struct(
            f.alias("fragment_pos"), s.alias("sentence_pos"), sentence.alias("sentence")))))
    with_trees = F.transform(sentences, lambda s, n: s.withField("tree", F.get("trees", n)))
    return bodies.select("comment_id", F.inline(with_trees)).select(
        "comment_id", "fragment_pos", "sentence_pos", scoring_tokens_of(F.col("sentence")).alias("tokens"), "tree")


def classify_parsed(sentences: DataFrame, model: TreeModel) -> DataFrame:
    """Replace ``tokens`` and ``tree`` by ``sentiment_class`` (0..4) and ``parsed``.

    A sentence whose tree is null or doesn't fit its tokens is joined from its
    end, word by word, and ``parsed`` is false.  One without tokens has no class.
    """
    shared = sentences.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("sentiment_class int, parsed boolean")
    def classify(tokens: pd.Series, tree: pd.Series) -> pd.DataFrame:
        texts = [[] if t is None else list(t) for t in tokens]
        given = [None if t is None else [None if p != p else int(p) for p in t] for t in tree]
        parsed = np.array([fits(t, len(text)) for t, text in zip(given, texts)], dtype=bool)
        used = [t if ok else range(len(text) - 2, -1, -1) for t, ok, text in zip(given, parsed, texts)]
        filled = [i for i, text in enumerate(texts) if text]
        classes = pd.Series([None] * len(texts), dtype="Int32")
        if filled:
            classes.iloc[filled] = classify_trees(shared.value, [texts[i] for i in filled], [used[i] for i in filled])
        return pd.DataFrame({"sentiment_class": classes, "parsed": parsed})

    key = [c for c in sentences.columns if c not in ("tokens", "tree")]
    return sentences.select(*key, classify("tokens", "tree").alias("found")).select(*key, "found.*")
