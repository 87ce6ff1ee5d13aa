"""The parse-tree sentence model against a plain recursive version."""

from __future__ import annotations

import math
import random

import pytest

from chorus.operators import text as X
from chorus.operators import tree_model as P
from chorus.plans import models
from chorus.sources.tables import SCHEMAS, read_table


def plain_class(tokens, tree, words, units):
    """The class by the definition, one number at a time."""
    d = len(words["*UNK*"])
    items = [[math.tanh(v) for v in words.get(t, words["*UNK*"])] for t in tokens]
    for p in tree:
        x = items[p] + items[p + 1]
        inputs = [a * b for a in x for b in x] + x + [1.0]
        items[p:p + 2] = [[math.tanh(sum(w * v for w, v in zip(units[f"join{k}"], inputs))) for k in range(d)]]
    scores = [sum(w * v for w, v in zip(units[f"class{c}"], items[0] + [1.0])) for c in range(5)]
    return scores.index(max(scores))


@pytest.fixture(scope="module")
def weights():
    """A made-up model of two numbers a word."""
    draw = random.Random(5)
    numbers = lambda n: [draw.uniform(-1, 1) for _ in range(n)]
    words = {w: numbers(2) for w in ["*UNK*", "good", "bad", "not", "!", "very"]}
    units = {f"join{i}": numbers(21) for i in range(2)} | {f"class{i}": numbers(3) for i in range(5)}
    return words, units


def frames(spark, weights):
    words, units = weights
    return (spark.createDataFrame(list(words.items()), SCHEMAS["tree_words"]),
            spark.createDataFrame(list(units.items()), SCHEMAS["tree_units"]))


def classes(spark, weights, comments, trees):
    model = P.load_model(*frames(spark, weights))
    comments = spark.createDataFrame(comments, "comment_id long, body string")
    trees = spark.createDataFrame(trees, SCHEMAS["comment_trees"])
    return {tuple(r[:3]): (r.sentiment_class, r.parsed)
            for r in P.classify_parsed(P.parsed_sentences(comments, trees), model).collect()}


def test_trees_go_to_their_sentences(spark, weights):
    got = classes(spark, weights,
                  [(1, "Not good! Bad. Very very good"), (2, "good bad odd"), (3, "good bad"), (4, None), (5, ""),
                   (6, "not very good"), (7, "not very good")],
                  [(1, [[0, 0], [], [1, 0]]), (2, [[2, 0]]), (4, [[0]]), (6, [[0, None]]), (7, [None])])
    value = lambda text, tree: plain_class(text.split(), tree, *weights)
    assert got == {
        (1, 0, 0): (value("not good !", [0, 0]), True),
        (1, 0, 1): (value("bad", []), True),
        (1, 1, 0): (value("very very good", [1, 0]), True),
        (2, 0, 0): (value("good bad odd", [1, 0]), False),
        (3, 0, 0): (value("good bad", [0]), False),
        (6, 0, 0): (value("not very good", [1, 0]), False),
        (7, 0, 0): (value("not very good", [1, 0]), False),
    }


def test_random_trees_equal_the_plain_version(weights, spark):
    model = P.load_model(*frames(spark, weights))
    draw = random.Random(6)
    texts = [draw.choices(["good", "bad", "not", "!", "other"], k=draw.randint(1, 30)) for _ in range(200)]
    trees = [[draw.randrange(n) for n in range(len(t) - 1, 0, -1)] for t in texts]
    assert P.classify_trees(model, texts, trees).tolist() == [plain_class(t, p, *weights) for t, p in zip(texts, trees)]


def test_a_model_must_be_whole(spark, weights):
    words, units = frames(spark, weights)
    with pytest.raises(ValueError, match="join1"):
        P.load_model(words, units.where("unit != 'join1'"))
    with pytest.raises(ValueError, match="UNK"):
        P.load_model(words.where("word = 'good'"), units)
    with pytest.raises(ValueError, match="more than 3 words"):
        P.load_model(words, units, limit=3)


def test_every_sentence_of_the_collection_gets_a_class(spark, small):
    found = models.sentence_classes_pretrained(spark, small).collect()
    tokens = {tuple(r[:3]): [] for r in found}
    for r in sorted(X.tokenize(X.comment_sentences(read_table(spark, small, "comments"))).collect()):
        tokens[tuple(r[:3])].append(r.token)
    assert len(tokens) == len(found) and all(r.sentiment_class in range(5) for r in found)
    assert sum(r.parsed for r in found) > 0.95 * len(found)
    words = {r.word: r.vector for r in read_table(spark, small, "tree_words").collect()}
    units = {r.unit: r.weights for r in read_table(spark, small, "tree_units").collect()}
    single = [r for r in found if len(tokens[tuple(r[:3])]) == 1]
    assert single and all(r.sentiment_class == plain_class(tokens[tuple(r[:3])], [], words, units) for r in single)
