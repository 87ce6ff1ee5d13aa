"""Cutting comment bodies into fragments, words, sentences and tokens.

All of these are narrow: a generator over one row's array, with no shuffle.
Positions start at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import fragments_of, scoring_tokens_of, sentences_of, words_of

SENTENCE_KEY = ["comment_id", "fragment_pos", "sentence_pos"]


def split_fragments(comments: DataFrame, id_col: str = "comment_id", body_col: str = "body") -> DataFrame:
    """One row per fragment (text between periods) of every non-null body.

    Returns ``(comment_id, fragment_pos, fragment)``.
    """
    return (
        comments.where(F.col(body_col).isNotNull())
        .select(F.col(id_col).alias("comment_id"),
                F.posexplode(fragments_of(F.col(body_col))).alias("fragment_pos", "fragment"))
    )


def split_words(comments: DataFrame, id_col: str = "comment_id", body_col: str = "body") -> DataFrame:
    """One row per raw space-separated word of every non-null body.

    Returns ``(comment_id, word_pos, word)``; case and punctuation are kept and
    the empty word from leading or doubled spaces is a word.
    """
    return (
        comments.where(F.col(body_col).isNotNull())
        .select(F.col(id_col).alias("comment_id"),
                F.posexplode(words_of(F.col(body_col))).alias("word_pos", "word"))
    )


def split_sentences(fragments: DataFrame) -> DataFrame:
    """One row per sentence of every fragment.

    Takes ``(comment_id, fragment_pos, fragment)`` and returns
    ``(comment_id, fragment_pos, sentence_pos, sentence)``.
    """
    return fragments.select(
        "comment_id", "fragment_pos",
        F.posexplode(sentences_of(F.col("fragment"))).alias("sentence_pos", "sentence"),
    )


def tokenize(sentences: DataFrame) -> DataFrame:
    """One row per scoring token of every sentence, plus ``token_pos``."""
    return sentences.select(
        *SENTENCE_KEY,
        F.posexplode(scoring_tokens_of(F.col("sentence"))).alias("token_pos", "token"),
    )


def comment_sentences(comments: DataFrame) -> DataFrame:
    """Sentences of every non-null body, as one chain of generators."""
    return split_sentences(split_fragments(comments))
