"""Sentence classes and the three unweighted means of the sentiment roll-up.

A comment's score is the mean over its fragments of the mean over each
fragment's sentences of the sentence class (0 very negative .. 4 very
positive).  A fragment without sentences scores NaN, and one NaN fragment makes
the whole comment NaN; such comments are unscorable and averages skip them.

``score_comments`` cuts and classes the text where it is read: each task sums
the valences of its own sentences, and only ids, positions and sums are
shuffled.  The sentence classes are then partitioned by document once, which
serves both remaining means.  Columns named in ``keep`` (forum, author, ...)
ride along as extra grouping keys; they depend on the document alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.functions.text import (
    fragments_of,
    is_negator,
    scoring_tokens_of,
    sentences_of,
)
from chorus.operators.joins import broadcast_if_small


def _nan() -> Column:
    return F.lit(float("nan"))


Scorer = Callable[[DataFrame], DataFrame]


def class_of_sum(total: Column) -> Column:
    """Sentence class from the summed token valence (NULL stays NULL)."""
    return (
        F.when(total.isNull(), F.lit(None).cast("int"))
        .when(total <= -4, F.lit(0))
        .when(total <= -1, F.lit(1))
        .when(total == 0, F.lit(2))
        .when(total <= 3, F.lit(3))
        .otherwise(F.lit(4))
    )


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """``(word, valence)`` ready to join on tokens, broadcast when its size allows."""
    return broadcast_if_small(lexicon.select("word", F.col("valence").cast("int").alias("valence")))


def lexicon_totals(sentences: DataFrame, lexicon: DataFrame, key: Sequence[str],
                   text_col: str = "sentence") -> DataFrame:
    """Summed token valence of every sentence: ``(*key, total)``.

    Each token scores its valence (0 when absent); 'no', 'not', 'never' and
    words ending in n't score 0 and flip the sign of the next token.  A NULL
    sentence gets a NULL total.
    """
    key = list(key)
    with_tokens = sentences.select(*key, scoring_tokens_of(F.col(text_col)).alias("token"))
    shifted = F.slice(F.concat(F.array(F.lit(None).cast("string")), "token"), 1, F.size("token"))
    tokens = with_tokens.select(
        *key, F.inline_outer(F.arrays_zip("token", shifted.alias("previous"))).alias("token", "previous"))
    # Most words are not in the lexicon and add 0; a sentence's first token keeps the sentence.
    scored = tokens.join(prepare_lexicon(lexicon), tokens["token"] == F.col("word"), "left") \
        .where(F.col("valence").isNotNull() | F.col("previous").isNull())
    token_score = (
        F.when(F.col("token").isNull(), F.lit(None).cast("int"))
        .when(is_negator(F.col("token")), F.lit(0))
        .otherwise(F.coalesce(F.col("valence"), F.lit(0))
                   * F.when(is_negator(F.col("previous")), F.lit(-1)).otherwise(F.lit(1)))
    )
    return scored.groupBy(*key).agg(F.sum(token_score).alias("total"))


def classify_sentences(sentences: DataFrame, lexicon: DataFrame, key: Sequence[str],
                    text_col: str = "sentence") -> DataFrame:
    """Class every sentence by the lexicon; a NULL sentence gets a NULL class.

    ``sentences`` has the columns in ``key`` plus the text column.
    """
    key = list(key)
    return lexicon_totals(sentences, lexicon, key, text_col) \
        .select(*key, class_of_sum(F.col("total")).alias("sentiment_class"))


def lexicon_scorer(lexicon: DataFrame) -> Scorer:
    """A scorer that classes sentences by ``lexicon``."""
    def score(sentences: DataFrame) -> DataFrame:
        key = [c for c in sentences.columns if c != "sentence"]
        return classify_sentences(sentences, lexicon, key)
    return score


def model_class_udf(load_model: Callable[[], Callable[[list[str]], Sequence[int]]],
                    batch_size: int = 1024):
    """A vectorised UDF from sentence text to the class a user model predicts.

    ``load_model()`` runs once per Python worker and returns a function from a
    list of texts to a list of classes.  NULL texts are not passed to the
    model and get NULL.  The job fails when the model returns a list of the
    wrong length or a class outside 0..4.
    """
    cache_key = uuid.uuid4().hex

    @F.pandas_udf(T.IntegerType())
    def classify(texts: pd.Series) -> pd.Series:
        from chorus.operators.model_cache import loaded

        model = loaded(cache_key, load_model)
        out = np.full(len(texts), -1, dtype=np.int64)
        present = texts.notna().to_numpy()
        values = texts[present].tolist()
        predicted = []
        for start in range(0, len(values), batch_size):
            batch = values[start:start + batch_size]
            result = list(model(batch))
            if len(result) != len(batch):
                raise ValueError(
                    f"sentence model returned {len(result)} classes for {len(batch)} sentences")
            predicted.extend(result)
        if predicted:
            arr = np.asarray(predicted)
            if not np.issubdtype(arr.dtype, np.integer):
                if not np.all(np.mod(arr, 1) == 0):
                    raise ValueError("sentence model returned a non-integer class")
                arr = arr.astype(np.int64)
            if arr.min() < 0 or arr.max() > 4:
                raise ValueError("sentence model returned a class outside 0..4")
            out[present] = arr
        return pd.Series(out, dtype="Int32").where(present, None)

    return classify


def classify_with_model(sentences: DataFrame,
                        load_model: Callable[[], Callable[[list[str]], Sequence[int]]],
                        batch_size: int = 1024, text_col: str = "sentence") -> DataFrame:
    """Class every sentence with a user-supplied model, keeping the other columns as the key.

    The model is loaded once per Python worker and fed Arrow batches of texts.
    """
    classify = model_class_udf(load_model, batch_size)
    key = [c for c in sentences.columns if c != text_col]
    return sentences.select(*key, classify(F.col(text_col)).alias("sentiment_class"))


def model_scorer(load_model: Callable[[], Callable[[list[str]], Sequence[int]]],
                 batch_size: int = 1024) -> Scorer:
    """A scorer that classes sentences by a user-supplied model."""
    classify = model_class_udf(load_model, batch_size)

    def score(sentences: DataFrame) -> DataFrame:
        key = [c for c in sentences.columns if c != "sentence"]
        return sentences.select(*key, classify(F.col("sentence")).alias("sentiment_class"))
    return score


def sentence_frame(comments: DataFrame, keep: Sequence[str] = (),
                   key: Sequence[str] = ("comment_id",)) -> DataFrame:
    """Sentences of every non-null body, keeping empty parents as NULL rows.

    A body without fragments yields one row with NULL ``fragment_pos``; a
    fragment without sentences yields one row with NULL ``sentence_pos``.
    Those rows carry the NaN of the roll-up.
    """
    ids = [*key, *keep]
    base = comments.where(F.col("body").isNotNull()).select(*ids, "body")
    frags = base.select(
        *ids, F.posexplode_outer(fragments_of(F.col("body"))).alias("fragment_pos", "fragment"))
    return frags.select(
        *ids, "fragment_pos",
        F.posexplode_outer(sentences_of(F.col("fragment"))).alias("sentence_pos", "sentence"))


def is_unscorable(body: Column) -> Column:
    """Whether a body has no score whatever its words: no fragment, or one without sentences."""
    fragments = fragments_of(body)
    return (F.size(fragments) == 0) | F.exists(fragments, lambda f: F.size(sentences_of(f)) == 0)


def fragment_sentiment(classes: DataFrame, keep: Sequence[str] = (),
                   key: Sequence[str] = ("comment_id",)) -> DataFrame:
    """Mean class per fragment; NaN for a fragment without sentences."""
    return classes.groupBy(*key, *keep, "fragment_pos").agg(
        F.coalesce(F.avg("sentiment_class"), _nan()).alias("sentiment"))


def comment_sentiment(fragments: DataFrame, keep: Sequence[str] = (),
                  key: Sequence[str] = ("comment_id",)) -> DataFrame:
    """Unweighted mean of fragment means per document; NaN if any is NaN or none exist."""
    return fragments.groupBy(*key, *keep).agg(
        F.coalesce(F.avg("sentiment"), _nan()).alias("sentiment"))


def score_comments(comments: DataFrame, lexicon: DataFrame | None = None,
                   scorer: Scorer | None = None, keep: Sequence[str] = (),
                   key: Sequence[str] = ("comment_id",)) -> DataFrame:
    """Sentiment of every document with a non-null body.

    Returns ``(*key, *keep, sentiment)``; sentiment is NaN when the document
    is unscorable.  Sentences are classed by ``scorer`` when given, else by
    ``lexicon``.  ``key`` names the columns that identify a document
    (``comment_id`` for comments).
    """
    if scorer is None:
        if lexicon is None:
            raise ValueError("score_comments needs a lexicon or a scorer")
        scorer = lexicon_scorer(lexicon)
    classes = scorer(sentence_frame(comments, keep, key)).repartition(*key)
    return comment_sentiment(fragment_sentiment(classes, keep, key), keep, key)


def score_fragments(comments: DataFrame, lexicon: DataFrame | None = None,
                    scorer: Scorer | None = None) -> DataFrame:
    """Mean sentence class of every fragment: ``(comment_id, fragment_pos, sentiment)``."""
    if scorer is None:
        scorer = lexicon_scorer(lexicon)
    classes = scorer(sentence_frame(comments)).repartition("comment_id")
    return fragment_sentiment(classes).where(F.col("fragment_pos").isNotNull())


def sentence_classes(comments: DataFrame, lexicon: DataFrame | None = None,
                     scorer: Scorer | None = None) -> DataFrame:
    """Class of every sentence: ``(comment_id, fragment_pos, sentence_pos, sentiment_class)``."""
    if scorer is None:
        scorer = lexicon_scorer(lexicon)
    sentences = sentence_frame(comments).where(F.col("sentence_pos").isNotNull())
    return scorer(sentences)


def drop_unscored(scores: DataFrame) -> DataFrame:
    """Remove unscorable (NaN or NULL) comment scores."""
    return scores.where(F.col("sentiment").isNotNull() & ~F.isnan("sentiment"))


def scored_flag(col: str = "sentiment") -> Column:
    """True when a score exists and is not NaN."""
    return F.col(col).isNotNull() & ~F.isnan(col)


def sentiment_summary(group_cols: Sequence[str] = (), col: str = "sentiment") -> list[Column]:
    """Aggregates ``n_scored`` and ``avg_sentiment`` (0.0 without scored rows)."""
    ok = scored_flag(col)
    return [
        F.count(F.when(ok, 1)).alias("n_scored"),
        F.coalesce(F.avg(F.when(ok, F.col(col))), F.lit(0.0)).alias("avg_sentiment"),
    ]


def mean_sentiment(scores: DataFrame) -> DataFrame:
    """One row ``(avg_sentiment, n_scored)`` over the scored comments."""
    return scores.agg(*sentiment_summary()).select("avg_sentiment", "n_scored")
