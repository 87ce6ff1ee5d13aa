"""A trained five-class sentence classifier, as a stand-in for a pretrained model.

Features are hashed lower-case scoring tokens plus the lexicon evidence of
the sentence (its summed valence and the lexicon class).  A multinomial
logistic regression learns the classes.  Training and prediction are Spark
ML stages, so both run distributed; the lexicon features are looked up where
the sentence is read.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, VarianceThresholdSelector, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.config import BROADCAST_ROW_LIMIT
from chorus.functions.text import NEGATORS, scoring_tokens_of
from chorus.operators.sentiment import Scorer, class_of_sum, lexicon_totals

NUM_HASH_FEATURES = 1 << 16


def total_udf(lexicon: pa.Table):
    """A function from a sentence's tokens to their summed valence, by the rules of ``lexicon_totals``.

    Valences of a repeated word are added up.
    """
    summed = lexicon.drop_null().group_by("word").aggregate([("valence", "sum")])
    words = summed["word"].combine_chunks()
    valences = np.append(summed["valence_sum"].to_numpy(), 0).astype("int64")

    @F.arrow_udf("long")
    def total(sentences: pa.Array) -> pa.Array:
        owner = np.repeat(np.arange(len(sentences)), pc.list_value_length(sentences).to_numpy(False))
        tokens = sentences.flatten()
        place = pc.index_in(tokens, words.cast(tokens.type)).fill_null(len(words)).to_numpy(False)
        contracted = pc.and_(pc.greater_equal(pc.utf8_length(tokens), 4), pc.ends_with(tokens, "n't"))
        negates = pc.or_(pc.is_in(tokens, pa.array(NEGATORS, tokens.type)), contracted).to_numpy(False)
        negated = np.append(False, negates[:-1] & (owner[1:] == owner[:-1]))[:len(owner)]
        scores = np.where(negates, 0, np.where(negated, -valences[place], valences[place]))
        return pa.array(np.bincount(owner, scores, len(sentences)).astype("int64"))

    return total


def sentence_features(sentences: DataFrame, lexicon: DataFrame, text_col: str = "sentence") -> DataFrame:
    """Add ``tokens``, ``lex_total`` and ``lex_class`` to every sentence row.

    White space is collapsed and trimmed first; a NULL text gives empty
    features (the caller decides what such a row means).  The text is cut into
    tokens once, where it is read.  Only a lexicon too large to be held by every
    task is joined with them; the other columns must then tell sentences apart,
    as all of them go through the aggregate that sums up valences.
    """
    text = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[ \t\n\r\f]+", " "))
    words = lexicon.select("word", F.col("valence").cast("int").alias("valence"))
    if words.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        totals = sentences.withColumn("tokens", scoring_tokens_of(text)) \
            .withColumn("total", total_udf(words.toArrow())("tokens"))
    else:
        base = sentences.withColumn("_text", text)
        totals = lexicon_totals(base, lexicon, base.columns, "_text") \
            .withColumn("tokens", scoring_tokens_of(F.col("_text"))).drop("_text")
    return totals.select(
        "*",
        F.coalesce(F.col("total"), F.lit(0)).cast("double").alias("lex_total"),
        class_of_sum(F.coalesce(F.col("total"), F.lit(0))).cast("double").alias("lex_class"),
    ).drop("total")


def training_pipeline(reg: float = 0.02, max_iter: int = 100) -> Pipeline:
    """Hashed tokens + lexicon features into a multinomial logistic regression.

    Hash buckets that no training sentence fills can't get a weight and are left
    out, so that the weights are applied faster.
    """
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_HASH_FEATURES),
        OneHotEncoder(inputCol="lex_class", outputCol="lex_class_vec", dropLast=False),
        VectorAssembler(inputCols=["tf", "lex_total", "lex_class_vec"], outputCol="all_features"),
        VarianceThresholdSelector(featuresCol="all_features", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", family="multinomial",
                           regParam=reg, elasticNetParam=0.0, maxIter=max_iter),
    ])


def usable_labels(labeled: DataFrame) -> DataFrame:
    """Labelled sentences with a label in 0..4."""
    return labeled.where(F.col("label").between(0, 4))


def split_held_out(labeled: DataFrame, modulus: int = 10) -> tuple[DataFrame, DataFrame]:
    """``(train, held_out)``: held-out rows have ``sentence_id % modulus == 0``."""
    held = F.pmod(F.col("sentence_id"), F.lit(modulus)) == 0
    return labeled.where(~held), labeled.where(held)


def train(labeled: DataFrame, lexicon: DataFrame) -> PipelineModel:
    """Fit the classifier on ``(sentence_id, text, label)`` rows."""
    feats = sentence_features(labeled, lexicon, "text") \
        .withColumn("label", F.col("label").cast("double"))
    return training_pipeline().fit(feats)


def predict(model: PipelineModel, sentences: DataFrame, lexicon: DataFrame, key: Sequence[str],
            text_col: str = "sentence") -> DataFrame:
    """``(*key, sentiment_class)``; a NULL text gets a NULL class."""
    key = list(key)
    feats = sentence_features(sentences.select(*key, text_col), lexicon, text_col)
    out = model.transform(feats)
    return out.select(*key, F.when(F.col(text_col).isNotNull(),
                                   F.col("prediction").cast("int")).alias("sentiment_class"))


def trained_scorer(model: PipelineModel, lexicon: DataFrame) -> Scorer:
    """A scorer that classes sentences with a trained classifier."""
    def score(sentences: DataFrame) -> DataFrame:
        key = [c for c in sentences.columns if c != "sentence"]
        return predict(model, sentences, lexicon, key)
    return score
