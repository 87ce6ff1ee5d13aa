"""Jobs with sentence models: training, scoring with a model, and the lexicon's accuracy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import join_path, new_output_dir
from chorus.operators import model as M
from chorus.operators import sentiment as S
from chorus.operators import tree_model as P
from chorus.plans.topic import topic_sentiment_of
from chorus.sources.tables import read_table, spread_scan


def train_sentence_classifier(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Train on usable labelled rows outside the held-out tenth; predict the held-out rows.

    Saves the model to ``<out>/model`` and the held-out accuracy to
    ``<out>/metrics`` (also printed).  Returns ``(sentence_id, predicted_class)``.
    """
    base = out or new_output_dir(spark, "sentence_classifier")
    lexicon = read_table(spark, tables_dir, "lexicon")
    usable = M.usable_labels(read_table(spark, tables_dir, "labeled_sentences"))
    train_rows, held = M.split_held_out(usable)
    model = M.train(train_rows, lexicon)
    model.write().overwrite().save(join_path(base, "model"))
    predicted = M.predict(model, held, lexicon, ["sentence_id"], "text") \
        .withColumnRenamed("sentiment_class", "predicted_class")
    scored = predicted.join(held.select("sentence_id", "label"), "sentence_id")
    metrics = scored.agg(F.count("*").alias("n_held_out"),
                         F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("accuracy"))
    metrics.write.mode("overwrite").json(join_path(base, "metrics"))
    row = spark.read.json(join_path(base, "metrics")).first()
    print(f"held-out accuracy: {row['accuracy']} over {row['n_held_out']} sentences")
    return predicted.select("sentence_id", "predicted_class")


def load_or_train(spark: SparkSession, tables_dir: str, model_path: str | None) -> PipelineModel:
    """The saved classifier at ``model_path``, or one trained on the labelled sentences."""
    if model_path:
        return PipelineModel.load(model_path)
    lexicon = read_table(spark, tables_dir, "lexicon")
    usable = M.usable_labels(read_table(spark, tables_dir, "labeled_sentences"))
    return M.train(M.split_held_out(usable)[0], lexicon)


def comment_scores_trained_model(spark: SparkSession, tables_dir: str,
                                 model_path: str | None = None) -> DataFrame:
    """Comment scores with sentence classes from the trained classifier."""
    lexicon = read_table(spark, tables_dir, "lexicon")
    model = load_or_train(spark, tables_dir, model_path)
    return S.score_comments(spread_scan(read_table(spark, tables_dir, "comments")),
                            scorer=M.trained_scorer(model, lexicon))


def topic_sentiment_trained_model(spark: SparkSession, tables_dir: str, term: str = "reddit",
                                  min_votes: int | None = 2, rows: int | None = 100,
                                  model_path: str | None = None) -> DataFrame:
    """The flagship topic sentiment with classes from the trained classifier."""
    lexicon = read_table(spark, tables_dir, "lexicon")
    model = load_or_train(spark, tables_dir, model_path)
    return topic_sentiment_of(read_table(spark, tables_dir, "comments"), None, term, min_votes, rows,
                              scorer=M.trained_scorer(model, lexicon))


def sentence_classes_model(spark: SparkSession, tables_dir: str,
                           load_model: Callable[[], Callable[[list[str]], Sequence[int]]],
                           batch_size: int = 1024) -> DataFrame:
    """Class of every sentence from a user model: ``load_model()`` gives texts -> classes."""
    return S.sentence_classes(read_table(spark, tables_dir, "comments"),
                              scorer=S.model_scorer(load_model, batch_size))


def sentence_classes_pretrained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every sentence from an exported parse-tree model and a parser's trees.

    ``parsed`` is false where the parser left no tree that fits the sentence.
    """
    model = P.load_model(read_table(spark, tables_dir, "tree_words"), read_table(spark, tables_dir, "tree_units"))
    sentences = P.parsed_sentences(spread_scan(read_table(spark, tables_dir, "comments")),
                                   read_table(spark, tables_dir, "comment_trees"))
    return P.classify_parsed(sentences, model)


def lexicon_classifier_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (label, lexicon class) over the usable labelled sentences."""
    usable = M.usable_labels(read_table(spark, tables_dir, "labeled_sentences"))
    classes = S.classify_sentences(usable.select("sentence_id", "text"),
                                read_table(spark, tables_dir, "lexicon"), ["sentence_id"], "text")
    return usable.select("sentence_id", "label").join(classes, "sentence_id") \
        .groupBy("label", F.col("sentiment_class").alias("predicted_class")) \
        .agg(F.count("*").alias("n"))


LEXICON_CLASSIFIER_CONFUSION_SQL = r"""
WITH u AS (SELECT * FROM labeled_sentences WHERE label BETWEEN 0 AND 4),
tl AS (SELECT sentence_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+(?:''\p{L}+)?|[^\p{L}\p{N} \t\n\r\f]') AS ts FROM u),
tk AS (SELECT sentence_id, generate_subscripts(ts, 1) AS token_pos, unnest(ts) AS token FROM tl),
tn AS (SELECT *, (token IN ('no', 'not', 'never') OR (length(token) >= 4 AND suffix(token, 'n''t'))) AS neg FROM tk),
sc AS (SELECT t.sentence_id,
              CASE WHEN t.neg THEN 0 ELSE coalesce(l.valence, 0) *
                CASE WHEN coalesce(lag(t.neg) OVER (PARTITION BY t.sentence_id ORDER BY t.token_pos), false)
                     THEN -1 ELSE 1 END END AS score
       FROM tn t LEFT JOIN lexicon l ON l.word = t.token),
tot AS (SELECT u.sentence_id, u.label, coalesce(sum(sc.score), 0) AS s
        FROM u LEFT JOIN sc ON sc.sentence_id = u.sentence_id GROUP BY u.sentence_id, u.label)
SELECT label, CASE WHEN s <= -4 THEN 0 WHEN s <= -1 THEN 1 WHEN s = 0 THEN 2 WHEN s <= 3 THEN 3 ELSE 4 END
         AS predicted_class, count(*) AS n
FROM tot GROUP BY 1, 2
"""
