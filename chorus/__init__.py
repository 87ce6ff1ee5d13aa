"""chorus: comment analytics on Spark DataFrames.

The library selects comments by search term and vote score, ranks them by
BM25 relevance, cuts them into fragments, sentences, words and tokens, scores
sentiment on a five-class scale (lexicon or a supplied model), and rolls the
scores up per comment, forum, author, day, thread or topic.  Every step is a
DataFrame-to-DataFrame function, so a whole job is one Spark plan from scan to
result.  The library never creates a SparkSession.
"""

__all__ = ["config"]
