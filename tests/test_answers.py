"""Search requests answered from the collection, against a plain search for each request."""

import math
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from chorus.plans import answers
from chorus.sources.tables import read_table

GOOD = {
    "q=body:The&rows=5&fl=id&wt=json": ("the", None, 5, ["id"]),
    "fq=votescore:[-3 TO *]&wt=json&fl=body,votescore&rows=0&q=body:é9": ("é9", -3, 0, ["body", "votescore"]),
}
BAD = ["", "q=body:a b&rows=5&fl=id&wt=json", "q=body:&rows=5&fl=id&wt=json", "q=body:a&rows=5&fl=id", "q=title:a&rows=5&fl=id&wt=json",
       "q=body:a&rows=x&fl=id&wt=json", "q=body:a&rows=5&fl=id,score&wt=json", "q=body:a&rows=5&fl=id&wt=xml",
       "q=body:a&rows=5&fl=id&wt=json&sort=x", "q=body:a&rows=5&fl=id&wt=json&q=body:b", "q=body:a&rows=5&fl=id&wt=json&fq=votescore:[2 TO 5]",
       "q=body:a&rows=5&fl=id&wt=json&fq=votescore:[2 TO *]&fq=votescore:[2 TO *]"]


def test_forms(spark):
    table = spark.createDataFrame([(q,) for q in [*GOOD, *BAD, None]], "query string")
    got = {r.query: (r.term, r.low, r.rows, r.fields) for r in answers.parse_requests(table, F.col("query")).collect()}
    assert got == GOOD


def plain_answers(comments, requests):
    tokens = {c.comment_id: regex.findall(r"[\p{L}\p{N}]+", c.body.lower()) for c in comments if c.body is not None}
    counts = {i: Counter(t) for i, t in tokens.items()}
    mean = sum(map(len, tokens.values())) / len(tokens)
    by_id = {c.comment_id: c for c in comments}
    for response_id, query in requests:
        p = dict(x.split("=", 1) for x in query.split("&"))
        term = p["q"][5:].lower()
        low = int(re.search(r"\[(-?\d+)", p["fq"])[1]) if "fq" in p else None
        found = [i for i, c in counts.items() if term in c]
        idf = math.log(1 + (len(tokens) - len(found) + 0.5) / (len(found) + 0.5))
        score = {i: idf * counts[i][term] * 2.2 / (counts[i][term] + 1.2 * (0.25 + 0.75 * len(tokens[i]) / mean)) for i in found}
        kept = [i for i in found if low is None or (by_id[i].votescore is not None and by_id[i].votescore >= low)]
        for pos, i in enumerate(sorted(kept, key=lambda i: (-round(score[i], 12), i))[:int(p["rows"])]):
            fields = p["fl"].split(",")
            yield (response_id, pos, len(kept), str(i) if "id" in fields else None,
                   by_id[i].body if "body" in fields else None, by_id[i].votescore if "votescore" in fields else None)


def test_stored_requests(spark, small):
    saved = read_table(spark, small, "search_responses").select("response_id", "query")
    want = set(plain_answers(read_table(spark, small, "comments").collect(), map(tuple, saved.collect())))
    got = [tuple(r) for r in answers.answer_search_requests(spark, small).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


@pytest.mark.parametrize("rows,low", [(3, "[2 TO *]"), (0, "[0 TO *]"), (10_000, "[1 TO *]")])
def test_caps_and_repeated_requests(spark, small, rows, low):
    queries = [(i, f"q=body:the&rows={rows}&fl=id,votescore&wt=json&fq=votescore:{low}") for i in range(2)] + \
        [(2, "q=body:the&rows=7&fl=id&wt=json"), (3, "q=body:absentword&rows=7&fl=id&wt=json")]
    comments = read_table(spark, small, "comments")
    parsed = answers.parse_requests(spark.createDataFrame(queries, "response_id long, query string"), F.col("query"))
    got = [tuple(r) for r in answers.answer_requests(comments, parsed).collect()]
    assert sorted(got) == sorted(plain_answers(comments.collect(), queries))
