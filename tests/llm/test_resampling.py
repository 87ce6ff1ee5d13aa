"""Drawing documents by likeness to a target, against a plain version that decodes texts and cuts them by pattern."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from chorus.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [None, "", "...", "One two", "one TWO\nthree, four\x00five", "É é x ÉCOLE 日本 ΣΑΣ", "a-b_c d9 " * 30,
         "the cat sat " * 20, "the cat sat " * 20, "sat on the mat with the cat " * 9, "other words entirely " * 15]


def features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(rows, target, percent):
    s, t = (Counter(b for x in texts for b in features(x)[1]) for texts in ([x for _, x in rows], target))
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    out = []
    for doc_id, text in rows:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, n_words >= 20])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = i
    return sorted(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_equals_plain_version(spark, percent, monkeypatch):
    monkeypatch.setattr(resampling, "BATCH_FEATURES", 7)
    rows = list(enumerate(TEXTS * 5))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string").repartition(3)
    target = ["the cat sat on the mat", None, "école"]
    got = resampling.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    want = plain(rows, target, percent)
    assert sorted(map(tuple, got.collect())) == want
    assert any(r[4] for r in want)


def test_long_texts_are_counted_in_parts(monkeypatch):
    words = [b"w%d" % (i % 7) for i in range(50)]
    whole = resampling.count_features(words, Counter())
    for size in (1, 2, 3, 49, 50):
        monkeypatch.setattr(resampling, "BATCH_FEATURES", size)
        assert resampling.count_features(words, Counter()) == whole
    assert whole.total() == 50 + 49 + 48


def test_empty_tables_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    nothing = spark.createDataFrame([], schema)
    assert resampling.draw_like(nothing, nothing).collect() == []
    docs = spark.createDataFrame([(None, "a b " * 10), (1, "a b " * 10), (1, "a b " * 10), (2, None)], schema)
    rows = resampling.draw_like(docs, nothing, percent=100).collect()
    assert sorted(r.rank for r in rows if r.doc_id != 2) == [1, 2, 3]
    assert [(r.n_features, r.weight, r["rank"]) for r in rows if r.doc_id == 2] == [(0, 0, None)]
