"""Encoding, the lexicon, the token store and packing, against the tokenizers library and simple rules."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chorus.llm import lexicon, packing, token_store
from chorus.llm.encoding import TextEncoder, tokenizer_json

TEXTS = [
    None, "", " ", "\n", "The cat's hat, isn't it?", "a  b   c\n\n d \t e", " leading and trailing ", "x\x1cy \x1d z",
    "ÀÉ É ΣΑΣ İstanbul ǅ", "कि, हिन्दी।", "<|endoftext|> in the middle<|endoftext|>of text", "<|startoftext|>",
    "12345 67,8.9 ___ --- ... !?,.", "emoji 😀😀 and 日本語のテキスト", "word " * 3000, "The The the the,the.The",
]
NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")


def library(name, texts, end):
    tok = Tokenizer.from_str(tokenizer_json(name))
    return [np.array([*e.ids, *end], "<u4") for e in tok.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", NAMES)
def test_ids_equal_the_library(name):
    enc = TextEncoder(tokenizer_json(name))
    for text, ids in zip(TEXTS, library(name, TEXTS, [])):
        assert np.frombuffer(enc.encode(text), "<u4").tolist() == ids.tolist(), text


ENCODERS = {}


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(NAMES), st.text(alphabet="aB é́\n\t\x85\xa0.,'s1_-ß 文", max_size=30))
def test_ids_equal_the_library_for_any_text(name, text):
    enc = ENCODERS.setdefault(name, TextEncoder(tokenizer_json(name)))
    assert np.frombuffer(enc.encode(text), "<u4").tolist() == enc.library_ids(text)


def test_lexicon_digests(spark):
    docs = table(spark, TEXTS)
    tok = Tokenizer.from_str(tokenizer_json(NAMES[0]))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for words in (0, 5, 1000):
        got = {r.doc_id: r for r in lexicon.encode_and_decode(docs, tokenizer_json(NAMES[0]), words).collect()}
        for i, ids in enumerate(library(NAMES[0], TEXTS, [])):
            assert got[i].n_tokens == len(ids)
            assert got[i].ids_sha256 == sha(" ".join(map(str, ids)))
            assert got[i].decoded_sha256 == sha(tok.decode(ids.tolist(), skip_special_tokens=False))


def test_automaton_shares_endings():
    arcs, final, start = lexicon.build_automaton([b"nation", b"ration", b"station"])
    assert len(arcs) == 8  # the start, one after "s", and six along the common "ation"


@given(st.lists(st.integers(0, 5000), max_size=600))
def test_elias_fano_round_trip(values):
    values = np.array(sorted(values), "int64")
    coded = token_store.EliasFano.decode(token_store.EliasFano.encode(values))
    assert coded.values().tolist() == values.tolist()
    assert [coded[i] for i in range(len(values))] == values.tolist()


def test_token_store_round_trip(spark, tmp_path):
    for name, texts in ((NAMES[0], TEXTS), (NAMES[1], TEXTS), (NAMES[0], [])):
        path = str(tmp_path / f"{name}-{len(texts)}")
        token_store.write_token_store(table(spark, texts), tokenizer_json(name), path)
        rows = sorted(token_store.read_token_store(spark, path).collect())
        want = library(name, texts, [1])
        assert [bytes(r.ids) for r in rows] == [x.tobytes() for x in want]
        assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]


def best_fit_decreasing(lengths, capacity):
    """Number of bins by a plain search for the tightest one."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@given(st.lists(st.integers(1, 40), max_size=200))
def test_plan_is_best_fit_decreasing(lengths):
    plan = packing.plan_packing(Counter(lengths), 40)
    bins = {}
    for r in plan.itertuples():
        for i in range(r.number):
            bins.setdefault(r.sequence + i, []).append((r.offset, r.length))
    assert len(bins) == best_fit_decreasing(lengths, 40)
    for parts in bins.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 40


def test_pack_documents(spark):
    texts = TEXTS + ["same words"] * 50
    rows = packing.pack_documents(table(spark, texts), tokenizer_json(NAMES[1]), capacity=64).collect()
    want = library(NAMES[1], texts, [0])
    assert sum(r.length for r in rows) == sum(map(len, want))
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.length == 64 or r.piece == 0
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (a, start, n), (b, offset, _) in zip(places, places[1:]):
        assert offset == (start + n if a == b else 0)
    assert packing.pack_documents(table(spark, []), tokenizer_json(NAMES[1])).count() == 0
