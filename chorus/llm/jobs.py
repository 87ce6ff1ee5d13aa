"""The operators applied to stored tables, one job each.

Every job takes ``(spark, tables_dir)`` and returns its full result.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.config import new_output_dir
from chorus.llm import cosine, language, lexicon, packing, perplexity, quality, resampling, secrets, simhash, token_store, warc
from chorus.llm.common import read_named
from chorus.llm.encoding import tokenizer_json

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_named(spark, tables_dir, "documents"), tokenizer_json(BYTE_TOKENIZER))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token store of all documents and read each one's place and checksum back."""
    path = new_output_dir(spark, "token_store")
    token_store.write_token_store(read_named(spark, tables_dir, "documents"), tokenizer_json(WORD_TOKENIZER), path)
    return token_store.read_token_store(spark, path, "ids_crc32 long", zlib.crc32)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded, with digests of ids and text."""
    return lexicon.encode_and_decode(read_named(spark, tables_dir, "documents"), tokenizer_json(WORD_TOKENIZER))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, fingerprints at most 2 bits apart."""
    return simhash.near_duplicates(read_named(spark, tables_dir, "documents"), shingle=3, radius=2)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return cosine.similar_vectors(read_named(spark, tables_dir, "embeddings"), threshold=0.9)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules on all documents."""
    return quality.quality_rules(read_named(spark, tables_dir, "documents"), ["doc_id"]).select("doc.*", "*").drop("doc")


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of all documents under a model of those labelled as good."""
    docs, labels = (read_named(spark, tables_dir, name) for name in ("documents", "labels"))
    return perplexity.judge_perplexity(docs, labels, ["doc_id", "lang"]).select("doc.*", "*").drop("doc")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; ``held_out`` marks the others."""
    docs = read_named(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by likeness to the benchmark texts, with the rank of the twentieth that is drawn."""
    docs, target = (read_named(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.draw_like(docs, target)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make each record readable on its own, and read them back."""
    path = new_output_dir(spark, "archived_pages")
    written = warc.write_archives(read_named(spark, tables_dir, "pages"), f"{path}/streams")
    warc.normalise_archives(written, f"{path}/records")
    return warc.read_archives(spark, f"{path}/records", payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the base spans, and all spans."""
    found = secrets.find_secrets(read_named(spark, tables_dir, "documents"), ["doc_id"])
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as long)").alias(f"n_{kind}")
              for i, kind in enumerate(secrets.BASE)]
    return found.select("doc.doc_id", *counts, F.sha2(secrets.listing("base"), 256).alias("base_sha256"),
                        secrets.listing("found").alias("spans"))
