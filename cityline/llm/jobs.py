"""The operators applied to whole tables: one function of ``(spark, tables)`` for each job.

``tables`` is a folder that holds ``documents``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm import (
    collocations,
    language,
    licences,
    main_text,
    near_duplicates,
    nearest,
    packing,
    quality,
    sampled_pieces,
    secret_scan,
    web_archive,
)
from cityline.session import work_dir
from cityline.sources.catalog import Tables


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of those that patterns find."""
    found = secret_scan.find_secrets(Tables(spark, tables).get("documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        secret_scan.count_kind("base", "assign").alias("n_assign"),
        secret_scan.count_kind("base", "access").alias("n_access"),
        secret_scan.count_kind("base", "hex").alias("n_hex"),
        F.sha2(secret_scan.spelled("base"), 256).alias("base_sha256"),
        secret_scan.spelled("spans").alias("spans"),
    )


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    judged = quality.judge(Tables(spark, tables).get("documents").select("doc_id", "text"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = Tables(spark, tables).get("documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of every piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(Tables(spark, tables).get("documents"), tokenizer)


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(Tables(spark, tables).get("documents"), words=4)


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to a web archive and read back through its capture index."""
    pages = Tables(spark, tables).get("pages")
    folder = work_dir(spark, "web-archive")
    web_archive.write_archive(pages, folder)
    return web_archive.read_captures(spark, folder, pages).drop("payload", "url")


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    texts = Tables(spark, tables).get("pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text"))


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, among all embeddings."""
    vectors = Tables(spark, tables).get("embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def sample_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """One sampled segmentation of every document, and whether decoding gives the text back."""
    docs = Tables(spark, tables).get("documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sampled_pieces.encode_sampled(docs, model)
    text = sampled_pieces.decoded("pieces", model)
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha1(text).alias("text_sha1"))


def scan_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in every document, by licence family."""
    return licences.find_licences(Tables(spark, tables).get("documents"))


def find_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.collocations(Tables(spark, tables).get("documents"))
