"""The operators applied to whole tables; each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    html_text,
    language_id,
    near_vectors,
    packing,
    shingle_join,
    source_mix,
    toxicity,
    vector_codes,
    vector_search,
)
from logweave.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _remainder(parts: int):
    """crc32 of the document's number as text, modulo ``parts``: deals documents to folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is never learned from."""
    docs = read(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(_remainder(4) != 2))
    held_out = docs.withColumn("held_out", _remainder(4) == 2)
    return language_id.identify(held_out, model, "doc_id", "held_out").select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is; a fifth of the documents is never learned from."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.fit(toxicity.labelled_texts(docs, labels.where(_remainder(5) != 0)))
    held_out = docs.withColumn("held_out", _remainder(5) == 0)
    scored = toxicity.score(held_out, model, "doc_id", "held_out")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = html_text.extract_text(read(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix of all sources with 150 % of their words."""
    mixed = source_mix.mix(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one, among all."""
    vectors = read(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_copies(read(spark, tables_dir, "documents"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short code for every vector, what it loses, and what all vectors of its label lose together."""
    vectors = read(spark, tables_dir, "embeddings")
    books = vector_codes.fit(vectors)
    codes = vector_codes.with_label_errors(vector_codes.encode(vectors, books, "vec_id", "label"))
    return codes.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"),
    )


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near vectors that each vector belongs to; the first of each group is kept."""
    groups = near_vectors.near_vectors(read(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
