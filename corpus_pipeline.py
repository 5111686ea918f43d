"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows its
predecessor kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm import language_id, packing, shingle_join, source_mix, toxicity
from logweave.llm.queries import read, tokenizer_file
from logweave.llm.steps import any_repeated, saved, sent_if_few

#: Bits per byte from which no learned language explains a text any better than chance.
UNEXPLAINED_BITS = 8.0


#: The columns that stages work with.
USED = ("doc_id", "text", "lang", "source")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_own_columns(stage: Stage) -> Stage:
    """Number all other columns while a stage runs, so that none has a name that the stage gives to its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = [c if c in USED else f"column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), tables_dir).toDF(*docs.columns)

    return run


@with_own_columns
def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    judged = language_id.identify(docs, model, *docs.columns)
    explained = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("bits_per_byte") < UNEXPLAINED_BITS)
    return judged.where(explained).select(*docs.columns)


@with_own_columns
def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are toxic by what the labelled ones among them teach."""
    model = toxicity.fit(toxicity.labelled_texts(docs, read(spark, tables_dir, "labels")))
    return toxicity.score(docs, model, *docs.columns).where("score < 0.5").select(*docs.columns)


@with_own_columns
def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of it."""
    groups = shingle_join.near_copies(docs)
    firsts = groups.where("doc_id = component_id").select("doc_id").transform(saved)
    kept = docs.join(sent_if_few(firsts.distinct()), "doc_id", "left_semi").select(*docs.columns)
    if not any_repeated(firsts):
        return kept
    rows = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    return kept.withColumn("row", F.row_number().over(rows)).where("row = 1").select(*docs.columns)


@with_own_columns
def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    columns = docs.columns
    copies = source_mix.mix(docs, whole=True).select("doc_id", "source", "size", "copies").transform(saved)
    key = ["doc_id"]
    if any_repeated(copies.select("doc_id")):
        # Rows of one doc_id are told apart by source and size; those that agree in both are alike to the mix.
        rows = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size"))
        copies = copies.withColumn("row", rows).transform(saved)
        docs = docs.withColumn("size", source_mix.words(F.col("text"))).withColumn("row", rows)
        key.append("row")
    chosen = sent_if_few(copies.where("copies > 0").select(*key, "copies"))
    repeated = docs.join(chosen, key).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select(*columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language ID", known_languages),
    ("toxicity", without_toxic),
    ("n-gram Jaccard join", one_of_each),
    ("mixing sources to target weights", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, tables_dir).transform(saved)
    return STAGES[-1][1](spark, docs, tables_dir)
