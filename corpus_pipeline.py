"""Preparing a document table for training, from language identification to packed sequences.

Each stage takes (session, documents, folder of tables) and works on all rows that
the stage before it kept.  All but the last return the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, language, linededup, neardup, packing, quality
from ledgerlens.session import fresh_dir, stored


NAMED = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(docs: DataFrame) -> DataFrame:
    """Further columns under names that no operator uses."""
    return docs.select(*(F.col(c).alias(c if c in NAMED else f"_extra_{i}") for i, c in enumerate(docs.columns)))


def _as_given(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return found.select(*(F.col(c if c in NAMED else f"_extra_{i}").alias(c) for i, c in enumerate(docs.columns)))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a language that is more likely than all others.

    If no document has a label to learn from, every one with a letter stays.
    """
    taught = language.fit(docs)
    if taught is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(_apart(docs), taught)
    return _as_given(found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0.5)), docs)


def ordinary_writing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    figures = stored(quality.measured(_apart(docs)), "measured")
    return _as_given(quality.judged(figures, quality.references(figures)).where("kept"), docs)


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document or line has, and documents of which too few words are left."""
    cleaned = linededup.remove_repeated_lines(_apart(docs))
    words = F.size(F.array_remove(F.split("text", quality.WHITE_SPACE), ""))
    left = (F.col("removed_lines") == 0) | (words >= quality.FEWEST_WORDS)
    cleaned = cleaned.where(F.coalesce(left, F.lit(True))).withColumn("n_chars", F.length("text").cast("long"))
    return _as_given(cleaned, docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: 0.8 or more of their five-word runs shared."""
    # Ids may repeat or be missing, so each row gets a place of its own, in the order of the ids.
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(_apart(docs).withColumn("_place", place), "rows")
    groups = neardup.near_duplicates(rows.select("_place", "text"), key="_place", size=5, percent=80)
    return _as_given(rows.join(groups.where("kept").select("_place"), "_place", "left_semi"), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 4096."""
    return packing.pack(docs, jobs.tokenizer_path(), length=4096, end_id=2)


STAGES = [
    ("language", known_language),
    ("quality", ordinary_writing),
    ("lines", first_lines),
    ("near-duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents``, each written to shared storage before the next."""
    docs = jobs.table(spark, folder, "documents")
    work = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
