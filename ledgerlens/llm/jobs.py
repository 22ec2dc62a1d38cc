"""One function per corpus job: (session, folder of tables) to its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, infill, language, linededup, neardup, packing, pagetext, quality, scoring, simhash, topk, warc
from ledgerlens.session import fresh_dir, stored, tune


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    # Texts are long: fewer rows per batch keep the Python workers small.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return tune(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _page(record: str) -> Column:
    """The page id within a record's identifier."""
    return F.nullif(F.replace(F.col(record), F.lit("urn:page:")), F.lit("")).cast("long").alias(record)


def _remainder(key: str, divisor: int) -> Column:
    """A fixed, even division of keys into classes; a null key falls into class 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(0))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        _page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page("refers_to"),
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and fingerprint both forms."""
    ids = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path(), keep=["doc_id"])
    both = bpe.decode(ids, tokenizer_path())
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = topk.quantized(table(spark, folder, "embeddings"), "embedding", 64.0, "vector")
    return topk.search(vectors.withColumn("asks", F.col("vec_id") % 20 == 0), "asks", k=20)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text."""
    pages = table(spark, folder, "pages")
    found = pagetext.main_text(pages, pagetext.fit(pages), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85 per cent alike."""
    return neardup.near_duplicates(table(spark, folder, "documents"), size=3, percent=85)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from a model that two thirds of them teach."""
    documents = table(spark, folder, "documents").withColumn("held_out", _remainder("doc_id", 3) == 1)
    model = language.fit(documents.where("not held_out"))
    return language.predict(documents, model, keep=["doc_id", "held_out"])


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality figures and verdict of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "lang", "text")
    figures = stored(quality.measured(documents).drop("text"), "quality")
    return quality.judged(figures, quality.references(figures)).drop("lang", "kinds", "common")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under models that four fifths of them teach."""
    documents = table(spark, folder, "documents").select("doc_id", "text").withColumn("learn", _remainder("doc_id", 5) != 1)
    scored = scoring.score_texts(documents, "learn", tokenizer_path())
    return scored.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that resemble an earlier one."""
    return linededup.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_path(), length=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def make_infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document between lines, move its middle to the end, and rebuild the text from that."""
    examples = infill.fill_in_middle(table(spark, folder, "documents"), keep=["doc_id"])
    hashes = F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restored(), 256).alias("restored_sha256")
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most two bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), size=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
