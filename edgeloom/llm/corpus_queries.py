"""The corpus operators applied to whole tables, each as ``(spark, root) -> DataFrame``.

``root`` holds the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.benchmark_overlap import benchmark_overlaps
from edgeloom.llm.exact_copies import exact_copies
from edgeloom.llm.labelled import is_held_out
from edgeloom.llm.language_id import fit_language_model, identify_language
from edgeloom.llm.licences import find_licences
from edgeloom.llm.periodic_runs import find_periodic_runs, strongest_run
from edgeloom.llm.repeated_lines import drop_repeated_lines
from edgeloom.llm.retrieval_packing import pack_documents
from edgeloom.llm.similar_sets import similar_sets
from edgeloom.llm.source_mixing import mix_sources
from edgeloom.llm.spelling_variants import spelling_variants
from edgeloom.llm.surrogates import replace_personal_data
from edgeloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from edgeloom.llm.web_archive import read_archives, write_archives
from edgeloom.storage import new_work_dir

#: Key of the surrogates; a deployment passes its own secret to ``replace_personal_data``.
SURROGATE_KEY = "edgeloom"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    """The toxicity network, fitted on labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return fit_toxicity_model(_documents(spark, root), labels)


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: which copy of its text stays, and how many there are."""
    return exact_copies(_documents(spark, root))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the smallest id that links of similar texts lead to."""
    return similar_sets(_documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its predicted language, by a network fitted on documents not held out."""
    docs, held_out = _documents(spark, root), is_held_out(F.col("doc_id"))
    model = fit_language_model(docs.where(~held_out).select("text", "lang"))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence named or quoted in a document, with its place."""
    return find_licences(_documents(spark, root))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as web archives and reads them back, one row per page."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines removed as repeats, and a digest of what is left."""
    found = drop_repeated_lines(_documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def document_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text with personal data replaced, and the number of replacements."""
    return replace_personal_data(_documents(spark, root).select("doc_id", "text"), SURROGATE_KEY)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity score, by a network fitted on labels not held out."""
    scored = score_toxicity(_documents(spark, root).select("doc_id", "text"), toxicity_model(spark, root))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words a mix of all sources by target weights takes."""
    return mix_sources(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "extra_words")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats."""
    return benchmark_overlaps(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of ``doc_id, text``: its periodic runs of words, the strongest one, and digests.

    ``runs_sha256`` covers a line ``start,length,period`` for every run, ``collapsed_sha256`` the text
    with one period of each.
    """
    lists = [F.col(c) for c in ("run_starts", "run_lengths", "run_periods")]
    lines = F.transform(F.arrays_zip(*lists), lambda run: F.concat_ws(
        ",", *(run[c].cast("string") for c in ("run_starts", "run_lengths", "run_periods"))))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return find_periodic_runs(docs).withColumn("best", strongest_run(*lists)).select(
        "doc_id", F.size("run_starts").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        digest(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")).alias("runs_sha256"),
        digest(F.col("collapsed_text")).alias("collapsed_sha256"),
    )


def word_forms(docs: DataFrame) -> DataFrame:
    """Per word of the texts: its frequent form, the end of its chain of forms, and its near words."""
    return spelling_variants(docs)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of a document: its place in a training sequence, and a checksum of its token ids.

    ``tokenizers`` is the folder of the tokenizer files; by default ``TOKENIZER_DIR`` names it.
    """
    tokenizer = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return pack_documents(_documents(spark, root), tokenizer, end_id=1).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
