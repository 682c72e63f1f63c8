"""Jobs over a folder of corpus tables. Each takes (spark, data_dir) and returns one row per input row or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    bpe,
    collocations,
    grade_model,
    nearest,
    ngram_join,
    packing,
    page_text,
    rule_ledger,
    secret_scan,
    token_counts,
    token_files,
    vector_links,
)
from clickpulse.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> bytes:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests show what came out."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), bpe.ids_digest(F.col("tokens")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and list where each document's ids lie."""
    path = f"{run_folder(spark, 'token-files')}/ids"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's ids in training sequences of up to 4,096."""
    documents = _table(spark, data_dir, "documents")
    return packing.pack_documents(documents, _vocabulary("word_bpe_49k.json"), with_tokens=False).drop("tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    ledger = rule_ledger.rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~rule_ledger.passes(F.col("failed"), "base")).alias("base_failed"),
                         rule_ledger.passes(F.col("failed"), "v1").alias("kept"), "failed")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in each document, with counts and a digest of those that fixed patterns find."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "named")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.spans_text(fixed).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of 3-word shingles agree to 90 percent or more."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"), width=3, percent=90)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of a cosine of 0.95 or more and name one to keep of each group."""
    return vector_links.linked_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every stored web page."""
    return page_text.main_texts(_table(spark, data_dir, "pages"))


def document_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels as grades: 0 toxic, 1 of low quality, 2 good."""
    labels = _table(spark, data_dir, "labels").where("quality is not null and toxic is not null")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, and whether it is probably good."""
    documents = _table(spark, data_dir, "documents")
    return grade_model.grade_documents(documents, grade_model.train(documents, document_ratings(spark, data_dir)))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most striking phrases of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"), top=2_000)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
