"""Whole-table jobs: each applies one operator to the tables below a folder.

Every job takes ``(spark, tables_dir)``. Texts and lists that a job condenses
to a digest are hashed with SHA-256 and given in lower-case hex.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.llm import chat_format, collocations, decontamination, filter_audit, language_model, line_frequency, near_duplicates, pieces, repeats, secrets, simhash, toxicity
from snapstar.sources.landing import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text they decode to."""
    encoded = pieces.encode_pieces(_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.get("piece_ends", F.size("piece_ends") - 1), F.lit(0)).cast("long").alias("n_bytes_covered"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and digest of the fixed patterns, and all spans with random strings."""
    found = secrets.scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file(BYTE_RANKS))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secret_spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(secrets.spans_text(fixed), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secret_spans")).alias("spans"),
        count("random"),
    )


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it stays without its host's frequent lines."""
    return line_frequency.line_quality(_table(spark, tables_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and loss text back from the result."""
    formatted = chat_format.format_conversations(turns)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescape_text(s["text"]))
    read = formatted.select("conv_id", "formatted", "round_trip", chat_format.parse_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because a 20-word window repeats, and the digest of those kept."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of each document over 4-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they cover."""
    return decontamination.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def held_out(parts: int, key: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: one in ``parts``, by the checksum of its id."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts)) == 2


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of three quarters of them."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels").where(~held_out(4)))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out(4).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 likelihood of each document, learned from six sevenths of them."""
    scored = language_model.score_documents(_table(spark, tables_dir, "documents"), ~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and the component of documents within four bits."""
    return simhash.similar_fingerprints(_table(spark, tables_dir, "documents"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in all their orders."""
    return filter_audit.filter_audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
