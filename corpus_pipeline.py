"""From raw documents to piece ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.llm import decontamination, jobs, near_duplicates, pieces, secrets, toxicity
from snapstar.session import reliable_checkpoint
from snapstar.sources.landing import table_path


def unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the model learned from ``labels`` finds toxic.

    Null and empty texts stay, and repeated rows share one verdict.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    score = unused(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), into=score)
    return scored.where(F.col(score) < toxicity.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word shingles.

    Texts without words, null ones included, are in no group and stay. Rows that repeat
    the kept document's id stay with it.
    """
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``; null and empty texts hold none."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = decontamination.benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by markers, and count the characters again.

    Every row stays, and texts without secrets, null ones included, stay as they are.
    """
    spans, redacted = unused(docs, "secret_spans"), unused(docs, "redacted_text")
    found = secrets.scan_secrets(docs, jobs.tokenizer_file(jobs.BYTE_RANKS), into=(spans, redacted))
    changed = F.size(spans) > 0
    new = {
        "text": F.when(changed, F.col(redacted)).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length(redacted).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")),
    }
    return found.withColumns(new).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each text, with the end of each piece in its source bytes; a null text has none."""
    return pieces.encode_pieces(docs, jobs.tokenizer_file(jobs.PIECE_MODEL)).select("doc_id", "ids", "piece_ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, tables_dir))
    return docs
