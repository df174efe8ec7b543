"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents its predecessor kept and
decides with one operator of ``roadcast.llm``.  All but the last return documents with the
columns they came with.  An id names one document: what is decided for an id holds for every
row that repeats it, and documents without an id pass the deduplication stages.  Null and
empty texts are no copies of texts with words; an empty table passes every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import exact_dedup, near_duplicates, packing, toxicity
from roadcast.llm.token_counts import tokenizer_file
from roadcast.session import materialize, ship_package

SEQUENCE_TOKENS = 1024
END_ID = 2


def _without(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that were not judged to go."""
    return docs.join(judged.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that resemble those labelled toxic; empty texts stay."""
    ship_package(spark)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, white space aside, keep the one with the smallest id."""
    return _without(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return _without(docs, near_duplicates.near_duplicates(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences as pieces of documents, each with its token ids and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit integers; the pieces of a ``sequence_id``, in order of
    ``offset``, are the whole sequence.
    """
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
