"""The operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import byte_bpe, exact_dedup, license_scan, near_duplicates, neighbour_search, packing, simhash, token_counts, token_files, toxicity, warc
from roadcast.llm.token_counts import tokenizer_file
from roadcast.session import ship_package

CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    counts = token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which one of the same text stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_documents(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record, read back from the archives written for all pages."""
    return warc.read_archives(warc.write_archives(_table(spark, sf_dir, "pages"), warc.archive_folder(spark)))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), words_each=2)


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=SEQUENCE_TOKENS)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    return neighbour_search.nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files written for all documents."""
    manifest = token_files.write_token_files(
        _table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, folder=token_files.token_folder(spark)
    )
    return token_files.read_token_files(manifest)


def document_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash.simhash_duplicates(_table(spark, sf_dir, "documents"))
