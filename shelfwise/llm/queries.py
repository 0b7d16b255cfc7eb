"""Each corpus operator over the stored tables, with the parameters of production runs.

Every function takes the session and the folder of the tables, and returns a
row per document (or per query vector and rank) of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import fingerprint_neighbours
from shelfwise.llm.language_id import identify_languages
from shelfwise.llm.licences import find_licences
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.personal_data import find_personal_data
from shelfwise.llm.quality import score_quality
from shelfwise.llm.sentence_pieces import decode_pieces, encode_pieces
from shelfwise.llm.sharding import shard_documents
from shelfwise.llm.token_counts import token_counts
from shelfwise.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, piece_ids, n_pieces and the decoded text of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rows = decode_pieces(encode_pieces(docs).drop("text"))
    return rows.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, licences and their statements of every document."""
    return find_licences(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score; a third of the documents is held out of training."""
    found = identify_languages(_table(spark, folder, "documents"), learn_from=_fold(3) != 1)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, size, source_size, target and taken words of every document."""
    return mix_sources(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector, with components in 1/256 steps."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * 256))
    vectors = _table(spark, folder, "embeddings").where(sound).select("vec_id", scaled.alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than 2048 tokens) of every document."""
    return token_counts(_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > 2048)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted; a fifth of the labels is held out of training."""
    found = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), learn_from=_fold(5) != 0)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text edited with the next document's."""
    return fingerprint_neighbours(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document."""
    return find_personal_data(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every document.

    The shards have as many rows as each other, but for one. With one more
    shard every document would be dealt anew, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return shard_documents(docs).select("*", F.lit(None).cast("int").alias("grown_shard"))
