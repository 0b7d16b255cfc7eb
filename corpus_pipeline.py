"""From raw documents to training data: filter, de-duplicate, mask, mix and encode.

Each stage takes (spark, docs, folder of the tables) and returns the next
stage's documents. ``run`` writes every stage's result as a Parquet table in
the cluster's shared folder and reads it back, so that a stage starts from
stored rows whatever happens to the executors of the stage before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.mixing import mixed_documents
from shelfwise.llm.near_duplicates import without_near_duplicates
from shelfwise.llm.personal_data import mask_personal_data
from shelfwise.llm.quality import good_documents
from shelfwise.llm.sentence_pieces import encode_pieces
from shelfwise.llm.staging import staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts marks in place of personal data."""
    return mask_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source to its weight; a document taken twice is there twice."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the piece ids of each text and their number."""
    return encode_pieces(docs).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_people),
    ("mixing", mix_to_weights),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another, over the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
