"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode.

Every stage takes (spark, docs, data folder) and works on all documents the stage before it
kept. All but the last return the columns of the documents table; the last returns piece ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm import decontaminate, line_dedup, pieces, quality_model, simhash
from acctflow.llm.jobs import learn_quality, piece_model
from acctflow.llm.storage import stored


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good ones."""
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality_model.score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out long lines that three or more documents share, but for the last document holding them."""
    kept = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more repeats benchmark items."""
    # Whether a text is contaminated depends on nothing else, so texts are told apart by a hash, not by doc_id.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontaminate.find_benchmark_passages(texts, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = found.where(decontaminate.contaminated(F.col("n_hit"), F.col("n_words"))).select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["hit"], "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents that are left as piece ids."""
    return pieces.encode_pieces(docs, piece_model())


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in the folder; each stage's result is written and read again."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, data_dir)), STAGES, documents)
