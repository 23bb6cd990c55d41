"""Runnable jobs over a folder that holds documents, labels, benchmark and conversations as Parquet.

Each takes (spark, data folder), reads its whole table and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm import (
    chat,
    conversation_repair,
    decontaminate,
    language_model,
    licences,
    line_dedup,
    pieces,
    quality_model,
    quality_rules,
    simhash,
    source_divergence,
    source_mix,
    substring_dedup,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Every third document by a hash of its id is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learn_quality(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    """Fit the classifier on labelled documents that aren't held out."""
    learning = labels.where(~held_out()).select("doc_id", "quality")
    return quality_model.fit_quality_model(quality_model.labelled_sample(docs, learning))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a model fitted on labels outside the held-out third."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, _table(spark, data_dir, "labels"))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = decontaminate.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def _text_digest() -> Column:
    return F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long lines that three or more documents share, as counts and a digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", _text_digest())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without 50-word passages that an earlier one holds, as counts and a digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", _text_digest())


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and keep-or-reject verdict of the quality rules for every document."""
    judged = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document, or a notice line in it, is known to state."""
    return licences.scan_licences(_table(spark, data_dir, "documents"), licences.known_notices(spark))


def piece_model(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the digest of the text that decoding them gives."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, piece_model()), piece_model())
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy difference of every document, with the documents labelled good as the target."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return language_model.score_cross_entropy(_table(spark, data_dir, "documents"), good)


def conversation_digest(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and digest what can be read back from the result: the turns, and the text under the loss mask."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = chat.turns_of(chat.format_conversations(conversations, tokenizer))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def source_mix_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    mixed = source_mix.mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), passes=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and by which terms."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))


def repair_digest(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = conversation_repair.repair_conversations(conversations)
    return repaired.withColumn("repaired_sha256", F.sha2(lines.cast("binary"), 256)).drop("turns")
