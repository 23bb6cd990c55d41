"""A training mix in which every source has its target share of the words.

Shares are handed out in blocks of equally many words: first to sources, then to the shards
of each source, every time by the Sainte-Laguë rule (the next block goes to the highest
quotient share / (2 * blocks so far + 1)). A shard lines its documents up in a seeded order
and gives its blocks from the front, beginning again when it has given all of its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.storage import stored
from acctflow.llm.words import WORD_PATTERN

#: Documents in a shard of a large source, and those that one task lines up, about.
DOCS_PER_SHARD = 200_000
DOCS_PER_SLICE = 2_000
#: Words in a block at most; fewer if a source's target would be under BLOCKS_PER_TARGET blocks.
MAX_BLOCK_WORDS = 1024
BLOCKS_PER_TARGET = 1000


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def apportion(parts: DataFrame, group: Sequence[str], item: str, share: str, blocks: str) -> DataFrame:
    """Add ``quota``: the ``blocks`` of each group dealt to its items by highest quotient, ties to the lesser item.

    Quotas start just below their final number, with a divisor that can't be too small; only
    the few blocks left are then compared by quotient. A group needs about three rows per item.
    """
    whole = Window.partitionBy(*group)
    items, total = F.count("*").over(whole), F.sum(share).over(whole)
    sure = F.floor(F.col(share) * F.greatest(F.col(blocks) - items / 2, F.lit(0)) / F.nullif(total, F.lit(0)) + 0.5)
    started = parts.withColumns({
        "_sure": F.coalesce(sure, F.lit(0)),
        "_more": F.coalesce(F.ceil(F.col(share) * items / F.nullif(total, F.lit(0))), F.lit(0)) + 1,
    }).withColumn("_open", F.col(blocks) - F.sum("_sure").over(whole))
    bids = started.withColumn("_bid", F.explode(F.sequence(F.col("_sure"), F.col("_sure") + F.col("_more"))))
    order = Window.partitionBy(*group).orderBy((F.col(share) / (2 * F.col("_bid") + 1)).desc(), item, "_bid")
    won = bids.withColumn("_won", (F.row_number().over(order) <= F.col("_open")) & (F.col(share) > 0))
    return won.groupBy(*parts.columns).agg((F.first("_sure") + F.count_if("_won")).alias("quota"))


def source_targets(sources: DataFrame, weights: Sequence[int], passes: int) -> DataFrame:
    """Add ``target``: all words shared out by weight, at most ``passes`` times a source's own.

    sources has ``source, source_size``. In code point order, null last, they take the weights in
    turn. The excess of a full source goes to the others by weight. Sources fill up in order of
    capacity per unit of weight, so running sums in that order find all full ones at once.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int")).cast("long")
    weighed = sources.withColumn("_weight", weight).withColumn("_room", F.col("source_size") * passes)
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filling), F.lit(0))
    words, weights_sum = F.sum("source_size").over(every), F.sum("_weight").over(every)
    level = (words - before("_room")) / (weights_sum - before("_weight"))
    judged = weighed.withColumn("_full", F.col("_room") / F.col("_weight") <= level)
    rest = F.sum("source_size").over(every) - F.sum(F.when(F.col("_full"), F.col("_room")).otherwise(0)).over(every)
    free = F.sum(F.when(F.col("_full"), 0).otherwise(F.col("_weight"))).over(every)
    target = F.when(F.col("_full"), F.col("_room").cast("double")).otherwise(rest * F.col("_weight") / free)
    return judged.withColumn("target", target).drop("_weight", "_room", "_full")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), passes: int = 3, seed: int = 42) -> DataFrame:
    """One row per document: how many of its words the mix takes, and how often.

    docs has ``doc_id, text, source``; other columns are ignored. Returns ``doc_id, source, size,
    source_size, target, taken, whole_passes, extra_words``: the mix holds the document
    ``whole_passes`` times and once more its first ``extra_words`` words. No document is taken more
    than ``passes`` times. The taken words of a source differ from its target by about a block per
    shard. A null or empty text has no words; a null source is a source of its own, as is an empty
    one. The same rows and seed give the same mix, however they are partitioned.

    Texts are read once and never shuffled. What passes through one task is a row per source, or
    per shard of one source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    # A source key that is never null joins and groups alike.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    sized = stored(docs.select("doc_id", key, size.alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("place")))
    slices = 1 + sized.count() // DOCS_PER_SLICE
    sized = sized.withColumn("slice", F.pmod("place", F.lit(slices)))

    sliced = stored(sized.groupBy("key", "slice").agg(F.sum("size").alias("words"), F.count("*").alias("docs")))
    sources = sliced.groupBy("key").agg(F.sum("words").alias("source_size"), F.sum("docs").alias("docs"))
    sources = source_targets(sources.withColumn("source", F.when(F.col("key") != "", F.substring("key", 2, F.length("key")))), weights, passes)
    every = Window.partitionBy()
    least = F.min(F.when(F.col("target") > 0, F.col("target"))).over(every)
    block = F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCK_WORDS), F.floor(least / BLOCKS_PER_TARGET)))
    sources = sources.withColumn("block", F.coalesce(block, F.lit(1)).cast("long"))
    sources = sources.withColumn("blocks", _div(F.sum("source_size").over(every), F.col("block")))
    sources = apportion(sources, [], "key", "target", "blocks").withColumnRenamed("quota", "source_blocks")

    # Neighbouring slices of a source make up a shard.
    shards = F.greatest(F.lit(1), _div(F.col("docs"), F.lit(DOCS_PER_SHARD)))
    columns = ["key", "source", "source_size", "target", "block", "source_blocks", shards.alias("shards")]
    placed = sliced.drop("docs").join(sources.select(*columns), "key").withColumn("shard", _div(F.col("slice") * F.col("shards"), F.lit(slices)))
    sharded = placed.groupBy("key", "shard", "source_blocks").agg(F.sum("words").alias("shard_words"))
    quotas = apportion(sharded, ["key"], "shard", "shard_words", "source_blocks").drop("source_blocks")
    earlier = Window.partitionBy("key", "shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(quotas, ["key", "shard"])
    given = F.least(F.col("quota"), _div(F.col("shard_words") * passes, F.col("block"))) * F.col("block")
    placed = placed.select("key", "slice", "source", "source_size", "target", "offset", "shard_words", given.alias("given"))

    line = Window.partitionBy("key", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("offset") + F.sum("size").over(line) - F.col("size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("given") % F.col("shard_words") - start))
    lined = sized.join(placed, ["key", "slice"]).withColumns({
        "whole_passes": F.when(F.col("size") > 0, _div(F.col("given"), F.col("shard_words"))).otherwise(0),
        "extra_words": F.when(F.col("size") > 0, extra).otherwise(0),
    })
    taken = F.col("whole_passes") * F.col("size") + F.col("extra_words")
    return lined.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "whole_passes", "extra_words")
