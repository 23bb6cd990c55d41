"""Removal of long passages that an earlier document already holds, by a join of window hashes.

Every run of ``window`` words, a block, is hashed by its content and joined to the documents with
smaller ids that hold the same block; all words that a repeated block covers are dropped. Relative
Lempel-Ziv parsing would find the same words, but it needs the whole reference text in order within
one task, while a join spreads over any number of tasks.

Looking up every block of a large corpus would move many times its size. Blocks can only
repeat where a winnowed anchor (the smallest gram hash of every stretch of a window) repeats,
so the index holds only blocks around anchors that several different texts share. Exact copies
are settled before that, by a digest of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.storage import stored
from acctflow.llm.words import as_bytes, covered, hash_windows, hash_words, winnow


#: In place of a first word: the whole text has an earlier copy.
WHOLE = 0xFFFFFFFF


def _words(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def _gram(window: int) -> int:
    return max(1, window * 2 // 5)


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Gram hashes and where they are; every run of ``window`` words holds one, the same wherever it stands."""
    if len(hashes) < window:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    grams = hash_windows(hashes, _gram(window))
    at = winnow(grams, window - _gram(window) + 1)
    return grams[at], at


def _blocks_near(hashes: np.ndarray, shared: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the blocks that hold a shared anchor."""
    grams, at = _anchors(hashes, window)
    at = at[np.isin(grams, shared)]
    starts = np.maximum(at - (window - _gram(window)), 0)
    near = np.flatnonzero(covered(starts, window - _gram(window) + 1, len(hashes) - window + 1)) if len(at) else at
    return near, hash_windows(hashes, window)[near]


def _explode_anchors(texts: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_anchors(hash_words(_words(t)), window)[0]) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "mark": np.repeat(batch["mark"].to_numpy(), [len(f) for f in found]),
                    "anchor": np.concatenate([*found, np.empty(0, dtype=np.uint64)]).view(np.int64),
                }
            )

    return texts.select("mark", "text").mapInPandas(find, "mark long, anchor long")


def _explode_blocks(texts: DataFrame, window: int) -> DataFrame:
    """``place`` is a block's first word, below 32 bits of its text's hash that tell apart rows with one id."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_id, mark, text, anchors in zip(batch["id"], batch["mark"], batch["text"], batch["anchors"]):
                at, blocks = _blocks_near(hash_words(_words(text)), np.asarray(anchors, dtype=np.int64).view(np.uint64), window)
                yield pd.DataFrame({"id": row_id, "place": _place(mark) | at, "block": blocks.view(np.int64)})

    return texts.select("id", "mark", "text", "anchors").mapInPandas(find, "id long, place long, block long")


def _place(mark: int) -> int:
    return int(mark) >> 32 << 32


def factor_documents(texts: DataFrame, window: int) -> DataFrame:
    """``id, places``: where each document's blocks begin that a smaller id holds too; other documents have no row.

    texts has ``id``, ``text`` and two hashes of the text, ``mark`` and ``mark2``. A copy of a whole
    text with a smaller id has the one place ``WHOLE``.
    """
    ids = texts.select("id", "mark", "mark2").distinct()
    firsts = ids.groupBy("mark", "mark2").agg(F.min("id").alias("id"))
    copies = ids.join(firsts, ["id", "mark", "mark2"], "left_anti")  # by id too, so copies spread over tasks
    whole = copies.select("id", F.array(F.expr("shiftleft(shiftright(mark, 32), 32)") + WHOLE).alias("places"))

    anchors = _explode_anchors(texts, window)
    repeated = anchors.groupBy("anchor").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low < high").select("anchor")
    shared = anchors.join(repeated, "anchor").groupBy("mark").agg(F.collect_set("anchor").alias("anchors"))
    near = texts.join(firsts.join(shared, "mark"), ["id", "mark", "mark2"])
    blocks = stored(_explode_blocks(near, window))
    first = blocks.groupBy("block").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("block", "first")
    first = stored(first)  # so that adaptive execution can split the join of a block that very many documents hold
    later = blocks.join(first, "block").where("first < id").groupBy("id").agg(F.collect_list("place").alias("places"))
    return later.unionByName(whole).groupBy("id").agg(F.flatten(F.collect_list("places")).alias("places"))


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop words in runs of ``window`` words that also occur in a document with a smaller ``doc_id``.

    Returns every column of docs with ``text`` (the words that stay, joined by one space),
    ``n_words`` (before) and ``n_removed``; columns of these names are replaced. Repeats are judged
    on the texts as given. Null and empty texts have no words and become ''. Rows that share a
    doc_id aren't earlier than each other; rows without an id come before all others.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, marks: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mark, found in zip(texts, marks, places):
            words = _words(text)
            gone = 0
            if found is not None:
                found = np.asarray(found, dtype=np.int64)
                starts = found[found >> 32 == mark >> 32] & 0xFFFFFFFF
                if WHOLE in starts:
                    mask = np.full(len(words), len(words) >= window)
                else:
                    mask = covered(starts, window, len(words))
                gone = int(mask.sum())
                words = [w for w, g in zip(words, mask) if not g]
            rows.append((b" ".join(words).decode("utf-8", "replace"), len(words) + gone, gone))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    row_id, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), F.coalesce("text", F.lit(""))
    mark = F.xxhash64(text)
    texts = docs.select(row_id.alias("id"), mark.alias("mark"), F.xxhash64(F.lit(1), text).alias("mark2"), as_bytes(text).alias("text"))
    rows = docs.select(F.struct("*").alias("row"), row_id.alias("id"), mark.alias("mark"), as_bytes(text).alias("text"))
    out = rows.join(factor_documents(texts, window), "id", "left").select("row", cut("text", "mark", "places").alias("cut"))
    new = ["text", "n_words", "n_removed"]
    return out.select(*[F.col("cut" if c in new else "row")[c].alias(c) for c in docs.columns], *[F.col("cut")[c].alias(c) for c in new if c not in docs.columns])
