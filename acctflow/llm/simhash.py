"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint bit is set if more than half of a text's shingle hashes set it, so texts that
differ a little have fingerprints that differ in few bits. Distinct fingerprints are dealt
into shards that agree on part of their bits; any two within the maximum distance meet in
at least one shard. Each shard builds a BK-tree, whose children are keyed by their Hamming
distance to the parent, and follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from acctflow.llm.components import component_roots
from acctflow.llm.storage import stored
from acctflow.llm.words import as_bytes

SEED = 42
#: Bands that must agree for two fingerprints to share a shard.
AGREEING = 4
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """64-bit fingerprint of the words' shingles, A to Z folded; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    stops = ends[size - 1 :].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):  # bounded memory for very long texts
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + _CHUNK], stops[at : at + _CHUNK])]
        rows = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(starts), bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints by Hamming distance to their parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the fingerprints at most ``radius`` bits from the value."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            away = (self.values[node] ^ value).bit_count()
            if away <= radius:
                found.append(node)
            children = self.children[node]
            if children:
                open_nodes += [children[d] for d in range(max(0, away - radius), away + radius + 1) if d in children]
        return found

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        node, new = 0, len(self.values) - 1
        while node != new:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a shard as all pairs within the radius would: one for each but the first of a group."""
    tree, heads = BKTree(), list(range(len(values)))

    def head(i: int) -> int:
        while heads[i] != i:
            heads[i] = heads[heads[i]]
            i = heads[i]
        return i

    for i, value in enumerate(values):
        for near in tree.within(value, radius):
            a, b = head(near), head(i)
            heads[max(a, b)] = min(a, b)
        tree.add(value)
    return [(values[i], values[h]) for i in range(len(values)) if (h := head(i)) != i]


def fingerprint_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text) and ``print`` (the fingerprint as a signed long) of every row."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(t, shingle) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield batch[["doc_id", "mark"]].assign(print=values)

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("mark"), as_bytes("text").alias("text"))
    return texts.mapInPandas(prints, "doc_id string, mark long, print long").withColumn("doc_id", F.col("doc_id").cast("long"))


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints ``print`` as all pairs within ``max_bits`` bits do.

    The 64 bits are cut into ``max_bits + 4`` bands. Two fingerprints within the distance agree
    on at least four of them, so each goes to a shard for every choice of four bands. For two
    bits a shard fixes 42 bits or more, which bounds what it can hold however large the corpus.
    """
    bands = max_bits + AGREEING
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = []
    for chosen in combinations(range(bands), AGREEING):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for shard in batch["prints"] for pair in shard_links([int(v) & (2**64 - 1) for v in shard], max_bits)]
            yield pd.DataFrame(np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    shards = prints.select("print", F.inline(keys)).groupBy("choice", "bits").agg(F.collect_list("print").alias("prints"))
    return shards.where(F.size("prints") > 1).select("prints").mapInPandas(link, "a long, b long")


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``print`` and ``root`` for every distinct fingerprint; those linked directly or over others share a root."""
    # Copies meet here: one row stands for each distinct fingerprint from now on.
    distinct = prints.select("print").distinct()
    roots = component_roots(near_fingerprints(distinct, max_bits))
    return stored(distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", F.coalesce("root", "print").alias("root")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of docs (``doc_id`` long, ``text``).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links. Null and empty texts have
    fingerprint 0 and are linked like others. Repeated rows stay, in one component; a null
    doc_id counts as no id, and a component of such rows alone has a null component_id.
    """
    prints = stored(fingerprint_documents(docs, shingle))
    known = fingerprint_groups(prints, max_bits)
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    lowest = first.join(known, "print").groupBy("root").agg(F.min("first").alias("component_id"))
    components = known.join(lowest, "root").select("print", "component_id")
    return prints.join(components, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id, rows without an id last.

    Rows that share a doc_id but not their text are documents of their own. Of rows that repeat
    both, one stays.
    """
    row_id = lambda df: F.coalesce(df["doc_id"].cast("long"), F.lit(2**63 - 1))
    prints = stored(fingerprint_documents(docs, shingle))
    rows = prints.groupBy(row_id(prints).alias("id"), "mark", "print").agg(F.count("*").alias("n"))
    rows = stored(rows.join(fingerprint_groups(prints, max_bits), "print").select("root", "id", "mark", "n"))
    # Stored, so that the join deals rows anew and adaptive execution can split a very large group.
    heads = stored(rows.groupBy("root").agg(F.min(F.struct("id", "mark")).alias("head")))
    is_head = F.struct("id", "mark") == F.col("head")
    rows = rows.join(heads, "root").select("id", "mark", "n", is_head.alias("is_head"))
    same = lambda keys: (row_id(docs) == keys["id"]) & (F.xxhash64(docs["text"]) == keys["mark"])
    others, repeated = rows.where("not is_head or n > 1"), rows.where("is_head and n > 1")
    return docs.join(others, same(others), "left_anti").unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
