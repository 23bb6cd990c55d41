"""Benchmark decontamination by winnowed word grams.

Benchmark items and documents keep the smallest gram hash of every sliding window.
A run of ``window`` words found in both keeps the same grams on both sides, so joining
the kept hashes meets every shared run; each meeting is extended word by word to its
full length and counts if it holds a whole window. Items shorter than a window must
occur whole; since winnowing promises nothing for them, they are looked up at every
position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.words import as_bytes, covered, hash_windows, hash_words, winnow

#: Words are runs of digits, ASCII letters (case folded) and everything beyond ASCII.
_TO_WORDS = bytes(ord(chr(b).lower()) if b < 128 and re.match("[0-9A-Za-z]", chr(b)) else b if b >= 128 else 32 for b in range(256))

GRAM = 5
#: Benchmark bytes that one pass over the documents holds in each task; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20

HITS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def benchmark_words(text: bytes | None) -> list[bytes]:
    return text.translate(_TO_WORDS).split() if text else []


class ItemIndex:
    """The kept grams of some benchmark items, sorted for look-up, with the items' word hashes for extension."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.gram = window, min(GRAM, window)
        self.ids: list[str] = []
        self.hashes: list[np.ndarray] = []
        grams, owners, places = [], [], []
        short: dict[int, dict[int, list[int]]] = {}
        for item_id, text in items:
            hashes = hash_words(benchmark_words(text))
            if not len(hashes):
                continue
            k = len(self.ids)
            self.ids.append(item_id)
            self.hashes.append(hashes)
            if len(hashes) < window:
                short.setdefault(len(hashes), {}).setdefault(int(hash_windows(hashes, len(hashes))[0]), []).append(k)
                continue
            all_grams = hash_windows(hashes, self.gram)
            kept = winnow(all_grams, window - self.gram + 1)
            grams.append(all_grams[kept])
            owners.append(np.full(len(kept), k))
            places.append(kept)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, dtype=kind)
        self.grams, self.owners, self.places = join(grams, np.uint64), join(owners, np.int64), join(places, np.int64)
        order = np.argsort(self.grams, kind="stable")
        self.grams, self.owners, self.places = self.grams[order], self.owners[order], self.places[order]
        self.short = short

    def find(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of the document's words that occur in items, and those items."""
        spans: set[tuple[int, int]] = set()
        items: set[str] = set()
        n = len(hashes)
        if len(self.grams) and n >= self.window:
            grams = hash_windows(hashes, self.gram)
            kept = winnow(grams, self.window - self.gram + 1)
            first = np.searchsorted(self.grams, grams[kept], "left")
            last = np.searchsorted(self.grams, grams[kept], "right")
            reached: dict[tuple[int, int], int] = {}
            for at in np.flatnonzero(last > first):
                place = int(kept[at])
                for entry in range(first[at], last[at]):
                    owner, shift = int(self.owners[entry]), place - int(self.places[entry])
                    if reached.get((owner, shift), -1) > place:
                        continue  # within the run just found on this alignment
                    start, end = self._extend(hashes, self.hashes[owner], place, shift)
                    reached[owner, shift] = end
                    if end - start >= self.window:
                        spans.add((start, end))
                        items.add(self.ids[owner])
        for size, wanted in self.short.items():
            runs = hash_windows(hashes, size)
            for at in np.flatnonzero(np.isin(runs, np.fromiter(wanted, dtype=np.uint64))):
                spans.add((int(at), int(at) + size))
                items.update(self.ids[k] for k in wanted[int(runs[at])])
        return sorted(spans), items

    @staticmethod
    def _extend(doc: np.ndarray, item: np.ndarray, place: int, shift: int) -> tuple[int, int]:
        """The longest equal run around a place, the item laid ``shift`` words into the document."""
        low, high = max(0, shift), min(len(doc), shift + len(item))
        differs = np.flatnonzero(doc[low:high] != item[low - shift : high - shift]) + low
        cut = int(np.searchsorted(differs, place))
        start = int(differs[cut - 1]) + 1 if cut else low
        return start, int(differs[cut]) if cut < len(differs) else high


def _add_matches(docs: DataFrame, index: ItemIndex, last: bool) -> DataFrame:
    """Add what the indexed items hit to each row's spans and items; the last pass leaves the text behind."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, old_spans, old_items in zip(batch["text"], batch["spans"], batch["items"]):
                hashes = hash_words(benchmark_words(text))
                spans, items = index.find(hashes)
                spans = sorted({*spans, *((s["start"], s["end"]) for s in old_spans)})
                rows.append((len(hashes), [{"start": a, "end": b} for a, b in spans], sorted({*items, *old_items})))
            out = pd.DataFrame(rows, columns=["n_words", "spans", "items"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield out if last else out.assign(text=batch["text"].to_numpy())

    return docs.mapInPandas(find, f"doc_id long, {HITS}" + ("" if last else ", text binary"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item, or a whole shorter item.

    docs has ``doc_id`` (long) and ``text``, benchmark ``item_id`` and ``text``; other columns are
    ignored. Returns, per row of docs, ``doc_id, n_words, n_hit, items`` (ids as strings, sorted) and
    ``spans`` of hit words. Null or empty texts have no words and no hits; repeated rows each get their
    row; an item with a null id is known as ''. An empty benchmark hits nothing.

    Each pass over the documents holds benchmark items of about ``BLOCK_BYTES`` in a task.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), as_bytes("text").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        as_bytes("text").alias("text"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = ItemIndex([(r.item_id, bytes(r.text or b"")) for r in part.toLocalIterator()], window)
        found = _add_matches(found, index, last=block == blocks - 1)
    # Spans sorted by start: each adds the words beyond what the spans before it reach.
    reach = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("to")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["to"], s["start"]))).alias("hit"),
            F.greatest(a["to"], s["end"]).alias("to"),
        ),
    )
    return found.select("doc_id", "n_words", reach["hit"].cast("long").alias("n_hit"), "items", "spans")


def contaminated(n_hit, n_words):
    """A document is contaminated if benchmark passages make up a twentieth of its words."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
