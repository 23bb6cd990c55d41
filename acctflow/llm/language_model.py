"""Cross-entropy difference: how much more a text reads like a target corpus than like all documents.

Two trigram models over the same vocabulary, all words of all documents, are counted over every
document: one on the target texts, one on all of them. A text's score is the target model's loss
less the background model's, for each byte of the text, so lower means closer to the target.

The count tables grow with the corpus, so no task and no driver holds them whole. Documents are dealt
into parts of bounded size, and hashed n-grams into as many slots. A part sends each slot its distinct
n-grams with their counts; the slot adds up the counts of all parts and answers each part in the order
in which it asked, so n-grams travel once and only numbers come back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from acctflow.llm.words import as_bytes, hash_words

#: Weight of the lower-order estimate, in counts.
SMOOTHING = 5.0
#: Text bytes of the documents in one part.
PART_BYTES = 8 << 20
#: Characters of scripts that put no spaces between words; each is a word here.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
#: Words, runs of signs, and white space other than the single space between words.
_WORDS = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+|[^\w\s{_UNSPACED}]+|\s\s+|[^\S ]")
_START, _END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC2B2AE3D27D4EB4F)


def _tagged(hashes: np.ndarray, order: int) -> np.ndarray:
    """54 bits of each hash, then two for the length of the n-gram.

    Among ten thousand million n-grams, fewer than one in a million then shares its count with another.
    """
    return (hashes >> np.uint64(8) & ~np.uint64(3)) | np.uint64(order)


_START_GRAM = _tagged(_START, 1)


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for an n-gram and the word after it."""
    out = before * np.uint64(0x9E3779B97F4A7C15) + word
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


class _Grams:
    """The n-grams of some texts: ``distinct`` ones in order, and where each place of the texts has its own.

    Every text that isn't empty is a start mark, its words and an end mark. ``doc`` has the text of each
    place; ``words``, ``pairs`` and ``triples`` index ``distinct`` by the n-gram that ends there. The end
    mark makes an n-gram's count also the number of words that follow it.
    """

    def __init__(self, texts: list[str]):
        found = [hash_words(_WORDS.findall(t)) for t in texts]
        sizes = np.array([len(f) + 2 if len(f) else 0 for f in found], dtype=np.int64)
        self.doc = np.repeat(np.arange(len(texts)), sizes)
        word = np.concatenate([np.empty(0, np.uint64), *(x for f in found if len(f) for x in ([_START], f, [_END]))]).astype(np.uint64)
        self.starts = np.diff(self.doc, prepend=-1) != 0
        before = np.where(self.starts, _START, np.roll(word, 1))
        pair = _joined(before, word)
        triple = _joined(np.roll(pair, 1), word)[~self.starts]
        grams = np.concatenate([_tagged(word, 1), _tagged(pair, 2), _tagged(triple, 3)])
        self.distinct, places = np.unique(grams, return_inverse=True)
        self.words, self.pairs, self.triples = np.split(places, [len(word), 2 * len(word)])

    def counts(self, of: np.ndarray) -> np.ndarray:
        """How often the texts chosen by the mask hold each distinct n-gram."""
        chosen = of[self.doc]
        places = np.concatenate([self.words[chosen], self.pairs[chosen], self.triples[chosen[~self.starts]]])
        return np.bincount(places, minlength=len(self.distinct))

    def losses(self, counts: np.ndarray, n_words: int, vocabulary: int, n_texts: int) -> np.ndarray:
        """Nats that each text costs under the model with these counts, backed off from two words before to one, to none, then to even chances."""
        last, inner = np.flatnonzero(~self.starts), counts.astype(float)
        one = (inner[self.words[last]] + SMOOTHING / max(1, vocabulary)) / (n_words + SMOOTHING)
        two = (inner[self.pairs[last]] + SMOOTHING * one) / (inner[self.words[last - 1]] + SMOOTHING)
        three = (inner[self.triples] + SMOOTHING * two) / (inner[self.pairs[last - 1]] + SMOOTHING)
        return np.bincount(self.doc[last], weights=-np.log(three), minlength=n_texts)


def _pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed with their first bytes together, then their second ones, and so on."""
    return ZstdCompressor().compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    data = np.frombuffer(ZstdDecompressor().decompress(packed), dtype=np.uint8)
    return np.ascontiguousarray(data.reshape(8, -1).T).view(np.uint64).ravel()


def _texts(rows: pa.Table) -> list[str]:
    expand = ZstdDecompressor().decompress
    return [expand(t).decode() if t else "" for t in rows["text"].to_pylist()]


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = ZstdCompressor().compress
    for batch in batches:
        texts = pa.array([compress(t) if t else None for t in batch["text"].to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def count_grams(texts: DataFrame, marks: DataFrame, parts: int) -> DataFrame:
    """Counts over all texts of the n-grams of each part: a row for each ``part`` and ``slot``, in the order of the part's n-grams.

    ``n_all`` and ``n_target`` are packed; ``vocabulary``, ``words_all`` and ``words_target`` are the
    slot's distinct words and their counts. Every part asks every slot, so it can add these up.
    """
    asked = pa.schema([("slot", pa.int32()), ("part", pa.int32()), ("grams", pa.binary()), ("n_all", pa.binary()), ("n_target", pa.binary())])
    bounds = np.array([(k << 56) // parts for k in range(1, parts)], dtype=np.uint64)

    def ask(texts: pa.Table, marks: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return asked.empty_table()
        grams = _Grams(_texts(texts))
        targets = set(marks["target"].to_pylist())
        is_target = np.array([d is not None and d in targets for d in texts["doc_id"].to_pylist()], dtype=bool)
        n_all, n_target = grams.counts(np.ones(len(is_target), dtype=bool)), grams.counts(is_target)
        edges = [0, *np.searchsorted(grams.distinct, bounds), len(grams.distinct)]
        rows = [
            (slot, texts["part"][0].as_py(), _pack(np.diff(grams.distinct[a:b], prepend=np.uint64(0))), _pack(n_all[a:b]), _pack(n_target[a:b]))
            for slot, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
        return pa.Table.from_pylist([dict(zip(asked.names, r)) for r in rows], asked)

    def answer(rows: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpack(g), dtype=np.uint64) for g in rows["grams"].to_pylist()]
        distinct, places = np.unique(np.concatenate(grams), return_inverse=True)
        ends = np.cumsum([len(g) for g in grams])[:-1]
        is_word = (distinct & np.uint64(3) == 1) & (distinct != _START_GRAM)
        out = {"part": rows["part"], "slot": rows["slot"]}
        each = np.ones(len(grams), dtype=np.int64)
        for name, words in (("n_all", "words_all"), ("n_target", "words_target")):
            counts = np.concatenate([_unpack(n) for n in rows[name].to_pylist()])
            total = np.bincount(places, weights=counts, minlength=len(distinct)).astype(np.int64)
            out[name] = pa.array([_pack(total[p]) for p in np.split(places, ends)], pa.binary())
            out[words] = pa.array(each * total[is_word].sum())
        return pa.table(out | {"vocabulary": pa.array(each * is_word.sum())})

    packed = texts.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(ask, "slot int, part int, grams binary, n_all binary, n_target binary")
    return packed.groupBy("slot").applyInArrow(answer, "part int, slot int, n_all binary, words_all long, n_target binary, words_target long, vocabulary long")


def score_cross_entropy(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, target_loss, background_loss, score`` for every row of docs.

    targets names the target corpus by ``doc_id``. Losses are nats per byte; ``score`` is target
    less background. Null and empty texts have no bytes, losses of 0 and a score of 0. Without any
    target text the target model gives every word an even chance. Repeated rows count and are scored
    each; a null doc_id is never a target. Texts are scored by models that they are counted in, so
    scores rank the texts outside the target, and those inside it, each among themselves.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // PART_BYTES

    def part(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")

    own = F.col("doc_id").cast("string")
    texts = docs.select(own.alias("doc_id"), part(F.coalesce(own, F.col("text"))), as_bytes("text").alias("text"))
    texts = texts.mapInArrow(_compressed, "doc_id string, part int, text binary")
    marks = targets.where("doc_id is not null").select(own.alias("target"), part(own)).distinct()

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        read = _texts(texts)
        grams, n_bytes = _Grams(read), np.array([len(t.encode()) for t in read], dtype=np.int64)
        counts, out = counts.sort_by("slot"), {"doc_id": texts["doc_id"], "n_bytes": n_bytes}
        vocabulary = sum(counts["vocabulary"].to_pylist())
        for loss, name, words in (("target_loss", "n_target", "words_target"), ("background_loss", "n_all", "words_all")):
            known = np.concatenate([np.empty(0, np.uint64), *map(_unpack, counts[name].to_pylist())])
            out[loss] = grams.losses(known, sum(counts[words].to_pylist()), vocabulary, len(read)) / np.maximum(1, n_bytes)
        return pa.table(out)

    counts = count_grams(texts, marks, parts)
    scored = texts.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(score, "doc_id string, n_bytes long, target_loss double, background_loss double")
    scored = scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
