"""SentencePiece encoding and decoding over a relational lattice.

Texts are cut into words that no piece crosses, and each distinct word is encoded once. Its
substrings of bounded length are joined to the piece table; the hits are the edges of the
word's lattice, grouped by word, and a fold over them picks the segmentation. For a BPE
vocabulary that fold applies merges in the order of their scores, as the public encoder
does, so the ids are the same; the highest-sum path would be another segmentation.

One pass over the edges is enough: a piece that could not be merged when its turn came has
lost one of its ends to another piece for good. That holds for pieces that better-scored
merges of their own text lead to, as training makes them. Words with another piece (in the
public vocabularies, long runs of spaces) are merged where their text is put together.

A word's segmentation is a bit mask of the places where pieces end.

Texts and segmentations travel to the task that puts them together, so both are compressed
before they are shuffled, and ids are kept as packed integers there, not as Python lists.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor
from zstandard import ZstdCompressor, ZstdDecompressor

from acctflow.llm.words import as_bytes

SPACE = "▁"
#: Longest word that a mask of one long holds; longer ones are merged where their text is put together.
MASK_CHARS = 62
#: Text bytes of the documents that one task puts together.
BUCKET_BYTES = 24 << 20
#: Segmentations that a task packs at a time.
PACK_ROWS = 150_000
_SLOTS = 63
_PACKED = pa.schema([("bucket", pa.int32()), ("lengths", pa.binary()), ("cuts", pa.binary()), ("words", pa.binary())])


@dataclass
class PieceTable:
    """A BPE vocabulary: pieces by text with id and merge rank (low merges first), and byte pieces.

    Spaces are kept as such, not as the vocabulary's mark for them.
    """

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    texts: list[bytes]

    @classmethod
    def load(cls, model: bytes) -> PieceTable:
        """Read a model with byte fallback from the content of its file."""
        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        usual = [i for i in range(size) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = sorted({source.get_score(i) for i in usual}, reverse=True)
        rank = {score: n for n, score in enumerate(scores)}
        texts = [b""] * size
        for i in usual:
            texts[i] = source.id_to_piece(i).replace(SPACE, " ").encode()
        for b, i in enumerate(byte_ids):
            texts[i] = bytes([b])
        pieces = {source.id_to_piece(i).replace(SPACE, " "): i for i in usual}
        return cls(pieces, {p: rank[source.get_score(i)] for p, i in pieces.items()}, byte_ids, texts)

    def word_pattern(self) -> str:
        """Words as runs that no piece crosses: spaces lead a word, and letters part from other characters if no piece mixes them."""
        joined = [p for p in self.ids if len(p) > 1]
        if any(" " in p.lstrip(" ") for p in joined):
            raise ValueError("pieces with a space inside are not supported")
        letters = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
        mixed = re.compile(f"[{letters}][^{letters}]|[^{letters} ][{letters}]")
        if any(mixed.search(p) for p in joined):
            return " *[^ ]+| +"
        return f" *[{letters}]+| *[^ {letters}]+| +"

    def ids_of(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.replace(" ", SPACE).encode("utf-8", "replace")]

    def merge(self, word: str, below: float = float("inf")) -> list[str]:
        """Segmentation of one word by a queue of merges of ranks under ``below``; for words too long for a mask."""
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        parts: list[str | None] = list(word)
        queue: list[tuple[int, int, int, str]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(word)
            if right < len(word):
                whole = parts[left] + parts[right]
                if self.ranks.get(whole, below) < below:
                    heapq.heappush(queue, (self.ranks[whole], left, right, whole))

        for i in range(len(word) - 1):
            offer(i)
        while queue:
            _, left, right, whole = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != whole or after[left] != right:
                continue
            parts[left], parts[right] = whole, None
            after[left] = after[right]
            if after[left] < len(word):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def out_of_order(self, piece: str) -> bool:
        """True for a piece that merges of lower rank don't lead to, so that one pass could miss it."""
        return len(self.merge(piece, self.ranks[piece])) != 2


def spans_of(cuts: int) -> list[slice]:
    """The parts between neighbouring bits of a mask."""
    ends = [at for at in range(cuts.bit_length()) if cuts >> at & 1]
    return list(map(slice, ends, ends[1:]))


class _Memo(dict):
    """A dict that works out missing values with a function and keeps them."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def _lattice(words: DataFrame, table: PieceTable, spark: SparkSession) -> DataFrame:
    """Add ``cuts``, the mask of piece ends, to the distinct ``word`` rows; words without an edge fall out."""
    merges = [(p, r, table.out_of_order(p)) for p, r in table.ranks.items() if 1 < len(p) <= MASK_CHARS]
    pieces = spark.createDataFrame(merges or [("", 0, False)], "piece string, rank long, out_of_order boolean")
    # Only lengths that pieces with the same first characters have are looked up.
    head_of = lambda text, start: F.substring(text, start, F.col("head_size"))
    heads = pieces.select("piece", F.least(F.lit(3), F.length("piece")).alias("head_size")).groupBy(head_of(F.col("piece"), F.lit(1)).alias("head")).agg(
        F.collect_set(F.length("piece")).alias("sizes"))
    keys, at, size = words.columns, F.col("at"), F.col("size")
    # An edge is a mask of its two ends and one of what lies between them; the best merge comes first.
    first, last = _bit(at), _bit(at + size)
    edge = F.struct((F.col("rank") * 64 + at).alias("turn"), (first + last).alias("ends"), (last - first * 2).alias("inner"))
    edges = (
        # The vocabulary and its heads are broadcast: their size is fixed by the model.
        words.where(F.length("word").between(2, MASK_CHARS))
        .select(*keys, F.explode(F.sequence(F.lit(0), F.length("word") - 2)).alias("at"))
        .select(*keys, "at", F.explode(F.array(F.lit(2), F.lit(3))).alias("head_size"))
        .where(at + F.col("head_size") <= F.length("word"))
        .withColumn("head", head_of(F.col("word"), at + 1))
        .join(F.broadcast(heads), "head")
        .select(*keys, "at", F.explode("sizes").alias("size"))
        .where(at + size <= F.length("word"))
        .withColumn("piece", F.substring(F.col("word"), at + 1, size))
        .join(F.broadcast(pieces), "piece")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"), F.bool_or("out_of_order").alias("out_of_order"))
        .where("not out_of_order")
    )
    merged = lambda cuts, e: F.when(
        (cuts.bitwiseAND(e["ends"]) == e["ends"]) & (F.bit_count(cuts.bitwiseAND(e["inner"])) == 1), cuts.bitwiseAND(F.bitwise_not(e["inner"]))
    ).otherwise(cuts)
    every = _bit(F.length("word")) - 1 + _bit(F.length("word"))  # in this order it fits a long for the longest word too
    return edges.select(*keys, F.aggregate("edges", every, merged).alias("cuts"))


@F.arrow_udf(BinaryType())
def _compressed(texts: pa.Array) -> pa.Array:
    compress = ZstdCompressor().compress
    return pa.array([compress(t.as_buffer()) if t.is_valid and t.as_buffer().size else None for t in texts], pa.binary())


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (bucket, word, cuts) as one row for each bucket: word lengths, masks and joined words, each compressed."""
    compress = ZstdCompressor().compress

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).sort_by([("bucket", "ascending"), ("word", "ascending")])
        buckets, cuts = rows["bucket"].to_numpy(), rows["cuts"].to_numpy()
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        out = []
        for start, end in zip(starts, [*starts[1:], len(buckets)]):
            words = rows["word"].slice(start, end - start).to_pylist()
            parts = bytes(map(len, words)), cuts[start:end].tobytes(), "".join(words).encode()
            out.append((buckets[start], *map(compress, parts)))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _PACKED.types)], _PACKED)

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= PACK_ROWS:
            yield pack(held)
            held, n = [], 0
            release()
    if n:
        yield pack(held)


def _unpacked(packed: pa.Table) -> Iterator[tuple[str, int]]:
    """Words with their masks, from the packed rows of one bucket."""
    expand = ZstdDecompressor().decompress
    for row in packed.select(_PACKED.names).to_batches(max_chunksize=1):
        lengths, cuts, words = (expand(row[name][0].as_py()) for name in _PACKED.names[1:])
        joined, at = words.decode(), 0
        for size, mask in zip(lengths, array("q", cuts)):
            yield joined[at : at + size], mask
            at += size


def release() -> None:
    """Give memory that Arrow holds for later back, as Python workers stay alive between tasks."""
    pa.default_memory_pool().release_unused()


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``piece_ids`` (array<int>) of every row of docs, as the public encoder gives them.

    docs has ``doc_id`` and ``text``. Characters without a piece become byte pieces. Null and empty
    texts have no pieces; repeated rows each get their row. The model file is read on the driver only.
    """
    with open(model_path, "rb") as file:
        table = PieceTable.load(file.read())
    spark, pattern = docs.sparkSession, table.word_pattern()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    bucket = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(buckets)).cast("int")
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", bucket.alias("bucket"))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each batch of texts once per region of buckets, with the buckets that hold them as bits."""
        find = re.compile(pattern).findall
        for batch in batches:
            held: dict[int, dict[str, int]] = {}
            for bucket, text in zip(batch["bucket"].to_pylist(), batch["text"]):
                region, slot = divmod(bucket, _SLOTS)
                slots, bit = held.setdefault(region, {}), 1 << slot
                for word in set(find(" " + text.as_py().replace(SPACE, " "))):
                    slots[word] = slots.get(word, 0) | bit
            while held:
                region, slots = held.popitem()
                columns = [pa.array([region] * len(slots), pa.int32()), pa.array(slots, pa.string()), pa.array(slots.values(), pa.int64())]
                del slots
                yield pa.record_batch(columns, ["region", "word", "slots"])
                del columns
        release()

    words = (
        texts.where("text <> ''")
        .select("bucket", "text")
        .mapInArrow(distinct_words, "region int, word string, slots long")
        .groupBy("word", "region")  # the word first: grouped rows are sorted by their first column's bytes
        .agg(F.bit_or("slots").alias("slots"))
    )
    slots = F.filter(F.sequence(F.lit(0), F.lit(_SLOTS - 1)), lambda s: F.col("slots").bitwiseAND(_bit(s)) != 0)
    segments = _lattice(words, table, spark).select("region", F.explode(slots).alias("slot"), "word", "cuts")
    segments = segments.select((F.col("region") * _SLOTS + F.col("slot")).cast("int").alias("bucket"), "word", "cuts")
    packed = segments.mapInArrow(_packed, "bucket int, lengths binary, cuts binary, words binary")

    def put_together(texts: pa.Table, packed: pa.Table) -> pa.Table:
        release()
        ids_of = _Memo(lambda piece: array("i", table.ids_of(piece)).tobytes()).__getitem__
        known = _Memo(lambda word: b"".join(map(ids_of, table.merge(word))))
        spans = _Memo(spans_of)  # many words are cut at the same places
        for word, cuts in _unpacked(packed):
            known[word] = b"".join([ids_of(word[span]) for span in spans[cuts]])
        find, expand = re.compile(pattern).findall, ZstdDecompressor().decompress
        ids, ends = bytearray(), [0]
        for text in texts["text"]:
            if text.is_valid:
                ids += b"".join(map(known.__getitem__, find(" " + expand(text.as_py()).decode().replace(SPACE, " "))))
            ends.append(len(ids) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
        return pa.table({"doc_id": texts["doc_id"], "piece_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})

    texts = texts.withColumn("text", _compressed(as_bytes("text")))
    encoded = texts.groupBy("bucket").cogroup(packed.groupBy("bucket")).applyInArrow(put_together, "doc_id string, piece_ids array<int>")
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``text`` to rows with ``piece_ids``; no ids give ''."""
    with open(model_path, "rb") as file:
        table = PieceTable.load(file.read())

    texts = table.texts

    def text_of(ids: pa.ListScalar, pieces: pa.LargeBinaryArray) -> str:
        if not ids.is_valid or not len(ids.values):
            return ""
        # Chosen pieces lie side by side: their bytes are the text, with a space in front.
        _, ends, data = pieces.take(ids.values).buffers()
        return str(memoryview(data)[: np.frombuffer(ends, np.int64)[len(ids.values)]], "utf-8", "replace")[1:]

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        release()
        pieces = pa.array(texts, pa.large_binary())
        return pa.array([text_of(x, pieces) for x in ids], pa.string())

    return encoded.withColumn("text", decode("piece_ids"))
