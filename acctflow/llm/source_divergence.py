"""How the sources of a language differ in the terms they use.

Pairs of sources are compared in a cube of cells (block of sources, block of sources, block
of terms). A cell gets the slices of both blocks and returns partial sums, which are added
along the terms. So neither a source, nor a vocabulary, nor all pairs meet in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.llm.storage import stored

#: Shares are counted in billionths.
UNIT = 1_000_000_000
#: Sources in a block, and terms in a block about: a cell holds at most 2 * 32 * 32,768 shares.
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 32_768
#: Distinct terms that a task counts before it hands them on.
COUNTED_AT_ONCE = 400_000

#: Letters and everything outside ASCII belong to terms, A to Z in lower case; all else separates them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

COUNTED = "lang string, source string, term string, n long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source; an empty term stands for the source itself."""
    words: dict[tuple, Counter] = {}
    docs: dict[tuple, Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in words.items():
            terms, n = list(found), len(found)
            in_docs = docs[lang, source]
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                       pa.array(found.values(), pa.int64()), pa.array([in_docs[t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        words.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            key = lang.as_py(), source.as_py()
            terms = text.as_buffer().to_pybytes().translate(_TERM_BYTES).split()
            if key not in words:
                words[key], docs[key] = Counter({b"": 0}), Counter()
            words[key].update(terms)
            docs[key].update(set(terms))
        if sum(map(len, words.values())) > COUNTED_AT_ONCE:
            yield from counted()
    yield from counted()


def _share(n: Column, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (n + 1) / (total + terms)), exact for any count."""
    whole = (n + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", whole, F.nullif(F.col(total) + F.col(terms), F.lit(0)).cast("decimal(19,0)"))


def _compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of the pairs of one cell, over the terms that occur in it."""
    lang, low, high, _ = key
    heads = cell[cell["term_id"].isna()]
    rest = cell[cell["term_id"].notna()]
    place = pd.Series(range(len(heads)), index=heads["number"])
    terms, column = np.unique(rest["term_id"].to_numpy(dtype=np.int64), return_inverse=True)
    unseen = heads["share"].to_numpy(dtype=np.int64)
    shares = np.repeat(unseen[:, None], len(terms), axis=1)
    shares[place[rest["number"]].to_numpy(), column] = rest["share"].to_numpy(dtype=np.int64)
    names, blocks = heads["source"].to_numpy(), heads["block"].to_numpy()
    parts = []
    for i, other in enumerate(shares):
        wanted = blocks != blocks[i] if low != high else np.arange(len(heads)) != i
        apart, apart_unseen = shares[wanted] - other, unseen[wanted] - unseen[i]
        parts.append(pd.DataFrame({
            "lang": lang, "source": names[wanted], "item": names[i], "value": (apart * apart // other).sum(axis=1),
            "seen": len(terms), "unseen_value": apart_unseen * apart_unseen // unseen[i], "terms": heads["terms"].to_numpy()[wanted],
        }))
    return pd.concat(parts)


COMPARED = "lang string, source string, item string, value long, seen long, unseen_value long, terms long"


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every source from every other of its language, over all kept terms."""
    term_blocks = 1 + F.call_function("div", F.col("terms"), F.lit(TERMS_PER_BLOCK))
    slices = kept.select("lang", "number", "blocks", F.pmod(F.xxhash64("term_id"), term_blocks).alias("term_block"), "term_id", "share",
                         F.lit(None).cast("string").alias("source"), "terms")
    # Every cell also gets one row per source, with the share of a term that the source lacks.
    heads = groups.select("lang", "number", "blocks", F.explode(F.sequence(F.lit(0), term_blocks - 1)).alias("term_block"),
                          F.lit(None).cast("long").alias("term_id"), F.col("unseen").alias("share"), "source", "terms")
    dealt = slices.unionByName(heads).withColumns({
        "block": F.floor(F.col("number") / SOURCES_PER_BLOCK),
        "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)),
    })
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    parts = dealt.groupBy("lang", "low", "high", "term_block").applyInPandas(_compare, COMPARED)
    return parts.groupBy("lang", "source", "item").agg(
        (F.sum("value") + (F.first("terms") - F.sum("seen")) * F.first("unseen_value")).alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source is from the others of its language, and which terms set it apart.

    docs has ``text, lang, source``; other columns are ignored, nulls read as empty. Terms are runs
    of letters and characters outside ASCII; each language keeps those in at least ``min_docs`` of
    its documents. A source has the share p = 1 + floor(10^9 * (n + 1) / (N + V)) of a kept term that
    it uses n times, with N uses of all V kept terms; a language likewise. Two shares are
    (p - q)^2 / q apart, rounded down.

    Returns ``lang, source, part, item, value, rank``. In part 'pair' the item is another source and
    the value the sum over all kept terms; in part 'term' the item is one of the ``top_terms`` terms
    that the source uses more than its language, most apart first. Ties go by the item's bytes.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # One exchange, by language and term, serves both the sums per source and those per language.
    counts = texts.mapInArrow(count_terms, COUNTED).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")).withColumn("row", F.monotonically_increasing_id())
    same = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"lang_n": F.sum("n").over(same), "lang_docs": F.sum("docs").over(same), "term_id": F.min("row").over(same)})
    counts = counts.where((F.col("lang_docs") >= min_docs) | (F.col("term") == ""))
    counts = stored(counts.select("lang", "source", "term", "n", "lang_n", "term_id", (F.col("row") == F.col("term_id")).alias("counts_once")))

    in_lang = Window.partitionBy("lang")
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("counts_once") & (F.col("term") != "")).alias("terms"))
    groups = groups.withColumns({
        "terms": F.sum("terms").over(in_lang),
        "lang_total": F.sum("total").over(in_lang),
        "number": F.row_number().over(in_lang.orderBy("source")).cast("long") - 1,
        "blocks": F.ceil(F.count("*").over(in_lang) / SOURCES_PER_BLOCK),
    })
    groups = stored(groups.withColumn("unseen", F.coalesce(_share(F.lit(0), "total", "terms"), F.lit(1))))

    kept = counts.where("term <> ''").join(groups, ["lang", "source"])
    kept = kept.withColumns({"share": _share(F.col("n"), "total", "terms"), "lang_share": _share(F.col("lang_n"), "lang_total", "terms")})
    apart = F.col("share") - F.col("lang_share")
    terms = kept.where(apart > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.call_function("div", apart * apart, F.col("lang_share")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = _pairs(kept, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return pairs.unionByName(terms)
