"""Removal of lines that many documents repeat, over levelled sorted runs of line hashes.

Documents are taken in batches from the largest ids down. Each batch first drops, by a
merge anti-join, the lines that the runs already settle, then adds its own lines as a new
sorted run. Once a level holds ``fan_out`` runs they are compacted into one run of the next
level, so a key lies in few runs however many batches came before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.storage import stored
from acctflow.llm.words import BLANKS, fold_ascii_case

KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: blanks at both ends and the case of A to Z don't count."""
    return fold_ascii_case(F.btrim(line, F.lit(BLANKS)))


class LineRuns:
    """Sorted runs of ``h1, h2, n_docs, keeper``: how many documents hold a line and the largest id among them."""

    def __init__(self, min_docs: int, fan_out: int = 4):
        self.min_docs, self.fan_out = min_docs, fan_out
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        both = reduce(DataFrame.unionByName, runs)
        return both.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def _add_run(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY)))
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._add_run(self._merged(full), level + 1)

    def settled(self) -> DataFrame | None:
        """Lines found in at least ``min_docs`` documents so far; None before the first run."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``h1, h2, id``; its ids must all be smaller than those of earlier batches."""
        # A line that very many documents hold is counted by document first, so it is one row in the join.
        own = lines.groupBy(*KEY, "id").agg(F.lit(1).alias("n")).groupBy(*KEY).agg(F.sum("n").alias("n_docs"), F.max("id").alias("keeper"))
        settled = self.settled()
        if settled is not None:
            own = own.join(stored(settled.select(*KEY)).hint("merge"), KEY, "left_anti")
        self._add_run(own, 0)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the largest ``doc_id`` holding them.

    Lines of fewer than ``min_chars`` code points after trimming always stay. Returns every column
    of docs, ``text`` holding the lines that stay, with ``n_lines`` (before dropping) and ``n_dropped``;
    columns of these names are replaced. A null or empty text is one empty line and becomes ''. Rows
    that share a doc_id count as one document; rows without an id count together as one document with
    the smallest id.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    text = F.coalesce("text", F.lit(""))
    lines = (
        docs.select(doc_id.alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
        .select("id", "text_hash", "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("id", "text_hash", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    bounds = docs.select(F.percentile_approx(doc_id, [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = reduce(lambda n, low: n + (F.col("id") <= low).cast("int"), sorted(set(bounds)), F.lit(0))
    lines = stored(lines.withColumn("batch", batch), "batch")

    runs = LineRuns(min_docs)
    for k in range(len(set(bounds)) + 1):
        runs.add(lines.where(F.col("batch") == k).select(*KEY, "id"))
    repeated = stored(runs.settled().select(*KEY, "keeper"))  # so that adaptive execution can split the join of a very common line
    dropped = (
        lines.join(repeated.hint("merge"), KEY)
        .where("id < keeper")
        .groupBy("id", "text_hash")
        .agg(F.sort_array(F.collect_set("at")).alias("gone"))
    )

    rows = docs.select(F.struct("*").alias("row"), doc_id.alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = rows.join(dropped, ["id", "text_hash"], "left").select("row", F.split("text", "\n", -1).alias("lines"), "text", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    # The stretches between dropped lines, so the work follows the text's length.
    cuts = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("lines")))
    kept = F.transform(
        F.array(F.struct(F.col("lines").alias("lines"), cuts.alias("cuts"))),
        lambda t: F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.size(t["cuts"]) - 1),
                lambda i: F.slice(t["lines"], F.get(t["cuts"], i - 1) + 2, F.get(t["cuts"], i) - F.get(t["cuts"], i - 1) - 1),
            )
        ),
    )[0]
    out = rows.select(
        "row",
        F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_dropped"),
    )
    new = ["text", "n_lines", "n_dropped"]
    return out.select(*[F.col(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns], *[c for c in new if c not in docs.columns])
