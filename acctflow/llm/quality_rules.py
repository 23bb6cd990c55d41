"""Rule-based quality filtering with cutoffs whose false rejections are controlled.

Each rule compares one figure of a text with a cutoff. The cutoffs of all rules are tightened
together, step by step in a fixed order from lenient to strict. Which step is safe is decided on
labelled good texts, apart for every stratum: the exact binomial tail gives the chance to see so
few good texts rejected by any rule if their true rate were above the allowed one. Steps are
taken as long as that chance is below the error level. As the order is fixed and the first unsafe
step ends it, the steps share one error level; only the strata divide it among them (Bonferroni).
With four strata some 220 labelled good texts are enough for a stratum to have cutoffs; with
fewer only the base rules reject there.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.storage import stored
from acctflow.llm.words import WORD_PATTERN

#: Rules reject a text whose figure is above the cutoff; candidates from lenient to strict.
RULES = {
    "symbol_share": [0.2, 0.1, 0.05, 0.02, 0.01],
    "repeated_line_share": [0.5, 0.3, 0.2, 0.1, 0.05],
    "repeated_word_share": [0.25, 0.2, 0.15, 0.1, 0.05],
    "shout_share": [0.5, 0.4, 0.3, 0.2, 0.1],
}
#: Share of good texts that the rules together may reject in any stratum, and the chance that this fails.
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times within one expression."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that the same text holds twice or more, the first included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window))))

    def count(r: Column) -> Column:
        by_hash = F.sort_array(F.transform(r, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = _let(by_hash, lambda s: F.filter(s, lambda x, k: F.equal_null(F.get(s, k - 1)["h"], x["h"]) | F.equal_null(F.get(s, k + 1)["h"], x["h"])))
        starts = F.sort_array(F.transform(twins, lambda x: x["i"]))
        # Each start adds the words up to the next start, a whole window at most.
        return _let(starts, lambda s: F.aggregate(F.transform(s, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(s, k + 1) - at, F.lit(window)))), F.lit(0), lambda a, b: a + b))

    repeated = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(count(r)))
    return F.when(F.size(words) < window, F.lit(0)).otherwise(repeated).cast("long")


def text_figures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns to keep and, per text, the counts the rules need; null counts as no text."""
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    counts = docs.select(
        *keep,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[A-Z]")).cast("long").alias("n_upper"),
        _let(worded, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
    )
    return counts.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("lines.dup").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        "n_upper",
        F.col("lines.n").alias("n_lines"),
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1, by Stirling's series eight places up."""
    y = x + 8.0
    series = (y - 0.5) * F.ln(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    steps = x
    for k in range(1, 8):
        steps = steps * (x + float(k))
    return series - F.ln(steps)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X of n trials with chance p; 1 where k is at or above the mean, which no test needs closer.

    Terms are added from k down. Below the mean they shrink so fast that those more than
    40 standard deviations down are under the precision of a double.
    """
    kd, nd = k.cast("double"), n.cast("double")
    top = F.exp(log_gamma(nd + 1) - log_gamma(kd + 1) - log_gamma(nd - kd + 1) + kd * math.log(p) + (nd - kd) * math.log1p(-p))
    down = F.least(k, (F.sqrt(nd * p) * 40 + 50).cast("long"))
    sums = F.aggregate(
        F.when(down > 0, F.sequence(F.lit(1).cast("long"), down)).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda a, j: F.struct(
            (a["term"] * ((kd - j + 1) * (1 - p) / ((nd - kd + j) * p))).alias("term"),
            (a["total"] + a["term"] * ((kd - j + 1) * (1 - p) / ((nd - kd + j) * p))).alias("total"),
        ),
    )
    return F.when(kd >= nd * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), top * sums["total"]))


def cutoff_steps() -> list[dict[str, float]]:
    """Cutoffs of all rules, each time with one of them tightened: first every rule's first candidate, then the next ones."""
    held = {rule: cutoffs[0] for rule, cutoffs in RULES.items()}
    steps = [held]
    for level in range(1, max(map(len, RULES.values()))):
        for rule, cutoffs in RULES.items():
            if level < len(cutoffs):
                held = held | {rule: cutoffs[level]}
                steps.append(held)
    return steps


def safe_cutoffs(good: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error_level: float = ERROR_LEVEL) -> DataFrame:
    """``stratum`` and, per rule, the strictest cutoff (null: none) that keeps the promise on labelled good texts."""
    steps = cutoff_steps()
    rejected = [reduce(Column.__or__, [F.col(rule) > cutoff for rule, cutoff in step.items()]) for step in steps]
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*map(F.count_if, rejected)).alias("rejected"))
    strata = counts.agg(F.count("*").alias("strata"), F.lit(1).alias("one"))
    unsafe = F.transform("rejected", lambda k: binomial_tail(k, F.col("n"), max_false_rejection) * F.col("strata") > error_level)
    first_unsafe = F.array_position(unsafe, True)
    taken = F.when(first_unsafe == 0, len(steps)).otherwise(first_unsafe - 1).cast("int").alias("taken")
    safe = counts.withColumn("one", F.lit(1)).join(strata, "one").select("stratum", taken)
    return safe.select("stratum", *[F.get(F.array(*[F.lit(step[rule]) for step in steps]), F.col("taken") - 1).alias(f"max_{rule}") for rule in RULES])


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Judge every row of docs: ``doc_id``, the text's figures, ``base_failed`` and ``kept``.

    docs has ``doc_id``, ``text`` and the stratum column; labels has ``doc_id`` and ``quality``
    (1 good). The base rules reject texts of fewer than 20 words or with over 30 % repeated words;
    beyond them a text is rejected if a figure is above its stratum's safe cutoff. Null and empty
    texts have no words, so they fail the base rules. Rows without a stratum form one of their own;
    repeated rows each get a verdict. Without labels only the base rules reject.
    """
    figures = text_figures(docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")), ["doc_id", "stratum"])
    figures = stored(
        figures.select(
            "*",
            ((F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)).alias("base_failed"),
            _share("n_symbols", "word_chars").alias("symbol_share"),
            _share("n_upper", "word_chars").alias("shout_share"),
            _share("n_dup_lines", "n_lines").alias("repeated_line_share"),
            _share("n_repeat_words", "n_words").alias("repeated_word_share"),
        )
    )
    good_ids = labels.where("quality = 1").select("doc_id").distinct()
    good = figures.where(~F.col("base_failed")).join(good_ids, "doc_id", "left_semi")
    judged = figures.join(safe_cutoffs(good), "stratum", "left")
    broken = F.lit(False)
    for rule in RULES:
        broken = broken | F.coalesce(F.col(rule) > F.col(f"max_{rule}"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~broken)
