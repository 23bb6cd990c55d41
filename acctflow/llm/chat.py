"""Conversations as training text, with a mask over the tokens that a model should learn.

A whole conversation is rendered and encoded once, with the offsets of every token. The
assistant turns are spans of the rendered text; binary search over the sorted offsets finds
the tokens that lie in them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

#: Control strings of the template; each is one token, so no token crosses from a marker into a text.
START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNT_ROLE = "assistant"


def escape(text: str) -> str:
    """Break every control string: a backslash more between '<' and '|', which ``unescape`` takes away."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and where the assistant's texts lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEP}", escape(text)
        if role == LEARNT_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(rendered: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation, exactly as they were."""
    turns = []
    for turn in rendered.split(END)[:-1]:
        role, text = turn.removeprefix(START).split(SEP)
        turns.append((unescape(role), unescape(text)))
    return turns


def token_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens within a span; offsets and spans are sorted."""
    mask = np.zeros(len(offsets), dtype=bool)
    starts = [a for a, _ in offsets]
    for start, end in spans:
        mask[bisect_left(starts, start) : bisect_left(starts, end)] = True
    return mask


def masked_text(rendered: str, offsets: list[tuple[int, int]], mask: np.ndarray) -> str:
    """The text under the mask, unescaped span by span. Tokens that share a character give it once."""
    spans: list[list[int]] = []
    for (start, end), learnt in zip(offsets, mask):
        if not learnt:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return "".join(unescape(rendered[a:b]) for a, b in spans)


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, with the template's control strings as tokens of their own."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets cover blanks too
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (START, SEP, END)])
    return tokenizer


FORMATTED = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>, loss_text string"


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per ``conv_id``: the rendered text, its token ids, the loss mask and the text under it.

    conversations has ``conv_id, turn, role, text``; other columns are ignored. Turns are ordered by
    ``turn``, then role and text; repeated rows are turns of their own. A null role or text is empty,
    a null turn comes first. Texts may hold control strings: they are escaped and can be read back.
    Memory is needed for one conversation at a time. The tokenizer file is read on the driver only.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                rendered, spans = render([(t["role"], t["text"]) for t in turns])
                encoded = tokenizer.encode(rendered, add_special_tokens=False)
                mask = token_mask(encoded.offsets, spans)
                rows.append((conv_id, rendered, encoded.ids, mask, masked_text(rendered, encoded.offsets, mask)))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "token_ids", "loss_mask", "loss_text"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInPandas(encode, FORMATTED)


def turns_of(formatted: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_text`` and ``turns``, read back from the rendered text."""

    @F.pandas_udf("array<struct<role:string,text:string>>")
    def parse(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"role": r, "text": x} for r, x in read_back(t)])

    return formatted.select("conv_id", "formatted", "loss_text", parse("formatted").alias("turns"))
