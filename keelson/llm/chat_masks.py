"""Chat conversations as training text, with a loss mask aligned to tokens.

A conversation is rendered whole and encoded once, with the offsets of every
token.  The places of the assistant's texts are known from rendering; a binary
search over these sorted spans tells which tokens the loss covers.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, END = "<|im_start|>", "<|im_end|>"
TOKENIZER = "byte_bpe_50k.json"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: each ``<|`` gets a backslash inside, and
    each ``<\\|`` one more, so that :func:`unescape` restores every text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, np.ndarray]:
    """The formatted text, and the start and end of each text by role ``learn``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        parts += [head, body, f"{END}\n"]
        if role == learn and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given."""
    return [(unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def overlapping(tokens: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """For each token the index of the span it overlaps, or -1.

    Both are start and end pairs in ascending order; the spans don't touch, and
    a token never reaches two of them because a turn's frame lies between.
    """
    if not len(spans):
        return np.full(len(tokens), -1)
    span = np.searchsorted(spans[:, 1], tokens[:, 0], "right")
    reached = (span < len(spans)) & (spans[np.minimum(span, len(spans) - 1), 0] < tokens[:, 1])
    return np.where(reached, span, -1)


def learned_texts(formatted: str, tokens: np.ndarray, spans: np.ndarray) -> list[str]:
    """The text under the loss mask, per span, read from the masked tokens.

    A token that straddles a span's edge counts with its part inside.
    """
    span = overlapping(tokens, spans)
    own, span = tokens[span >= 0], span[span >= 0]
    start, end = np.maximum(own[:, 0], spans[span, 0]), np.minimum(own[:, 1], spans[span, 1])
    # Tokens that share a character would repeat it.
    start = np.maximum(start, np.concatenate([[0], np.maximum.accumulate(end)[:-1]])) if len(end) else start
    texts = [""] * len(spans)
    cuts = np.flatnonzero(np.diff(span)) + 1
    for part in np.split(np.arange(len(span)), cuts):
        if len(part):
            texts[span[part[0]]] = "".join(formatted[a:b] for a, b in zip(start[part], end[part]) if a < b)
    return [unescape(t) for t in texts]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True  # their strings in a text are ordinary text
    return own


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def format_conversations(messages: DataFrame, path: str, learn: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text, its token ``ids``, their
    ``offsets`` (start and end in turn), the ``loss`` mask with one byte per
    token, and ``spans``, the places of the learned texts.  The last four are
    packed: unsigned 32-bit integers, little-endian, and bytes.

    Messages are ordered by ``turn``; ties by role and text, nulls first.  A
    null role or text counts as empty.  Repeated messages are kept.
    """
    turns = F.sort_array(
        F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    )
    packed = "formatted string, ids binary, offsets binary, loss binary, spans binary"

    @F.pandas_udf(packed)
    def encode(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for r, t in zip(roles, texts):
            formatted, spans = render(list(zip(r, t)), learn)
            code = tokenizer(path).encode(formatted, add_special_tokens=False)
            offsets = np.array(code.offsets, np.int64).reshape(-1, 2)
            loss = overlapping(offsets, spans) >= 0
            row = [np.array(x, "<u4").tobytes() for x in (code.ids, offsets, spans)]
            out.append((formatted, row[0], row[1], loss.tobytes(), row[2]))
        return pd.DataFrame(out, columns=["formatted", "ids", "offsets", "loss", "spans"])

    grouped = messages.groupBy("conv_id").agg(turns.alias("t"))
    coded = grouped.select("conv_id", encode(F.col("t.col2"), F.col("t.col3")).alias("c"))
    return coded.select("conv_id", "c.*")


def conversation_digests(messages: DataFrame, path: str | None = None) -> DataFrame:
    """Digests of every conversation, read back from its formatted output."""
    from hashlib import sha256

    columns = (
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    @F.pandas_udf(columns)
    def read_back(formatted: pd.Series, offsets: pd.Series, loss: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, o, mask, s in zip(formatted, offsets, loss, spans):
            turns = parse(text)
            said = "".join(f"{role}\n{body}\n" for role, body in turns)
            tokens = np.frombuffer(o, "<u4").reshape(-1, 2).astype(np.int64)[np.frombuffer(mask, bool)]
            places = np.frombuffer(s, "<u4").reshape(-1, 2).astype(np.int64)
            learned = "".join(learned_texts(text, tokens, places))
            digests = [sha256(x.encode()).hexdigest() for x in (said, learned)]
            out.append((len(turns), digests[0], len(learned), digests[1], len(text)))
        return pd.DataFrame(out, columns=[c.split()[0] for c in columns.split(", ")])

    done = format_conversations(messages, path or tokenizer_path())
    return done.select("conv_id", read_back("formatted", "offsets", "loss", "spans").alias("r")).select(
        "conv_id", "r.*"
    )
