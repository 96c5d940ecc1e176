"""Chat conversations as training tokens with a loss mask.

Each turn becomes ``<start> role newline text <end> newline``.  Role and text are
encoded on their own as ordinary text, and the two marks are token ids outside
the vocabulary, so no text can imitate a mark.  Strings that look like marks are
escaped as well, which keeps the formatted text unambiguous when it is read
without its ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, functions as F

# How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# Longest piece of text encoded at once; a run without any break costs more than its share.
PIECE = 20_000


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, also where backslashes already stand between."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape`` exactly."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with lines ``<base64 token> <id>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


@dataclass
class ChatCodec:
    """Encodes turns with a byte-level vocabulary; the marks take the next free ids."""

    ranks: dict[bytes, int]
    start: int = field(init=False)
    end: int = field(init=False)

    def __post_init__(self) -> None:
        self.start = max(self.ranks.values()) + 1
        self.end = self.start + 1

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_encoding", "_pieces")}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _pieces(self) -> dict[int, bytes]:
        return {number: token for token, number in self.ranks.items()} | {self.start: START.encode(), self.end: END.encode()}

    def encode(self, text: str) -> list[int]:
        """Ids of ordinary text; reserved ids never occur."""
        return [i for at in range(0, len(text), PIECE) for i in self._encoding.encode_ordinary(text[at:at + PIECE])]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._pieces.__getitem__, ids.tolist())).decode("utf-8")

    def format_turns(self, roles: list[str], texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each turn and whether each is learned.

        Learned text opens with +1 and closes with -1; the running sum over all
        tokens is the mask.
        """
        newline = self.encode("\n")
        tokens: list[int] = []
        ends, opened, closed = [], [], []
        for role, text in zip(roles, texts):
            tokens += [self.start, *self.encode(escape(role)), *newline]
            begin = len(tokens)
            tokens += self.encode(escape(text))
            if role == LEARNED_ROLE:
                opened.append(begin)
                closed.append(len(tokens))
            tokens += [self.end, *newline]
            ends.append(len(tokens))
        steps = np.bincount(opened, minlength=len(tokens) + 1) - np.bincount(closed, minlength=len(tokens) + 1)
        yield from zip(np.split(np.array(tokens, dtype=np.int32), ends[:-1]), np.split(np.cumsum(steps[:-1]) > 0, ends[:-1]))


def format_conversations(turns: DataFrame, codec: ChatCodec) -> DataFrame:
    """``conv_id, turn, tokens, learned``: one row per turn of ``turns``.

    The rows of a conversation in order of ``turn`` (null first, then by role and
    text) are its training sequence.  Turns are encoded where they lie; a null
    role or text counts as empty.  Other columns are left out.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                done = list(codec.format_turns(part["role"].tolist(), part["text"].tolist()))
                yield pd.DataFrame({"conv_id": part["conv_id"], "turn": part["turn"], "role": part["role"],
                                    "tokens": [t for t, _ in done], "learned": [m for _, m in done]})

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encode, "conv_id long, turn long, role string, tokens array<int>, learned array<boolean>")


class _Reader:
    """Reads one conversation's turns back and keeps running digests, not the texts."""

    def __init__(self) -> None:
        self.turns = self.chars = self.learned_chars = 0
        self.all, self.learned = sha256(), sha256()

    def add(self, codec: ChatCodec, tokens: np.ndarray, learned: np.ndarray) -> None:
        formatted = codec.decode(tokens)
        self.turns += 1
        self.chars += len(formatted)
        body = formatted.removeprefix(START).removesuffix(END + "\n")
        self.all.update((unescape(body) + "\n").encode("utf-8"))
        taught = unescape(codec.decode(tokens[learned]))
        self.learned_chars += len(taught)
        self.learned.update(taught.encode("utf-8"))


SUMMARY_TYPE = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def summarize_conversations(formatted: DataFrame, codec: ChatCodec) -> DataFrame:
    """Per conversation: what its tokens say when read back (see ``SUMMARY_TYPE``).

    ``turns_sha256`` digests role, newline, text, newline of every turn;
    ``loss_sha256`` the learned text alone.  Each conversation's rows pass through
    one task in order, a batch at a time, because a digest depends on order; the
    task keeps only the digest.  An empty table gives no rows.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SUMMARY_TYPE.split(", ")]
        row = lambda key, r: (key, r.turns, r.all.hexdigest(), r.learned_chars, r.learned.hexdigest(), r.chars)
        current: tuple | None = None
        for batch in batches:
            done = []
            for key, tokens, learned in zip(batch["conv_id"], batch["tokens"], batch["learned"]):
                key = None if pd.isna(key) else int(key)
                if current is None or current[0] != key:
                    if current is not None:
                        done.append(row(*current))
                    current = (key, _Reader())
                current[1].add(codec, tokens, np.asarray(learned, dtype=bool))
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if current is not None:
            yield pd.DataFrame([row(*current)], columns=names).astype({"conv_id": "Int64"})

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "tokens")
    return ordered.select("conv_id", "tokens", "learned").mapInPandas(read, SUMMARY_TYPE)
