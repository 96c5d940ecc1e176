"""Repair the structure of conversations by aligning their turns to the expected order of roles.

A well-formed conversation has the role initials ``(s?(ua)+)?``: an optional system
turn, then user and assistant in alternation.  Its turns are aligned to the
alternating string of every length within reach, and the cheapest edits win.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from parity.llm.storage import stored

RE_ROLE, DELETE, INSERT = 1, 2, 5
# What a turn that breaks off costs when it stays.
BROKEN_OFF = 5
NEVER = 1 << 29
ROLES = ("assistant", "user")
# Code of a turn that has to go.  Other turns have their role's initial, in upper case if they break off.
GONE = "-"


def _greedy_cost(codes: str) -> int:
    """What it costs to delete every faulty turn and give the others their roles by position."""
    kept = [c for c in codes if c in "suax"]
    wrong = sum(c != "ua"[i % 2] for i, c in enumerate(kept))
    return DELETE * (len(codes) - len(kept)) + RE_ROLE * wrong + INSERT * (len(kept) % 2)


def _take_costs(code: str, left: np.ndarray) -> np.ndarray:
    """What it costs to let a turn take the place that has ``left`` places from itself to the end."""
    if code == GONE:
        return np.full(len(left), NEVER)
    right = np.where(left % 2 == 0, code.lower() == "u", code.lower() == "a")
    return np.where(right, 0, RE_ROLE) + (BROKEN_OFF if code.isupper() else 0)


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Least cost and its edits (``K``eep, ``R``erole, ``D``elete, ``I``nsert) for turns given by their codes.

    This is the Wagner-Fischer recurrence from the last turn backwards.  All
    targets end alike, so one table serves every target length.  Its columns are
    diagonals: ``places left - turns left``.  Leaving the middle diagonal costs
    deletions or insertions, so only a band as wide as the best known cost allows
    is filled.  Among equally cheap edits the least string wins.
    Time and memory grow with the number of turns times that cost.
    """
    n, limit = len(codes), _greedy_cost(codes)
    below, above = limit // DELETE, limit // INSERT
    diagonal = np.arange(-below, above + 1)
    slope = INSERT * np.arange(len(diagonal))
    table = np.full((n + 1, len(diagonal) + 1), NEVER, dtype=np.int32)
    table[n, :-1] = np.where(diagonal >= 0, INSERT * diagonal, NEVER)
    for i in range(n - 1, -1, -1):
        left = n - i + diagonal
        taken = np.where(left > 0, _take_costs(codes[i], left) + table[i + 1, :-1], NEVER)
        best = np.where(left >= 0, np.minimum(taken, DELETE + table[i + 1, 1:]), NEVER)
        table[i, :-1] = np.minimum(np.minimum.accumulate(best - slope) + slope, NEVER)

    def trace(i: int, at: int) -> str:
        edits = []
        while i < n or diagonal[at] > 0:
            cost, left = table[i, at], n - i + diagonal[at]
            if i < n and cost == DELETE + table[i + 1, at + 1]:
                edits.append("D")
                i, at = i + 1, at + 1
            elif at > 0 and left > 0 and cost == INSERT + table[i, at - 1]:
                edits.append("I")
                at -= 1
            else:
                edits.append("K" if codes[i].lower() == ("u" if left % 2 == 0 else "a") else "R")
                i += 1
        return "".join(edits)

    # Where the aligned part starts: at the first turn, or behind a system turn that all turns before make way for.
    starts = [(0, 0, "", 0)]
    starts += [(DELETE * i + (BROKEN_OFF if c == "S" else 0), i + 1, "D" * i + "K", 2) for i, c in enumerate(codes) if c in "sS"]
    reached = []
    for before, i, edits, least in starts:
        left = n - i + diagonal
        for at in np.flatnonzero((left >= least) & (left % 2 == 0) & (table[i, :-1] + before <= limit)):
            reached.append((int(table[i, at]) + before, edits, i, int(at)))
    cost = min(r[0] for r in reached)
    return cost, min(edits + trace(i, at) for total, edits, i, at in reached if total == cost)


def _outcome(codes: str, audit: str) -> list[dict]:
    """The repaired conversation: per turn the number of the old turn (none for new ones) and its new role, if any."""
    turns, i, place = [], 0, 0
    for edit in audit:
        opening = edit == "K" and codes[i] in "sS"
        place += edit != "D" and not opening
        if edit != "D":
            turns.append({"number": None if edit == "I" else i + 1, "role": None if edit == "K" else ROLES[place % 2]})
        i += edit != "I"
    return turns


REPAIR_TYPE = "cost long, audit string, outcome array<struct<number:int,role:string>>"


def _repair(codes: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(c) for c in codes]
    return pd.DataFrame({"cost": [cost for cost, _ in found], "audit": [audit for _, audit in found],
                         "outcome": [_outcome(c, audit) for c, (_, audit) in zip(codes, found)]})


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, number, fault``: turns in order, each with its first fault.

    Order is by ``turn`` (null first), then role and text.  Null roles and texts
    count as empty, a null ``conv_id`` as one conversation; other columns are left
    out.  A turn is ``blank`` without any visible character, a ``duplicate`` if an
    earlier one has its role and text, ``truncated`` if it doesn't end in ``.``,
    ``!`` or ``?``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    again = Window.partitionBy("conv_id", "role", "text").orderBy("number")
    numbered = rows.withColumn("number", F.row_number().over(order)).withColumn("again", F.row_number().over(again) > 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return numbered.select("conv_id", "turn", "role", "text", "number", fault.alias("fault"))


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`number_turns`: its faults and the cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't
    follow each other, ``blank``, ``duplicate`` and ``truncated`` turns by first fault.
    ``cost`` and ``audit`` are those of :func:`cheapest_edits`; ``outcome`` lists
    the repaired turns.  A task gets one letter per turn, never the texts.
    """
    order = Window.partitionBy("conv_id").orderBy("number")
    initial = F.substring("role", 1, 1)
    clean = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(clean)).otherwise(clean)
    seen = numbered.select(
        "conv_id", "turn", "number", "fault", code.alias("code"), F.concat(F.lag(initial).over(order), initial).alias("pair"),
        (F.col("turn").isNotNull() & ~F.lag("turn").over(order).eqNullSafe(F.col("turn"))).alias("new_turn"))
    count = lambda condition: F.count_if(condition).alias
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "code"))), lambda x: x["code"]), "")
    plans = seen.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        count(F.col("fault") == "blank")("blank"), count(F.col("fault") == "duplicate")("duplicate"),
        count(F.col("fault") == "truncated")("truncated"), count(~F.col("pair").isin("su", "ua", "au"))("illegal"), codes.alias("codes"))
    return plans.withColumn("repair", F.pandas_udf(_repair, REPAIR_TYPE)("codes")).select("*", "repair.*").drop("codes", "repair")


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the conversations after their repair, turns numbered from 1.

    New turns have an empty text.  A conversation from which nothing stays has no rows.
    """
    places = plans.select(F.col("conv_id").alias("conv"), F.posexplode("outcome").alias("place", "new"))
    old = numbered.select("conv_id", "number", "role", "text")
    same = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("new.number") == F.col("number"))
    return places.join(old, same, "left").select(
        F.col("conv").alias("conv_id"), (F.col("place") + 1).cast("long").alias("turn"),
        F.coalesce("new.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256``: digest of each conversation's ``role:text`` lines in order.

    A conversation's rows pass through one task in order, because a digest
    depends on order; the task keeps only the digest.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = lambda done: pd.DataFrame(done, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})
        current, running = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"], batch["line"]):
                conv = (None if pd.isna(conv) else int(conv),)
                if conv == current:
                    running.update(b"\n")
                else:
                    if current is not None:
                        done.append((*current, running.hexdigest()))
                    current, running = conv, sha256()
                running.update(line.encode("utf-8"))
            yield rows(done)
        if current is not None:
            yield rows([(*current, running.hexdigest())])

    lines = turns.select("conv_id", "turn", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn").mapInPandas(digest, "conv_id long, sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: faults, cost and audit of the cheapest repair, digest of the result.

    See :func:`number_turns` and :func:`plan_repairs`.  An empty table gives no rows.
    """
    numbered = stored(number_turns(turns), "turns")
    plans = stored(plan_repairs(numbered), "repairs")
    digests = digest_turns(repaired_turns(numbered, plans)).select(F.col("conv_id").alias("conv"), "sha256")
    nothing = F.lit(sha256(b"").hexdigest())
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("conv")), "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("sha256", nothing).alias("repaired_sha256")))
