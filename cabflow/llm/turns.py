"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation has an optional system turn, then user and assistant in alternation. The cheapest
repair is an edit-distance alignment of a conversation's turns with the alternating string `uaua...`, once
with and once without a leading `s`. One table serves targets of every length, since they begin alike. Only
cells within a band around the diagonal are filled: a repair of cost t deletes and inserts a bounded number
of turns. The band starts narrow and doubles until the repair found costs no more than it allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"
REPAIRED = ("conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired array<struct<role:string,text:string>>")


def _target(at: int, system: bool) -> str:
    return "s" if system and at == 0 else "ua"[(at - system) % 2]


def _align(turns: str, system: bool, limit: int) -> tuple[int, str] | None:
    """Cheapest repair within `limit` as (cost, least audit). `turns` holds two characters per turn: role initial and fault.

    `rest[i][k]` is the cost of repairing turns i and later when the first i gave j = i + k - back turns.
    """
    n, back = len(turns) // 2, limit // DELETE
    width = back + limit // INSERT + 2
    rest = np.full((n + 1, width + 1), np.inf)
    steps = np.arange(width) * INSERT
    for i in range(n, -1, -1):
        j = i - back + np.arange(width)
        if i == n:
            best = np.where((j >= 0) & ((j - system) % 2 == 0) & (j != system), 0.0, np.inf)
            if not system:
                best[j == 0] = 0.0
        else:
            best = np.full(width, np.inf)
            best[1:] = rest[i + 1, : width - 1] + DELETE
            role, fault = turns[2 * i], turns[2 * i + 1]
            if fault != "x":
                place = (j - system) % 2
                change = np.where(place == 0, role != "u", role != "a") * float(REROLE)
                if system:
                    change[j == 0] = 0.0 if role == "s" else np.inf
                best = np.minimum(best, rest[i + 1, :width] + change + (CUT_OFF if fault == "t" else 0))
        best[j < 0] = np.inf
        fixed = best[j == 0].copy()
        best = np.minimum.accumulate((best + steps)[::-1])[::-1] - steps  # insert any number of turns
        if system:
            best[j == 0] = fixed  # a system turn can't be made up
        best[j < 0] = np.inf
        rest[i, :width] = best
    cost = rest[0, back]
    if cost > limit:
        return None

    audit, i, k, left = [], 0, back, cost
    while i < n or left:
        j = i + k - back
        if i < n and k and rest[i + 1, k - 1] + DELETE == left:
            audit.append("D")
            i, k, left = i + 1, k - 1, left - DELETE
        elif rest[i, k + 1] + INSERT == left and not (system and j == 0):
            audit.append("I")
            k, left = k + 1, left - INSERT
        else:
            kept = turns[2 * i] == _target(j, system)
            audit.append("K" if kept else "R")
            left -= (0 if kept else REROLE) + (CUT_OFF if turns[2 * i + 1] == "t" else 0)
            i += 1
    return int(cost), "".join(audit)


@lru_cache(100_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """(cost, audit): the cheapest edits, by initials; of equally cheap ones the first in ASCII order."""
    limit = 8
    while True:
        found = [r for system in (False, True) if (r := _align(turns, system, limit))]
        if found:
            return min(found)
        limit *= 2


def apply_repair(audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    system = (len(audit) - audit.count("D")) % 2 == 1
    repaired, i = [], 0
    for edit in audit:
        role = _target(len(repaired), system)
        if edit == "I":
            repaired.append({"role": ROLES[role], "text": ""})
            continue
        if edit != "D":
            repaired.append({"role": ROLES[role] if edit == "R" else roles[i], "text": texts[i]})
        i += 1
    return repaired


def repair_one(turns: pd.DataFrame) -> tuple:
    """The row of one conversation, whose turns are given in order."""
    roles, texts = turns["role"].tolist(), turns["text"].tolist()
    seen, codes, counts = set(), [], {"b": 0, "d": 0, "t": 0}
    for role, text in zip(roles, texts):
        end = text.rstrip(SPACE)[-1:]
        fault = "b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        codes.append((role[:1] if role[:1] in ("s", "u", "a") else "-") + ("x" if fault in ("b", "d") and fault else fault or "."))
    initials = [c[0] for c in codes]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = turns["turn"].dropna()
    gaps = int(numbers.max()) - int(numbers.min()) + 1 - numbers.nunique() if len(numbers) else 0
    cost, audit = cheapest_repair("".join(codes))
    return (int(turns["conv_id"].iloc[0]), len(turns), gaps, counts["b"], counts["d"], counts["t"], illegal, cost, audit,
            apply_repair(audit, roles, texts))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are taken by number, those without
    one first, then by role and text. Each turn's first fault counts: blank, duplicate (same role and text
    seen before) or truncated (no final `.`, `!` or `?`). `gaps` counts missing turn numbers and `illegal`
    neighbours whose roles may not follow each other. Deleting costs 2 and must happen to blank and duplicate
    turns, changing a role 1, inserting an empty turn 5, leaving a truncated turn in place 5. A null role or
    text counts as one space; rows without conv_id are left out.

    A conversation is repaired as a whole, so it must fit into a task's memory. A task holds one at a time.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, parts = [n.split()[0] for n in REPAIRED.split(", ")], []
        for batch in batches:
            batch["turn"] = batch["turn"].astype("Int64")
            if not len(batch):
                continue
            starts = np.flatnonzero(batch["conv_id"].to_numpy()[1:] != batch["conv_id"].to_numpy()[:-1]) + 1
            pieces = [batch.iloc[a:b] for a, b in zip([0, *starts], [*starts, len(batch)])]
            done = []
            for piece in pieces:
                if parts and parts[0]["conv_id"].iloc[0] != piece["conv_id"].iloc[0]:
                    done.append(repair_one(pd.concat(parts)))
                    parts = []
                parts.append(piece)
            yield pd.DataFrame(done, columns=names)
        if parts:
            yield pd.DataFrame([repair_one(pd.concat(parts))], columns=names)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInPandas(repair, REPAIRED)
