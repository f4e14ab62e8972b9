"""Repairs the order of turns in conversations by the cheapest edits, found by aligning them to what is allowed.

A conversation may open with a system turn; then user and assistant take turns, the assistant last, or nothing is
left. For each length such an order can have, the turns are aligned to it with four edits: keep a turn, give it
another role, delete it, or insert an empty one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits, and of a turn that stays although its text breaks off.
RENAME, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
#: What a turn's text can be at fault for; blank and repeated turns must go.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_FAR = 2 ** 30
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


@dataclass(frozen=True)
class Table:
    """Costs of aligning the turns from each one on to the last ``r`` roles of an order, for ``r`` from ``low`` in its band."""

    low: list[int]
    rows: list[np.ndarray]

    def at(self, turn: int, r: int) -> int:
        i = r - self.low[turn]
        return int(self.rows[turn][i]) if 0 <= i < len(self.rows[turn]) else _FAR


def _incumbent(initials: str, faults: tuple[int, ...]) -> int:
    """The cost of one valid repair, found in one pass: rename what is out of turn and insert a last answer if one is missing."""
    cost, r = 0, 0
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in (BLANK, DUPLICATE):
            cost += DELETE
        else:
            cost += BROKEN_OFF * (fault == TRUNCATED) + RENAME * (initial != "ua"[r % 2 == 0])
            r += 1
    return cost + INSERT * (r % 2)


def _aligned(initials: str, faults: tuple[int, ...], bound: int) -> tuple[Table, Table]:
    """Costs of all alignments that can cost ``bound`` or less, for orders without a system turn and with one first.

    The orders of all lengths end alike, so counted from the end one table serves them all. Ukkonen's band: a
    cell whose turns and roles left differ by more insertions or deletions than ``bound`` pays for is left out.
    """
    n = len(initials)
    forced = sum(f in (BLANK, DUPLICATE) for f in faults)
    spare = bound - DELETE * forced
    left, plain, opened = 0, Table([0] * (n + 1), [None] * (n + 1)), Table([0] * (n + 1), [None] * (n + 1))
    for i in range(n, -1, -1):
        must_go = i < n and faults[i] in (BLANK, DUPLICATE)
        left += i < n and not must_go
        # One turn more may go without a cost here: the system turn, which is not among the roles counted.
        low, high = max(0, left - spare // DELETE - 1), left + spare // INSERT
        r = np.arange(low, high + 1)
        cost = np.where(r == 0, 0, _FAR) if i == n else np.full(len(r), _FAR)
        system = np.full(len(r), _FAR)
        if i < n:
            def later(table, shift):
                """The next turn's costs for ``r - shift`` roles."""
                row, out = table.rows[i + 1], np.full(len(r), _FAR)
                at = r - shift - table.low[i + 1]
                inside = (at >= 0) & (at < len(row))
                out[inside] = row[at[inside]]
                return out

            cost, system = later(plain, 0) + DELETE, later(opened, 0) + DELETE
            if not must_go:
                broken = BROKEN_OFF * (faults[i] == TRUNCATED)
                fits = np.where(r % 2 == 1, initials[i] == "a", initials[i] == "u")
                cost = np.minimum(cost, later(plain, 1) + broken + np.where(fits, 0, RENAME))
                if initials[i] == "s":  # the roles after the system turn: at least one question and answer
                    system = np.where((r > 0) & (r % 2 == 0), np.minimum(system, later(plain, 0) + broken), system)
        # An insertion leaves one role less to align; running minima allow any number of them.
        cost = np.minimum.accumulate(cost - INSERT * r) + INSERT * r
        for table, row in ((plain, cost), (opened, system)):
            table.low[i], table.rows[i] = low, np.minimum(row, _FAR)
    return plain, opened


def _backtrace(initials: str, faults: tuple[int, ...], plain: Table, opened: Table, r: int, system: bool) -> str:
    """The cheapest edits for one order, by initials, the least in ASCII order where several cost the same."""
    out, i, n = [], 0, len(initials)
    while i < n or r or system:
        table = opened if system else plain
        cost = table.at(i, r)
        usable = i < n and faults[i] not in (BLANK, DUPLICATE)
        broken = BROKEN_OFF * (usable and faults[i] == TRUNCATED)
        if i < n and table.at(i + 1, r) + DELETE == cost:
            out.append("D")
            i += 1
        elif system:
            out.append("K")
            i, system = i + 1, False
        elif r and plain.at(i, r - 1) + INSERT == cost:
            out.append("I")
            r -= 1
        else:
            out.append("K" if usable and initials[i] == "ua"[r % 2] and plain.at(i + 1, r - 1) + broken == cost else "R")
            i, r = i + 1, r - 1
    return "".join(out)


@lru_cache(maxsize=50_000)
def cheapest_edits(initials: str, faults: tuple[int, ...]) -> tuple[int, str]:
    """The least cost of a repair and its edits: K(eep), R(ename), D(elete), I(nsert), in order.

    ``initials`` are the roles' first letters (a space for none). Of repairs that cost the same, over all
    lengths, the one whose edits come first in ASCII order is taken. Memory and time grow with the turns times
    the band, which is as wide as the edits needed.
    """
    plain, opened = _aligned(initials, faults, _incumbent(initials, faults))
    ends = [(int(c), plain.low[0] + k, False) for k, c in enumerate(plain.rows[0]) if (plain.low[0] + k) % 2 == 0]
    ends += [(int(c), opened.low[0] + k, True) for k, c in enumerate(opened.rows[0])]
    least = min(c for c, _, _ in ends)
    return least, min(_backtrace(initials, faults, plain, opened, r, system) for c, r, system in ends if c == least)


def faults_of(turns: list[tuple[str, str]]) -> tuple[int, ...]:
    """Each turn's first fault: a blank text, a role and text that came before, or an end without a full stop."""
    seen, out = set(), []
    for turn in turns:
        last = _LAST.search(turn[1])
        out.append(BLANK if not last else DUPLICATE if turn in seen else SOUND if last[1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return tuple(out)


def repaired(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits. Roles follow from the places: question and answer alternate, ending with an answer."""
    out, at = [], 0
    left = len(edits) - edits.count("D")
    for e in edits:
        if e != "D":
            left -= 1
        if e == "K":
            out.append(turns[at])
        elif e != "D":
            out.append((("assistant", "user")[left % 2], "" if e == "I" else turns[at][1]))
        at += e != "I"
    return out


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with it, the cheapest repair, and the repaired turns.

    Columns: the conversation's id, ``gaps`` (turn numbers missing between its least and greatest), ``blank``, ``duplicate``
    and ``truncated`` (turns by first fault), ``illegal`` (neighbours that may not follow each other), ``cost``,
    ``audit`` (see :func:`cheapest_edits`) and ``repaired``, a list of role and text.

    Turns are taken by number, null first; turns of one number by role and then text, so reruns agree. A null role or
    text counts as one space. A null id is a conversation. An empty table gives an empty result, and other columns are
    left out. A conversation is one row of the shuffle, however many there are of a kind.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    number = F.col(turn).cast("long")
    listed = F.collect_list(F.struct(number.alias("n"), space(role).alias("role"), space(text).alias("text")))
    grouped = turns.groupBy(F.col(conversation).alias("_id")).agg(F.sort_array(listed).alias("turns"))

    def repair(batches):
        for batch in batches:
            rows = []
            for listed in batch.column("turns").to_pylist():
                said = [(t["role"], t["text"]) for t in listed]
                initials, faults = "".join(r[:1] or " " for r, _ in said), faults_of(said)
                cost, audit = cheapest_edits(initials, faults)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                after = [{"role": r, "text": t} for r, t in repaired(said, audit)]
                numbers = {t["n"] for t in listed if t["n"] is not None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                rows.append((gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost, audit, after))
            if rows:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (*[pa.int64()] * 6, pa.string(), turn_list))]
                yield pa.RecordBatch.from_arrays([batch.column("_id"), *columns], names)

    turn_list = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    names = ["_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    kind = turns.schema[conversation].dataType.simpleString()
    found = grouped.mapInArrow(
        repair, f"_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                "repaired array<struct<role: string, text: string>>")
    return found.withColumnRenamed("_id", conversation)
