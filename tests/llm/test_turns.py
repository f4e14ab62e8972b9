"""Conversation repair against all alignments of small conversations, which are made up for the tests."""

import random
from functools import lru_cache

from panelmart.llm.turns import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, repair_conversations

ROWS = "conv_id long, turn int, role string, text string, cost string"


def every_alignment(initials, faults):
    """The least (cost, edits) over all orders of up to two more pairs than there are turns."""
    n, best = len(initials), None
    for order in [""] + [s + "ua" * k for k in range(1, n + 3) for s in ("", "s")]:
        @lru_cache(None)
        def least(i, j):
            if i == n and j == len(order):
                return 0, ""
            found = []
            if i < n:
                found.append((4, "D", least(i + 1, j)))
            if j < len(order) and order[j] != "s":
                found.append((3, "I", least(i, j + 1)))
            if i < n and j < len(order) and faults[i] not in (BLANK, DUPLICATE):
                broken = 3 * (faults[i] == TRUNCATED)
                if initials[i] == order[j]:
                    found.append((broken, "K", least(i + 1, j + 1)))
                if order[j] != "s":
                    found.append((broken + 3, "R", least(i + 1, j + 1)))
            return min(((cost + rest[0], edit + rest[1]) for cost, edit, rest in found), default=(10 ** 9, ""))

        best = min(best or (10 ** 9, ""), least(0, 0))
    return best


def test_cheapest_edits_equal_the_best_of_all_alignments():
    rng = random.Random(1)
    for _ in range(1500):
        n = rng.randint(0, 9)
        initials = "".join(rng.choice("uauaust ") for _ in range(n))
        faults = tuple(rng.choice((SOUND, SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED, TRUNCATED)) for _ in range(n))
        assert cheapest_edits(initials, faults) == every_alignment(initials, faults), (initials, faults)


def test_a_conversation_of_thousands_of_turns():
    rng = random.Random(3)
    initials = "".join(rng.choice("ua") for _ in range(2000))
    cost, edits = cheapest_edits(initials, (SOUND,) * 2000)
    assert cost == 3 * (edits.count("R") + edits.count("I")) + 4 * edits.count("D") and 0 < cost <= 3001


def test_repair_reports_faults_and_returns_the_repaired_turns(spark):
    turns = spark.createDataFrame([
        (1, 1, "system", "Be kind.", "x"), (1, 2, "user", "Hello?", "x"), (1, 2, "user", "Hello?", "x"), (1, 5, "assistant", "Good day", "x"),
        (2, None, None, None, "x"), (2, 3, "user", "Are you there?", "x"),
        (None, None, "user", "No number.", "x"), (None, None, "assistant", "None needed.", "x"),
        (4, 1, "user", " \t", "x"),
    ], ROWS)
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    said = lambda r: [tuple(t) for t in r.repaired]
    assert tuple(got[1])[1:-1] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert said(got[1]) == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Good day")]
    assert tuple(got[2])[1:-1] == (0, 1, 0, 0, 1, 7, "DKI") and said(got[2])[-1] == ("assistant", "")
    # Turns without a number are taken by role.
    assert tuple(got[None])[1:-1] == (0, 0, 0, 0, 0, 6, "IKKI") and said(got[None])[1] == ("assistant", "None needed.")
    assert got[4].audit == "D" and said(got[4]) == []
    assert repair_conversations(turns.limit(0)).collect() == []
