"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from shelfwise.llm.conversation_repair import STRETCH, cheapest_edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_cheapest(turns: str) -> tuple[int, str]:
    """Uniform-cost search over whole edit strings, without states or bounds."""
    queue = [(0, "", 0, "")]
    done = set()
    while True:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, letters
        key = (at, roles[:1] == "s", len(roles) > 1, roles[-1:])
        if key in done or len(letters) > 2 * len(turns) + 3:
            continue
        done.add(key)
        options = [("I", 3, at, r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            options.append(("D", 4, at + 1, ""))
            if turn != "x":
                extra = 3 * turn.isupper()
                options += [("K", extra, at + 1, turn.lower())] + [("R", 3 + extra, at + 1, r) for r in "ua"]
        for letter, price, then, role in options:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, letters + letter, then, roles + role))


def test_edits_equal_a_plain_search():
    draw = random.Random(3)
    for length in [*range(9)] * 40 + [STRETCH - 1, STRETCH, STRETCH + 1, 3 * STRETCH] * 5:
        turns = "".join(draw.choices("suaSUAOx-", [1, 6, 6, 1, 1, 1, 1, 1, 1], k=length))
        assert cheapest_edits(turns) == plain_cheapest(turns), turns


def test_long_conversation_is_searched_in_stretches():
    cost, letters = cheapest_edits("s" + "uax" * 5000 + "u")
    assert cost == 4 * 5000 + 3 and letters == "K" + "KKD" * 5000 + "KI"


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "and then"),
        (3, None, None, None), (3, None, "user", " \n"),
        (4, 5, "tool", "A."), (4, 6, "tool", "B" * 1_000_000 + "."),
        (None, 1, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    assert len(found) == 5
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2][1:8] == (2, 0, 1, 1, 1, 7, "KDK")
    assert [m["text"] for m in found[2]["repaired"]] == ["One.", "and then"]
    assert found[3][1:8] == (0, 2, 0, 0, 1, 8, "DD") and found[3]["repaired"] == []
    assert found[4]["audit"] == "RR" and [m["role"] for m in found[4]["repaired"]] == ["user", "assistant"]
    assert len(found[4]["repaired"][1]["text"]) == 1_000_001
    assert found[None]["audit"] == "IK" and found[None]["repaired"][0] == ("user", "")


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
