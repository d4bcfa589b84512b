"""Conversation repair against a search through all edits, on turns made up for these tests."""

import heapq
import itertools
import random
import re

from cabflow.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def searched_repair(codes):
    """Cheapest (cost, audit) by trying all edits in order of cost."""
    n = len(codes) // 2
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, made = heapq.heappop(queue)
        if i == n and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        state = (i, made[:1] == "s", len(made) == 0, made[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", made):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", i, made + role))
        if i < n:
            role, fault = codes[2 * i : 2 * i + 2]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, made))
            if fault != "x":
                extra = 5 * (fault == "t")
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, made + role))
                for new in "ua":
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, made + new))


def test_alignment_equals_a_search_through_all_edits():
    rng = random.Random(8)
    short = ["".join(c) for n in range(4) for c in itertools.product([r + f for r in "sua-" for f in ".xt"], repeat=n)]
    longer = ["".join(rng.choice("ssuuuaaa-") + rng.choice("....xt") for _ in range(rng.randrange(4, 14))) for _ in range(400)]
    for codes in short + longer:
        assert turns.cheapest_repair(codes) == searched_repair(codes), codes


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", "cut off"), (2, 4, "assistant", "Done!"),
        (3, 5, None, None), (3, None, "user", " \n"),
        (4, 1, "user", "Same."), (4, 2, "assistant", "Yes."), (4, 3, "user", "Same."), (4, 3, "assistant", "Yes."),
        (None, 1, "user", "Lost."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = {r.conv_id: r for r in turns.repair_conversations(table).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert tuple(got[1])[1:9] == (3, 0, 0, 0, 0, 0, 0, "KKK")
    # "cut off" sorts after "Done!"
    assert tuple(got[2])[1:9] == (4, 2, 0, 0, 1, 2, 4, "DKKD")
    assert [tuple(t) for t in got[2].repaired] == [("user", "Two."), ("assistant", "Done!")]
    assert tuple(got[3])[1:] == (2, 0, 2, 0, 0, 1, 4, "DD", [])
    assert got[4].duplicate == 2 and got[4].audit == "KKDD"
    assert turns.repair_conversations(table.where("false")).count() == 0


def test_a_long_conversation_in_one_piece(spark):
    long = spark.range(3000).selectExpr("7 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Text ', id, IF(id = 9, '', '.')) AS text")
    row = turns.repair_conversations(long).first()
    assert (row.n_turns, row.truncated, row.cost) == (3000, 1, 4) and len(row.repaired) == 2998
