"""Conversation repair against a search over all edits.  The turns are made up for the test."""

import itertools
import random

from cardlake.llm import queries, turn_repair


def cheapest(turns):
    """Cost and audit of the cheapest way to a valid conversation, from all sequences of edits (few insertions suffice)."""
    best = {"": (0, "")}  # least cost and audit by the roles so far

    def keep(found, roles, cost, audit):
        if roles not in found or (cost, audit) < found[roles]:
            found[roles] = cost, audit

    def inserted(found):
        whole = dict(found)
        for roles, (cost, audit) in found.items():
            for count in (1, 2):
                for more in itertools.product("ua", repeat=count):
                    keep(whole, roles + "".join(more), cost + 5 * count, audit + "I" * count)
        return whole

    def possible(roles):
        rest = roles.removeprefix("s")
        return rest == ("ua" * len(rest))[:len(rest)]

    for role, fault in turns:
        found = {}
        for roles, (cost, audit) in inserted(best).items():
            keep(found, roles, cost + 2, audit + "D")
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                keep(found, roles + role, cost + extra, audit + "K")
                for new in "ua":
                    keep(found, roles + new, cost + extra + 1, audit + "R")
        best = {roles: value for roles, value in found.items() if possible(roles)}
    return min(value for roles, value in inserted(best).items() if possible(roles) and roles != "s" and len(roles.removeprefix("s")) % 2 == 0)


def test_edits_are_the_cheapest_and_first_of_all():
    random.seed(3)
    flags = {None: 0, "blank": turn_repair.MUST_GO, "duplicate": turn_repair.MUST_GO, "truncated": turn_repair.IS_CUT}
    for _ in range(300):
        turns = [(random.choice("suuaax"), random.choice([None, None, None, "blank", "truncated"])) for _ in range(random.randint(0, 9))]
        coded = bytes(turn_repair.STATES.get(role, 0) + flags[fault] for role, fault in turns)
        edits = list(turn_repair.cheapest_edits(coded))
        assert (sum(e[3] for e in edits), "".join(e[0] for e in edits)) == cheapest(turns)


def test_a_long_conversation_is_repaired(spark):
    turns = spark.range(30_000).selectExpr("7 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, if(id = 500, '', '.')) text")
    numbered = turn_repair.numbered_turns(turns)
    row = turn_repair.repair_report(numbered, turn_repair.edits(numbered)).first()
    assert (row.truncated, row.illegal, row.cost) == (1, 0, 4) and row.audit == "K" * 499 + "DD" + "K" * 29_499


def test_faults_and_repaired_turns(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", " \t\n"), (1, 5, "assistant", "Hello. \n"),
             (2, None, "user", "Why?"), (2, None, None, "So."), (None, 3, "user", None), (4, 2, "assistant", "cut off"), (5, 0, "user", "One."), (5, 1, "user", "Two.")]
    table = spark.createDataFrame([(*t, "x", 0) for t in turns], "conv_id long, turn int, role string, text string, step string, place int")
    numbered = turn_repair.numbered_turns(table)
    made = turn_repair.edits(numbered)
    report = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(numbered, made).collect()}
    assert report == {1: (2, 1, 1, 0, 2, 4, "KKDDK"), 2: (0, 0, 0, 0, 1, 2, "RR"), None: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 1, 0, 2, "D"), 5: (0, 0, 0, 0, 1, 1, "KR")}
    left = [(r.conv_id, r.role, r.text) for r in turn_repair.repaired_turns(numbered, made).orderBy("conv_id", "step").collect()]
    assert left == [(1, "system", "Be kind."), (1, "user", "Hi!"), (1, "assistant", "Hello. \n"), (2, "user", "So."), (2, "assistant", "Why?"), (5, "user", "One."), (5, "assistant", "Two.")]
    whole = queries.repaired_conversations(table, spark.createDataFrame([(9,), (5,), (5,)], "conv_id long"))
    empty, some = sorted(map(tuple, whole.collect()), reverse=True)
    assert empty == (9, 0, 0, 0, 0, 0, 0, "", "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855") and some[:8] == (5, 0, 0, 0, 0, 1, 1, "KR")
    assert queries.repaired_conversations(table.limit(0), table.limit(0).select("conv_id")).count() == 0
