"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

import heapq
import itertools
import random
import re
from hashlib import sha256

import pytest

from rarefield.llm.conversations import (
    cheapest_edits,
    conversation_digests,
    repair_conversations,
)

SOUND = re.compile(r"(s?(ua)+)?")
BEGINNING = re.compile(r"s?(ua)*u?")


def search(codes: str) -> str:
    """Edit letters found by trying every edit in order of cost and letters."""
    ways = [(0, "", 0, "")]
    while True:
        cost, audit, turn, roles = heapq.heappop(ways)
        if turn == len(codes) and SOUND.fullmatch(roles):
            return audit
        more = [(2, "I", turn, role) for role in "ua"]
        if turn < len(codes):
            code = codes[turn]
            more.append((3, "D", turn + 1, ""))
            if code != "x":
                more.append((code.isupper(), "K", turn + 1, code.lower()))
                more += [(2 + code.isupper(), "R", turn + 1, role) for role in "ua"]
        for price, edit, after, role in more:
            if BEGINNING.fullmatch(roles + role):
                heapq.heappush(ways, (cost + price, audit + edit, after, roles + role))


def test_edits_equal_exhaustive_search():
    draw = random.Random(5)
    short = ["".join(c) for n in range(4) for c in itertools.product("suaoxSA", repeat=n)]
    longer = ["".join(draw.choices("suaoxSUAO", k=n)) for n in (4, 5, 6) for _ in range(60)]
    for codes in short + longer:
        assert "".join(cheapest_edits(codes)) == search(codes), codes


def test_long_conversation():
    edits = cheapest_edits("sua" + "uauax" * 3000 + "u")
    assert "".join(edits) == "KKK" + "KKKKD" * 3000 + "KI"


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "user", "Hello."),
        (1, 1, "assistant", "Yes?"),
        (1, 1, "assistant", "Yes?"),
        (2, None, "system", "Be kind."),
        (2, 3, "assistant", " \n"),
        (2, 7, "user", "and then"),
        (None, 1, None, None),
        (4, 1, "tool", "Done."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, out = repair_conversations(turns)
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_digests(out).collect()}
    return {r["conv_id"]: r for r in report.collect()}, out.collect(), digests


def test_faults_and_audits(repaired):
    report, _, _ = repaired
    values = {k: tuple(r)[1:] for k, r in report.items()}
    assert values == {
        1: (0, 0, 1, 0, 1, 3, "KKD"),
        2: (3, 1, 0, 1, 1, 6, "KDKI"),
        None: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 3, "D"),
    }


def test_repaired_turns_and_digests(repaired):
    _, rows, digests = repaired
    lines = {}
    for r in sorted(rows, key=lambda r: (r["conv_id"], r["step"])):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines == {
        1: ["user:Hello.", "assistant:Yes?"],
        2: ["system:Be kind.", "user:and then", "assistant:"],
    }
    assert digests == {k: sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report, out = repair_conversations(turns)
    assert report.count() == out.count() == conversation_digests(out).count() == 0
