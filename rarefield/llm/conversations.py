"""Repair of the turn structure of conversations.

A sound conversation is empty, or has an optional system turn followed by user
and assistant turns in alternation, ending with the assistant.  The cheapest
edits that lead there are found for each conversation:

=========  ====  =========================================================
edit       cost
=========  ====  =========================================================
K keep     0     the turn stays as it is
R rerole   2     the turn becomes the user's or the assistant's
D delete   3     the only edit for blank and repeated turns
I insert   2     a turn without text, the user's or the assistant's
=========  ====  =========================================================

A truncated turn that stays costs 1 more.  Of equally cheap repairs the one
whose edit letters, in order, come first in ASCII wins.

The search is Hirschberg's: costs run forward from the start and backward from
the end to the middle turn, one number for each of the four states that a
conversation can be in.  The best state at the middle cuts the conversation into
two that are solved in the same way, so memory stays linear in the turns.
Only one letter per turn takes part; the texts stay in Spark's tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rarefield.session import stable

_VISIBLE = r"[^\x20\x09-\x0D]"
#: A text whose last visible character ends no sentence.
_CUT_SHORT = r"(?s)[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"

# States: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NONE = float("inf")
#: The turn that comes next in each state, unless it is the system's.
_TURN = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_KEPT = {
    "s": {_START: _SYSTEM},
    "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
    "a": {_USER: _ASSISTANT},
}
#: Cost of the insertions that complete a conversation, by state.
_TAILS = (0, 4, 2, 0)


@lru_cache(maxsize=None)
def _steps(code: str) -> list[tuple[int, int, int, str]]:
    """(state, next state, cost, letters) of all ways to take one turn.

    ``code`` is the initial of the role, a capital if the turn is truncated, or
    ``x`` if it must go.  Insertions come right before the turn they precede.
    """
    out = []
    for state in range(4):
        at, letters = state, ""
        for inserted in (0, 2, 4):
            out.append((state, at, inserted + 3, letters + "D"))
            if code != "x":
                extra = inserted + code.isupper()
                kept = _KEPT.get(code.lower(), {}).get(at)
                if kept is not None:
                    out.append((state, kept, extra, letters + "K"))
                out.append((state, _TURN[at], extra + 2, letters + "R"))
            at, letters = _TURN[at], letters + "I"
    return out


def _forward(codes: str, start: int) -> list[tuple[float, int]]:
    """(cost, rank) of reaching each state after ``codes``.

    The rank orders the states by the letters of their best way.  Ways over the
    same turns are never the beginning of one another, so the order of two ways
    holds whatever follows.
    """
    at = [(0.0 if state == start else _NONE, 0) for state in range(4)]
    for code in codes:
        best = [(_NONE, 0, "")] * 4
        for state, after, cost, letters in _steps(code):
            way = (at[state][0] + cost, at[state][1], letters)
            if way < best[after]:
                best[after] = way
        order = sorted(way[1:] for way in best)
        at = [(way[0], order.index(way[1:])) for way in best]
    return at


def _backward(codes: str, tails: tuple[float, ...]) -> list[float]:
    """Cost of ``codes`` and what follows them, from each state."""
    left = list(tails)
    for code in reversed(codes):
        costs = [_NONE] * 4
        for state, after, cost, _ in _steps(code):
            costs[state] = min(costs[state], cost + left[after])
        left = costs
    return left


def _solve(codes: str, start: int, tails: tuple[float, ...]) -> tuple[list[str], int]:
    """Letters for every turn from ``start``, and the state they lead to."""
    if len(codes) == 1:
        cost, letters, after = min(
            (cost + tails[after], letters, after)
            for state, after, cost, letters in _steps(codes)
            if state == start
        )
        return [letters], after
    middle = len(codes) // 2
    onward = _backward(codes[middle:], tails)
    reached = _forward(codes[:middle], start)
    crossing = min(range(4), key=lambda q: (reached[q][0] + onward[q], reached[q][1]))
    only = tuple(0.0 if state == crossing else _NONE for state in range(4))
    first, _ = _part(codes[:middle], start, only)
    second, after = _part(codes[middle:], crossing, tails)
    return first + second, after


_solve_short = lru_cache(maxsize=100_000)(_solve)


def _part(codes: str, start: int, tails: tuple[float, ...]) -> tuple[list[str], int]:
    return (_solve_short if len(codes) <= 16 else _solve)(codes, start, tails)


def cheapest_edits(codes: str) -> list[str]:
    """Edit letters for each turn; the last entry holds insertions at the end."""
    if not codes:
        return [""]
    letters, state = _part(codes, _START, _TAILS)
    return [*letters, "I" * (_TAILS[state] // 2)]


def _roles(codes: str, letters: list[str]) -> Iterator[tuple[int, str | None]]:
    """(turn, new role) of every turn of the repaired conversation, in order."""
    state = _START
    for turn, edits in enumerate(letters):
        for edit in edits:
            if edit == "D":
                continue
            if edit == "K":
                state = _KEPT[codes[turn].lower()][state]
                yield turn, None
            else:
                state = _TURN[state]
                yield turn, "user" if state == _USER else "assistant"


_EDIT = T.StructType().add("turn", T.IntegerType()).add("edit", "string").add("role", "string")
_REPAIR = (
    T.StructType().add("audit", "string").add("cost", T.LongType()).add("edits", T.ArrayType(_EDIT))
)


@F.arrow_udf(_REPAIR)
def _repairs(codes: pa.Array) -> pa.Array:
    out = []
    for code in codes.to_pylist():
        letters = cheapest_edits(code)
        audit = "".join(letters)
        cost = 2 * audit.count("R") + 3 * audit.count("D") + 2 * audit.count("I")
        cost += sum(c.isupper() and edits[-1] != "D" for c, edits in zip(code, letters))
        made = zip(audit.replace("D", ""), _roles(code, letters))
        edits = [{"turn": turn, "edit": edit, "role": role} for edit, (turn, role) in made]
        out.append({"audit": audit, "cost": cost, "edits": edits})
    return pa.array(out, to_arrow_type(_REPAIR))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with ``place``, which rises within a conversation.

    A null role or text counts as one space.  Turns without a number come first,
    and equal numbers go by role and text.  A long conversation may spread over
    several tasks.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    return stable(
        rows.repartitionByRange("conv_id", "turn", "role")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id())
    )


def turn_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, turn, place, initial, fault) of ordered turns.

    ``fault`` is the first that holds: blank (nothing visible), duplicate (role
    and text came before), truncated (the last visible character ends no
    sentence), or null.
    """
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("place")
    marks = ordered.select(
        "conv_id",
        "turn",
        "place",
        "role",
        F.sha2("text", 256).alias("digest"),
        F.col("text").rlike(_VISIBLE).alias("visible"),
        F.col("text").rlike(_CUT_SHORT).alias("cut_short"),
    ).withColumn("again", F.row_number().over(same) > 1)
    fault = (
        F.when(~F.col("visible"), "blank")
        .when(F.col("again"), "duplicate")
        .when(F.col("cut_short"), "truncated")
    )
    return marks.select(
        "conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations: (one row per conversation, one row per repaired turn).

    The first table has conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (turns that may not follow the one before), cost and audit
    (the edit letters).  The second has conv_id, step (from 0), edit, role and
    text.  A null conv_id is a conversation of its own.  Per turn, one task holds
    a few bytes of a conversation, as its audit does, and never its texts.
    """
    ordered = ordered_turns(turns)
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known)
    )

    def faults(name: str) -> F.Column:
        return F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)

    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = stable(
        turn_faults(ordered)
        .withColumn("code", code)
        .groupBy("conv_id")
        .agg(
            F.coalesce(numbers, F.lit(0)).alias("gaps"),
            faults("blank"),
            faults("duplicate"),
            faults("truncated"),
            F.array_sort(F.collect_list(F.struct("place", "code", "initial"))).alias("turns"),
        )
        .withColumn("repair", _repairs(F.array_join("turns.code", "")))
    )
    initials = F.col("turns.initial")
    following = F.slice(initials, F.lit(2), F.size(initials))
    pairs = F.zip_with(initials, following, lambda a, b: F.concat(a, b))
    illegal = F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))  # the last pair is null
    report = found.select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        F.size(illegal).cast("long").alias("illegal"),
        "repair.cost",
        "repair.audit",
    )

    steps = found.select(
        "conv_id", "turns", F.posexplode("repair.edits").alias("step", "made")
    ).select("conv_id", "step", "made.*", F.get("turns.place", F.col("made.turn")).alias("place"))
    columns = ["conv_id", "step", "edit", "role", "text"]
    stored = ordered.select("place", F.col("role").alias("old"), "text")
    kept = steps.where(F.col("edit") != "I").join(stored, "place")
    inserted = steps.where(F.col("edit") == "I").withColumn("text", F.lit(""))
    repaired = kept.withColumn("role", F.coalesce("role", "old")).select(columns)
    return report, repaired.unionByName(inserted.select(columns))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of the ``role:text`` lines of each conversation.

    The lines stream through the digest in order, so a long conversation is never
    held in memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, step, line in zip(batch["conv_id"], batch["step"], batch["line"]):
                if step == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "repaired_sha256"])

    line = F.concat_ws(":", "role", "text").alias("line")
    key = repaired.schema["conv_id"].dataType.simpleString()
    return (
        repaired.select(F.col("conv_id").cast("string"), "step", line)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInPandas(digest, "conv_id string, repaired_sha256 string")
        .withColumn("conv_id", F.col("conv_id").cast(key))
    )
