"""Repairing the order of roles in conversations with the cheapest edits.

A conversation should be empty or consist of exchanges, each a user turn and an
assistant turn, after at most one system turn. Its repair is a lightest
derivation in a weighted hypergraph, found with Knuth's generalisation of
shortest paths: an item says that the first turns are dealt with and which
role came last, and a deduction combines it with the next turn, or with an inserted one.
Weights are pairs of cost and audit, the letters of the edits so far. An edit
only adds to both, so items come off the agenda in the order of their final
weights, and the search ends when the goal is final.

Turns are cut into segments of bounded size before that, so a conversation with
very many turns isn't repaired by one task. Every segment is solved for each role that
can come before it, and the segments' solutions are then derived into one repair in
the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.common import SPACES, durable, sha256_hex

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# The initial that came last, "" before the first turn that stays, and the initials that may follow it.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
SEGMENT_REPAIRS = "array<struct<first:string,last:string,cost:long,audit:string>>"
WHOLE_REPAIR = "cost long, audit string, edits array<struct<segment:long,at:long,role:string>>"

Weight = tuple[int, str]
Deductions = Iterable[tuple[Weight, Hashable]]


def lightest_derivations(axiom: Hashable, deduce: Callable[[Hashable], Deductions],
                         goals: set) -> dict[Hashable, tuple[Weight, Hashable]]:
    """Derive items until all ``goals`` are final or nothing follows any more: each item's lightest weight and the item it was derived from.

    ``deduce`` names what follows from an item and what that adds to its cost and
    audit. Two audits of one item and of equal cost never begin with each other,
    because one would hold further edits; so their order stays when both grow.
    """
    agenda, final, missing = [((0, ""), 0, axiom, None)], {}, set(goals)
    pushed = 0
    while agenda:
        (cost, audit), _, item, before = heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, audit), before
        missing.discard(item)
        if not missing:
            break
        for (more, letters), conclusion in deduce(item):
            if conclusion not in final:
                pushed += 1
                heappush(agenda, ((cost + more, audit + letters), pushed, conclusion, item))
    return final


def _next_role(last: str) -> str:
    return FOLLOWERS[last][-1]


@lru_cache(maxsize=100_000)
def segment_repairs(initials: str, faults: str) -> tuple[tuple[str, str, int, str], ...]:
    """The lightest repairs of a segment: initial before it, last initial, cost and audit.

    ``initials`` has one letter per turn. ``faults`` has ``b`` or ``d`` for a blank or
    duplicate turn, which must go, ``t`` for a truncated one and a dot for any other.
    """
    turns = len(initials)

    def deduce(item: tuple[int, str]) -> Deductions:
        done, last = item
        wanted = _next_role(last)
        yield (INSERT_COST, INSERT), (done, wanted)
        if done < turns:
            yield (DELETE_COST, DELETE), (done + 1, last)
            if faults[done] not in "bd":
                extra = TRUNCATED_COST if faults[done] == "t" else 0
                yield (REROLE_COST + extra, REROLE), (done + 1, wanted)
                if initials[done] in FOLLOWERS[last]:
                    yield (extra, KEEP), (done + 1, initials[done])

    repairs, ends = [], [(turns, last) for last in FOLLOWERS]
    for first in FOLLOWERS:
        final = lightest_derivations((0, first), deduce, set(ends))
        repairs += [(first, end[1], *final[end][0]) for end in ends if end in final]
    return tuple(repairs)


def whole_repair(segments: list[list[tuple[str, str, int, str]]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost and audit of a conversation's repair, and for each segment the initial before it and its audit."""
    def deduce(item: tuple[int, str]) -> Deductions:
        done, last = item
        if done == len(segments):
            if last in COMPLETE:
                yield (0, ""), "goal"
        else:
            for first, end, cost, audit in segments[done]:
                if first == last:
                    yield (cost, audit), (done + 1, end)

    final = lightest_derivations((0, ""), deduce, {"goal"})
    (cost, audit), item = final["goal"]
    parts = []
    while item[0]:
        before = final[item][1]
        parts.append((before[1], final[item][0][1][len(final[before][0][1]):]))
        item = before
    return cost, audit, parts[::-1]


def edited_turns(before: str, initials: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that an audit leaves: position in the segment, null if inserted, and new role, null if kept."""
    turns, place, last = [], 0, before
    for letter in audit:
        if letter in (REROLE, INSERT):
            last = _next_role(last)
            turns.append((None if letter == INSERT else place, ROLES[last]))
        elif letter == KEEP:
            last = initials[place]
            turns.append((place, None))
        place += letter != INSERT
    return turns


def _repairs(initials: pd.Series, faults: pd.Series) -> pd.Series:
    names = ("first", "last", "cost", "audit")
    return pd.Series([[dict(zip(names, repair)) for repair in segment_repairs(*codes)] for codes in zip(initials, faults)])


def _whole_repairs(segments: pd.Series) -> pd.DataFrame:
    rows = []
    for found in segments:
        cost, audit, parts = whole_repair([[(r["first"], r["last"], r["cost"], r["audit"]) for r in segment["repairs"]]
                                           for segment in found])
        rows.append((cost, audit, [
            {"segment": segment["segment"], "at": None if place is None else segment["segment"] + place, "role": role}
            for segment, (before, letters) in zip(found, parts)
            for place, role in edited_turns(before, segment["initials"], letters)]))
    return pd.DataFrame(rows, columns=["cost", "audit", "edits"])


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns, dealt to tasks by ranges of their order and numbered along it (``at``)."""
    filled = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" "))
    same = F.sha2(F.concat_ws(":", F.to_json(F.struct("conv_id", "role")), "text"), 256)
    order = ["conv_id", "turn", "same"]
    return durable(conversations.select("conv_id", F.col("turn").cast("long"), filled("role").alias("role"),
                                        filled("text").alias("text")).withColumn("same", F.unhex(same))
                   .repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()))


def _segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Every conversation in segments, named by their first turn's number, with the turns' initials and faults."""
    body, initial = F.btrim("text", F.lit(SPACES)), F.substring("role", 1, 1)
    first = turns.groupBy("same").agg(F.min("at").alias("first_at"))
    fault = F.when(F.col("blank"), "b").when(F.col("at") != F.col("first_at"), "d").when(~F.col("ended"), "t").otherwise(".")
    coded = turns.select("conv_id", "turn", "at", "same", (body == "").alias("blank"),
                         F.when(initial.isin(*ROLES), initial).otherwise("x").alias("initial"),
                         F.substring(body, -1, 1).isin(".", "!", "?").alias("ended")) \
        .join(first, "same").withColumn("fault", fault)
    count = lambda letter: F.count_if(F.col("fault") == letter)
    letters = lambda field: F.array_join(F.col("codes")[field], "")
    return coded.groupBy("conv_id", F.floor(F.col("at") / segment_turns)) \
        .agg(F.min("at").alias("segment"), F.sort_array(F.collect_list(F.struct("at", "initial", "fault"))).alias("codes"),
             F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"),
             count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated")) \
        .withColumns({"initials": letters("initial"), "faults": letters("fault")}).drop("codes")


def repair_conversations(conversations: DataFrame, segment_turns: int = 1_000) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Keeping a turn is free, another role costs 2, leaving the turn out 3, and a
    new empty turn 2; a truncated turn that stays adds 1. Blank turns and repeats of an
    earlier turn must go. Of the cheapest repairs, the one whose audit comes first in
    the alphabet is taken.

    Returns two tables. The first has one row per conversation: ``conv_id``;
    ``gaps``, the turn numbers missing between the lowest and the highest;
    ``blank``, ``duplicate`` and ``truncated``, the turns whose first fault this is;
    ``illegal``, the neighbouring turns whose roles may not follow each other; and the repair's
    ``cost`` and ``audit``. The second has the repaired turns: ``conversation``
    (a number that the first table has too), ``place``, ``role`` and ``text``.

    Rows are ordered by turn, nulls first; order among equal turn numbers is fixed but
    arbitrary. A null role or text is one space, a null ``conv_id`` is a
    conversation of its own, and a role goes by its first letter (s, u or a).
    Other columns are ignored; empty tables give empty results.
    """
    turns = _ordered_turns(conversations)
    segments = _segments(turns, segment_turns).withColumn(
        "repairs", F.pandas_udf(_repairs, SEGMENT_REPAIRS)("initials", "faults"))
    total = lambda column: F.sum(column).cast("long").alias(column)
    joined = segments.groupBy("conv_id").agg(
        F.min("segment").alias("conversation"), total("blank"), total("duplicate"), total("truncated"), total("numbers"),
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.sort_array(F.collect_list(F.struct("segment", "initials", "low", "high", "repairs"))).alias("segments"))
    # A turn number at the end of one segment and the start of the next was counted twice.
    shared = F.size(F.filter(F.zip_with(F.slice("segments", 2, F.size("segments")), "segments",
                                        lambda later, earlier: later["low"] == earlier["high"]), lambda same: same))
    initials = F.array_join(F.col("segments.initials"), "")
    legal = F.regexp_count(initials, F.lit("(?<=[sa])u|(?<=u)a"))
    repaired = durable(joined.withColumn("repair", F.pandas_udf(_whole_repairs, WHOLE_REPAIR)("segments")).select(
        "conv_id", "conversation",
        F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers") + shared, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", (F.length(initials) - 1 - legal).cast("long").alias("illegal"), "repair.*"))
    edits = repaired.select("conversation", F.posexplode("edits").alias("place", "edit")) \
        .select("conversation", "place", F.col("edit.role").alias("new_role"),
                # New turns get numbers that no turn has, so that they don't all meet in one task.
                F.coalesce("edit.at", -1 - F.col("edit.segment") - F.col("place")).alias("at"))
    return repaired.drop("edits"), edits.join(turns.select("at", "role", "text"), "at", "left").select(
        "conversation", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The first table of ``repair_conversations`` with the SHA-256 of the repaired text.

    That text has one ``role:text`` per turn, joined by line breaks; so each conversation must fit in one row.
    """
    summary, turns = repair_conversations(conversations)
    written = turns.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.concat_ws(":", "role", "text").alias("turn")))).alias("turns"))
    return summary.join(written, "conversation", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        sha256_hex(F.coalesce(F.array_join("turns.turn", "\n"), F.lit(""))).alias("repaired_sha256"))
