"""Conversation repairs against a search through all edits, on made-up conversations."""

import hashlib
import itertools
import re

import pytest

from kedai.llm.turn_repair import repair_conversations, repair_digests, segment_repairs, whole_repair

SCHEMA = "conv_id long, turn int, role string, text string, at int, place string"
VALID = re.compile(r"(s?(ua)+)?")


def all_repairs(initials, faults, most):
    """(cost, audit) of every way to edit the turns that gives valid roles, with at most ``most`` edits."""
    def edits(place, roles, cost, audit):
        if place == len(initials) and VALID.fullmatch(roles):
            yield cost, audit
        if len(audit) == most:
            return
        for role in "ua":
            yield from edits(place, roles + role, cost + 2, audit + "I")
        if place < len(initials):
            yield from edits(place + 1, roles, cost + 3, audit + "D")
            if faults[place] not in "bd":
                extra = faults[place] == "t"
                yield from edits(place + 1, roles + initials[place], cost + extra, audit + "K")
                for role in "ua":
                    yield from edits(place + 1, roles + role, cost + 2 + extra, audit + "R")
    return edits(0, "", 0, "")


@pytest.mark.parametrize("turns", range(4))
def test_lightest_repair_of_all(turns):
    for initials in itertools.product("suax", repeat=turns):
        for faults in itertools.product(".tb", repeat=turns):
            codes = "".join(initials), "".join(faults)
            best = min(all_repairs(*codes, turns + 2))
            assert whole_repair([segment_repairs(*codes)])[:2] == best
            # Cut in two anywhere, the repair stays the same.
            for cut in range(1, turns):
                parts = [segment_repairs(codes[0][:cut], codes[1][:cut]), segment_repairs(codes[0][cut:], codes[1][cut:])]
                cost, audit, pieces = whole_repair(parts)
                assert (cost, audit) == best and "".join(letters for _, letters in pieces) == audit


@pytest.fixture(scope="module")
def damaged(spark):
    # Made-up turns: nothing wrong; blank, repeated, cut short; odd roles and null values; one very long conversation.
    rows = [(1, 0, "system", "Hi."), (1, 1, "user", "One?"), (1, 2, "assistant", "Two.")]
    rows += [(2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 4, "assistant", " \n"), (2, 5, "assistant", "cut")]
    rows += [(3, None, None, None), (3, None, "tool", "x."), (None, 7, "user", "Null id.")]
    rows += [(4, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(2501)]
    return spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)


def test_summaries(damaged):
    got = {row.conv_id: row for row in repair_digests(damaged).collect()}
    assert len(got) == 5
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(got[2])[1:8] == (3, 1, 1, 1, 2, 7, "KDDK")
    text = "user:Same.\nassistant:cut"
    assert got[2].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[3].blank == 1 and got[3].gaps == 0 and got[3].audit in ("DD", "DRI", "RDI")
    assert got[None].audit == "KI" and got[None].cost == 2
    assert got[4].audit == "K" * 2501 + "I" and got[4].illegal == 0 and got[4].gaps == 0


def test_segments_do_not_matter(damaged):
    whole = {tuple(row) for row in repair_digests(damaged).collect()}
    summary, turns = repair_conversations(damaged, segment_turns=2)
    assert {tuple(row)[:-1] for row in map(tuple, repair_digests(damaged).collect())} == {row[:-1] for row in whole}
    assert {(r.conv_id, r.gaps, r.illegal, r.cost, r.audit) for r in summary.collect()} == {
        (row[0], row[1], row[5], row[6], row[7]) for row in whole}
    assert turns.count() == sum(len(row[7].replace("D", "")) for row in whole)


def test_empty_table(spark):
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
