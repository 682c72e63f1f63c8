import hashlib
import itertools
import random
import re

import pytest

from clickpulse.llm import conversations


def cheapest_by_trying_all(turns):
    """Every way to edit a few turns, with up to two insertions at each place: (cost, audit, repaired turns)."""
    gaps = [("", 0, "")] + [("I" * len(x), 5 * len(x), x) for x in ("u", "a", "ua", "au")]
    best = None
    for inserted in itertools.product(gaps, repeat=len(turns) + 1):
        for edits in itertools.product("DKua", repeat=len(turns)):
            cost, audit, out = inserted[0][1], inserted[0][0], [(r, "") for r in inserted[0][2]]
            for edit, (role, text, fault), more in zip(edits, turns, inserted[1:], strict=True):
                if edit == "D":
                    cost, audit = cost + 2, audit + "D"
                elif fault in ("blank", "duplicate"):
                    break
                else:
                    cost += (edit != "K") + 5 * (fault == "truncated")
                    audit += "K" if edit == "K" else "R"
                    out.append((role if edit == "K" else edit, text))
                cost, audit, out = cost + more[1], audit + more[0], out + [(r, "") for r in more[2]]
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                    best = (cost, audit, out)
    return best


def expected_report(rows):
    turns = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for t, r, x in rows)
    numbers = [t for (there, t), _, _ in turns if there]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, judged, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text in turns:
        solid = re.sub("[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        judged.append((role, text, fault))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
    cost, audit, out = cheapest_by_trying_all(judged)
    names = {"u": "user", "a": "assistant"}
    text = "\n".join(f"{names.get(r, r)}:{x}" for r, x in out)
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_equal_all_ways_tried(spark):
    # Turns made up for the test, with faults of every kind.
    rng = random.Random(3)
    pick = lambda: (rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None, ""]),
                    rng.choice(["Yes.", "No!", "Well?\n", "cut off", "", " \t", None, "é。", "One. Two"]))
    rows = {i: [pick() for _ in range(i % 4)] for i in range(1, 160) if i % 4}
    rows[None] = [(1, "user", "Lost."), (2, "assistant", "Yes.")]
    flat = [(i, *turn, "x") for i, turns in rows.items() for turn in turns]
    frame = spark.createDataFrame(flat, "conv_id bigint, turn int, role string, text string, cost string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in conversations.repair_report(frame).collect()}
    assert found == {i: expected_report(turns) for i, turns in rows.items()}
    assert conversations.repair_report(frame.limit(0)).count() == 0


@pytest.mark.parametrize("segment", [7, 1024])
def test_long_conversations_are_cut_into_segments(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000)]
    rows += [(1, 3000, "user", "One more.")] + [(2, i, "system", f"Rule {i}.") for i in range(5)]
    found = {r.conv_id: r for r in conversations.repair_report(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert (found[1].cost, found[1].audit) == (2, "K" * 3000 + "D")
    assert found[2].cost == 4 and found[2].audit == "KRRRR"
