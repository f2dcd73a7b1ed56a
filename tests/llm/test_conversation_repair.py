"""Conversation repair against a plain search over strings of edits; all conversations are made up."""

import hashlib
import heapq
import random
import re

from zonecast.llm import conversation_repair

SCHEMA = "conv_id long, turn int, role string, text string, run string, number int"


def _plain_repair(turns):
    """Cheapest edits by a search that keeps whole strings: (cost, edits, repaired lines)."""
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, at, said, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            return cost, edits, lines
        state = (at, said[-1:])
        if state in done:
            continue
        done.add(state)
        due = "a" if said[-1:] == "u" else "u"
        name = {"a": "assistant", "u": "user"}[due]
        steps = [(5, "I", at, due, f"{name}:")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((2, "D", at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] == due or role[:1] == "s" and not said:
                    steps.append((extra, "K", at + 1, role[:1], f"{role}:{text}"))
                steps.append((1 + extra, "R", at + 1, due, f"{name}:{text}"))
        for price, edit, after, initial, line in steps:
            heapq.heappush(queue, (cost + price, edits + edit, after, said + initial, lines if line is None else (*lines, line)))


def _expected(rows):
    """Figures of one conversation's rows."""
    rows = sorted(((turn is not None, turn or 0, role or " " if role is None else role, " " if text is None else text) for _, turn, role, text in rows))
    seen, turns = set(), []
    for *_, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [turn for known, turn, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, lines = _plain_repair(turns)
    counts = [sum(fault == name for *_, fault in turns) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _conversations():
    draw = random.Random(13)
    texts = ["Yes.", "No!", "Why?", "so", " ", "", None, "ok. \n", "Fine, thanks."]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]
    rows = []
    for conv_id in range(300):
        for turn in range(draw.randint(1, 12)):
            rows.append((conv_id, draw.choice([turn, turn, turn, turn + 1, None]), draw.choice(roles), draw.choice([*texts, f"Number {turn}.", f"Part {turn}."])))
    return rows + [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello.")]


def _check(spark, rows):
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    others = spark.createDataFrame([(row[0],) for row in rows] + [(10**6,)], "conv_id long")
    got = {row.conv_id: tuple(row)[1:] for row in conversation_repair.repair_figures(frame, others).collect()}
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    assert got.pop(10**6) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {conv_id: _expected(own) for conv_id, own in by_id.items()}


def test_repairs_equal_a_plain_search(spark):
    _check(spark, _conversations())


def test_long_conversations_are_put_together_from_runs(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "RUN_BITS", 2)
    _check(spark, _conversations())


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_figures(empty, empty).count() == 0


def test_lighter_weights_are_cheaper_then_first_in_the_alphabet():
    weights = conversation_repair.Weights(4)
    ordered = [(0, ""), (0, "D"), (0, "DK"), (0, "K"), (1, ""), (2, "KKKK")]
    packed = [weights.of(*pair) for pair in ordered]
    assert packed == sorted(packed) and [weights.read(weight) for weight in packed] == ordered
    assert weights.read(weights.after("D", 2, weights.of(1, "KR"))) == (3, "DKR")
