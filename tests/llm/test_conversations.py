"""Repair of conversations against a plain search for the cheapest edits."""

import hashlib
import heapq
import re

import numpy as np

from logweave.llm.conversations import repair_report, repair_turns

# The turns below are made up for this test.
TEXTS = ["Yes.", "No!", "Why?", "It was cut", "", " \n", "Ok. \t", None]


def _plain(turns):
    """Counts, cost, audit and repaired lines of one conversation by taking the cheapest partial edits first."""
    turns = [(t, r or " ", x if x is not None else " ") for t, r, x in turns]
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), ""
    for _, role, text in turns:
        end = re.sub(r"[ \t-\r]+$", "", text)[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    heap, done = [(0, "", 0, "new", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(turns) and state in ("new", "assistant"):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        due = "assistant" if state == "user" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, due, (*lines, due + ":")))
        if i == len(turns):
            continue
        _, role, text = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, lines))
        if faults[i] in "-t":
            more = 3 * (faults[i] == "t")
            heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, due, (*lines, f"{due}:{text}")))
            if role[0] == due[0] or role[0] == "s" and state == "new":
                after = "system" if role[0] == "s" else due
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, after, (*lines, f"{role}:{text}")))
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(2)
    roles = ["user", "assistant", "system", "tool", None]
    talks = {}
    for c in range(150):
        size = 700 if c == 0 else int(rng.integers(1, 20))  # one conversation holds a third of all turns
        talks[c] = [
            (None if rng.random() < 0.05 else int(rng.integers(0, 2 * size)), roles[rng.choice(5, p=[0.4, 0.35, 0.1, 0.1, 0.05])],
             None if (text := TEXTS[rng.integers(0, 8)]) is None else f"{i % 40}{text}" if rng.random() < 0.8 else text)
            for i in range(size)
        ]
    rows = [(c, *turn, "x", 1) for c, turns in talks.items() for turn in turns] + [(None, 1, "user", "Hi.", "x", 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string, n int")
    got = {r[0]: tuple(r)[1:] for r in repair_report(repair_turns(df)).collect()}
    assert got == {c: _plain(turns) for c, turns in talks.items()}


def test_repaired_turns(spark):
    turns = [("a", 1, "system", "Be kind."), ("a", 2, "assistant", "Hello."), ("a", 2, "assistant", "Hello."), ("a", 5, "user", "Bye")]
    df = spark.createDataFrame(turns, "talk string, at int, who string, said string")
    out = repair_turns(df, "talk", "at", "who", "said").orderBy("n").collect()
    assert [r.edits for r in out] == ["K", "IK", "D", "D"]
    assert [line for r in out for line in r.repaired] == ["system:Be kind.", "user:", "assistant:Hello."]
    assert repair_report(repair_turns(df.limit(0), "talk", "at", "who", "said"), "talk", "at").collect() == []
