"""Repairing the turn structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn, or nothing at all.  Edits are written by their initials: ``D``
deletes a turn, ``I`` inserts an empty one, ``K`` keeps a turn and ``R`` gives it
the other role.  The turns of a conversation are cut into short spans.  For each
span, iterative-deepening A* finds the cheapest edits between any two states of
the conversation; spans are searched in parallel, however long their conversation.
Then the spans' results are chained.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import scratch_path

DELETE, INSERT, REROLE, LEFT_TRUNCATED = 4, 3, 3, 3

_SPAN = 8
_BLANKS = " \t\n\x0b\f\r"
# States: nothing said yet, after the system's turn, after a user's and after an assistant's.
_NEW, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after the next turn that is not the system's.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: Turns to insert at the end to complete the conversation.
_ENDING = {_NEW: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}


def _after_keeping(state: int, initial: str) -> int | None:
    """State after a turn is kept, or None if the turn may not stand there."""
    if initial == "s":
        return _SYSTEM if state == _NEW else None
    return _NEXT[state] if initial == _ROLES[_NEXT[state]][0] else None


@lru_cache(maxsize=100_000)
def cheapest_edits(marks: str, start: int, goal: int) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from one state to another over a span of turns.

    ``marks`` has two characters a turn: the role's initial, and its fault
    (``b``\\ lank, ``d``\\ uplicate, ``t``\\ runcated or ``-``).  Of equally cheap
    edits, the first in ASCII order count.  Insertions come before a turn, none
    after the last.  None if no edits lead there.
    """
    turns = [marks[i : i + 2] for i in range(0, len(marks), 2)]
    if start != goal and (goal == _NEW or goal == _SYSTEM and not (start == _NEW and {"s-", "st"} & set(turns))):
        return None
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + {"b": DELETE, "d": DELETE, "t": LEFT_TRUNCATED}.get(turn[1], 0))
    ahead.reverse()
    failed: dict[tuple[int, int], int] = {}

    def follow(place: int, state: int, budget: int) -> tuple[int, str] | None:
        if place == len(turns):
            return (0, "") if state == goal else None
        if budget < ahead[place] or budget <= failed.get((place, state), -1):
            return None
        initial, fault = turns[place]
        stays = LEFT_TRUNCATED if fault == "t" else 0
        steps = [("D", 1, state, DELETE), ("I", 0, _NEXT[state], INSERT)]
        if fault not in "bd":
            kept = _after_keeping(state, initial)
            steps += [("K", 1, kept, stays)] if kept is not None else []
            steps += [("R", 1, _NEXT[state], REROLE + stays)]
        for letter, turns_on, after, cost in steps:
            rest = follow(place + turns_on, after, budget - cost) if cost <= budget else None
            if rest is not None:
                return cost + rest[0], letter + rest[1]
        failed[place, state] = budget
        return None

    budget, found = ahead[0], None
    while found is None:
        found = follow(0, start, budget)
        budget += 1
    return found


def _fault(text: Column) -> Column:
    """``b`` for a blank text, ``t`` for a truncated one, else ``-``."""
    stripped = F.rtrim(text, F.lit(_BLANKS))
    whole = F.right(stripped, F.lit(1)).isin(".", "!", "?")
    return F.when(stripped == "", "b").when(whole, "-").otherwise("t")


def _paths(spans: pd.Series, marks: pd.Series) -> pd.Series:
    """All edits over each span as ``from to cost initials`` lines; a conversation's first span has one state to start from."""

    def lines(span: int, marks: str) -> str:
        found = {(a, b): cheapest_edits(marks, a, b) for a in (_ENDING if span else [_NEW]) for b in _ENDING}
        return "\n".join(f"{a} {b} {edits[0]} {edits[1]}" for (a, b), edits in found.items() if edits)

    return pd.Series([lines(*span) for span in zip(spans, marks)], dtype=object)


def _chain(spans: Iterator[tuple[str, str]]) -> Iterator[tuple[int, str, str]]:
    """For each span of one conversation: the state before it, its marks and its edits; the last item holds the ending."""
    # For each state: cost, rank of the edits so far in ASCII order, and the spans' edits as a linked list.
    best = {_NEW: (0, 0, None)}
    for marks, paths in spans:
        reached: dict = {}
        for line in paths.split("\n"):
            a, b, cost, edits = line.split(" ")
            a, b = int(a), int(b)
            if a in best:
                option = (best[a][0] + int(cost), best[a][1], edits, (best[a][2], a, marks, edits))
                reached[b] = min(reached.get(b, option), option, key=lambda o: o[:3])
        ranks = sorted(range(len(reached)), key=[o[1:3] for o in reached.values()].__getitem__)
        states = list(reached)
        best = {states[i]: (reached[states[i]][0], rank, reached[states[i]][3]) for rank, i in enumerate(ranks)}
    final = min(best, key=lambda s: (best[s][0] + INSERT * len(_ENDING[s]), best[s][1]))
    chain, link = [(final, "", _ENDING[final])], best[final][2]
    while link:
        link, *span = link
        chain.append(tuple(span))
    return reversed(chain)


def _edits_by_turn(chain: Iterator[tuple[int, str, str]]) -> Iterator[tuple[int, str | None, str, int, list[str], str | None]]:
    """Number, marks, edits, cost, inserted roles and new role of each turn; the ending has the number after the last turn."""
    n, edits, cost, inserted = 1, "", 0, []
    for state, marks, letters in chain:
        place = 0
        for letter in letters:
            edits += letter
            if letter == "I":
                state, cost = _NEXT[state], cost + INSERT
                inserted.append(_ROLES[state])
                continue
            initial, fault = marks[2 * place : 2 * place + 2]
            role = None
            if letter == "D":
                cost += DELETE
            else:
                cost += LEFT_TRUNCATED if fault == "t" else 0
                if letter == "K":
                    state = _after_keeping(state, initial)
                else:
                    state, cost = _NEXT[state], cost + REROLE
                    role = _ROLES[state]
            yield n, initial + fault, edits, cost, inserted, role
            n, place, edits, cost, inserted = n + 1, place + 1, "", 0, []
    if edits:
        yield n, None, edits, cost, inserted, None


def _decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of every turn, from spans that come in order and conversation by conversation."""
    spans = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    columns, out = ["conversation", "n", "marks", "edits", "cost", "inserted", "new_role"], []
    for key, group in groupby(spans, key=lambda row: row[0]):
        for turn in _edits_by_turn(_chain((marks, paths) for _, _, marks, paths in group)):
            out.append((key, *turn))
            if len(out) == 10_000:
                yield pd.DataFrame(out, columns=columns)
                out = []
    yield pd.DataFrame(out, columns=columns)


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def repair_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Find the cheapest edits that make every conversation sound.

    A kept turn costs nothing, a new role or an inserted empty turn 3 and a
    deleted turn 4.  Turns without text, and those whose role and text occur
    earlier in the conversation, must go.  A turn that does not end in ``.``,
    ``!`` or ``?`` is truncated and costs 3 unless it is deleted.

    Returns a row for each turn, and one more where turns are added at the end:
    ``id_col``, ``turn_col``, ``n`` (from 1, in order), ``marks`` (initial and
    fault, see :func:`cheapest_edits`), ``illegal`` (whether its role may not
    follow the one before), ``edits``, ``cost`` and ``repaired``, the
    ``role:text`` lines that take its place.

    Turns are ordered by ``turn_col``, NULL first, and equal ones by role and
    text.  A NULL role or text is one blank.  Rows with a NULL id are left out.
    Other columns are ignored.
    """
    spark = turns.sparkSession
    blank = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = turns.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text")
    ).where("conversation is not null")
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    numbered = rows.withColumns({
        "n": F.row_number().over(order),
        "illegal": F.coalesce(~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"), F.lit(False)),
        "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
        "fault": _fault(F.col("text")),
        "digest": F.sha2("text", 256),
    })
    rows = _stored(spark, "turns", numbered)

    # From here on, texts are read only to write the repaired lines.
    same = ["conversation", "role", "digest"]
    again = rows.groupBy(*same).agg(F.min("n").alias("first_n"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    repeats = (F.col("n") > F.col("first_n")) & (F.col("fault") != "b")
    marks = F.concat("initial", F.when(repeats, "d").otherwise(F.col("fault")))
    marked = rows.join(again, same, "left").select("conversation", "n", marks.alias("marks"))
    spans = marked.groupBy("conversation", F.floor((F.col("n") - 1) / _SPAN).alias("span")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "marks"))), lambda t: t["marks"]), "").alias("marks")
    )
    searched = spans.withColumn("paths", F.pandas_udf(_paths, "string")("span", "marks"))
    id_type = rows.schema["conversation"].dataType.simpleString()
    decided = (
        searched.repartition("conversation")
        .sortWithinPartitions("conversation", "span")
        .mapInPandas(_decide, f"conversation {id_type}, n int, marks string, edits string, cost long, inserted array<string>, new_role string")
    )
    both = _stored(spark, "edits", decided).join(rows, ["conversation", "n"], "left")
    added = F.transform("inserted", lambda role: F.concat(role, F.lit(":")))
    own = F.concat(F.coalesce("new_role", "role"), F.lit(":"), "text")
    stays = F.col("edits").rlike("[KR]$")
    return both.select(
        F.col("conversation").alias(id_col),
        F.col("turn").alias(turn_col), "n", "marks", F.coalesce("illegal", F.lit(False)).alias("illegal"), "edits", "cost",
        F.when(stays, F.concat(added, F.array(own))).otherwise(added).alias("repaired"),
    )


def text_digests(rows: DataFrame, id_col: str, order_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``sha256`` of the texts of each id in order, joined by line feeds.

    NULL texts are skipped.  A task reads the texts in order and keeps none, so
    it does not matter how long they are together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({id_col: pa.array([key], key_type), "sha256": [running.hexdigest()]})

        for batch in batches:
            key_type = batch.schema.field(0).type
            for each, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if running is None or each != key:
                    if running is not None:
                        yield result()
                    key, running = each, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(text.as_py().encode())
        if running is not None:
            yield result()

    id_type = rows.schema[id_col].dataType.simpleString()
    return (
        rows.where(F.col(text_col).isNotNull())
        .repartition(id_col)
        .sortWithinPartitions(id_col, order_col)
        .select(id_col, text_col)
        .mapInArrow(digest, f"`{id_col}` {id_type}, sha256 string")
    )


def repair_report(repaired: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What :func:`repair_turns` found and did in each conversation.

    ``gaps`` are turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` count each turn's first fault, ``illegal``
    turns whose role may not follow the one before, ``cost`` is that of all edits,
    ``audit`` their initials in order, and ``repaired_sha256`` the SHA-256 of the
    repaired ``role:text`` lines, joined by line feeds.
    """
    count = lambda fault: F.count_if(F.col("marks").endswith(fault))
    turn = F.col(turn_col)
    edits = F.array_sort(F.collect_list(F.struct("n", "edits")))
    report = repaired.groupBy(id_col).agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("bigint").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(edits, lambda e: e["edits"]), "").alias("audit"),
    )
    lines = repaired.select(id_col, "n", F.when(F.size("repaired") > 0, F.array_join("repaired", "\n")).alias("lines"))
    digests = text_digests(lines, id_col, "n", "lines").withColumnRenamed("sha256", "repaired_sha256")
    return report.join(digests, id_col, "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
