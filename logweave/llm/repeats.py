"""Removing long passages that occur more than once anywhere in a corpus.

A passage is repeated if a window of a given number of bytes starts at two
places.  Sorting all suffixes would tell, but moves a multiple of the corpus.
Instead every window names an anchor, the position near its start whose next
bytes have the smallest hash, so equal windows name equal anchors.  Neighbouring
windows with one anchor form a span, and one hash decides for a whole span; only
where spans agree at the anchor but differ around it are windows compared one by
one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.text import Stretches, mix
from logweave.session import use_checkpoint_root

_U = np.uint64
#: Window starts looked at together; bounds the memory of very long texts.
_STRETCH = 1 << 20
#: Spans of one anchor, and windows, that are compared in one go.
_SPANS, _WINDOWS = 2000, 500_000


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def anchored_spans(data: np.ndarray, length: int) -> list[np.ndarray]:
    """First window start, number of starts, anchor hash and span hash of each span of windows with one anchor."""
    steps = (length * 5 // 8).bit_length() - 1  # anchors lie among the first 2**steps starts of a window
    reach, grain = 1 << steps, length // 12
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, _U), np.zeros(0, _U))]
    for at in range(0, len(data) - length + 1, _STRETCH):
        piece = data[at : at + _STRETCH + length - 1].astype(_U) + _U(1)
        hashed = Stretches(piece)
        places = np.arange(len(piece) - grain + 1)
        lowest = hashed.hashes(places, places + grain) >> _U(24) << _U(24) | places.astype(_U)
        for k in range(steps):
            lowest = np.minimum(lowest[: -(1 << k)], lowest[1 << k :])
        anchor = (lowest[: len(piece) - length + 1] & _U((1 << 24) - 1)).astype(np.int64)
        first = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
        count = np.diff(np.append(first, len(anchor)))
        anchor = anchor[first]
        shape = count.astype(_U) * _U(1 << 20) + (anchor - first).astype(_U)
        parts.append((first + at, count, hashed.hashes(anchor, anchor + length - reach), mix(hashed.hashes(first, first + count - 1 + length) + shape)))
    return [np.concatenate(x) for x in zip(*parts)]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals; touching ones become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(new[1:], True)]


def _repeated_windows(table: pa.Table, length: int) -> pa.Table:
    """Stretches covered by windows whose hash occurs twice in the table, for the spans that asked."""
    hashes = np.asarray(table["hashes"].combine_chunks().flatten())
    where = np.asarray(table["starts"].combine_chunks().flatten())
    row = np.repeat(np.arange(len(table)), np.asarray(table["hashes"].combine_chunks().value_lengths()))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(hashes), bool)
    twice[order] = np.append(same, False) | np.append(False, same)
    twice &= table["asks"].to_numpy()[row]
    row, where = row[twice], where[twice]
    new = np.append(True, (np.diff(row) != 0) | (np.diff(where) != 1))[: len(row)]
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(row)) - 1
    if not len(row):
        last = first
    return pa.table({"id": table["id"].combine_chunks().take(pa.array(row[first])), "start": where[first], "end": where[last] + length})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    Returns ``id_col``, ``kept`` (the remaining UTF-8 bytes, joined), ``n_bytes``
    and ``removed`` (the maximal runs cut, as arrays of start and end).  Strings
    lie within one document, may overlap and are judged on the input, so all
    copies go.  Strings are compared by 64-bit hashes.

    NULL texts are empty; texts shorter than ``length`` stay whole; rows with a
    NULL id are left out and repeated rows are copies of each other.  Other
    columns are ignored.  ``length`` is at least 24.
    """
    use_checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            spans = [anchored_spans(_bytes(t.as_py()), length) for t in batch.column(1)]
            owner = np.repeat(np.arange(len(spans)), [len(s[0]) for s in spans])
            first, count, key, span = (np.concatenate(x) for x in zip(*spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(first), pa.array(count.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(span.view(np.int64))],
                ["id", "first", "count", "key", "span"],
            )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id_, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = _bytes(text.as_py()).astype(_U) + _U(1)
                for span in spans.as_py():
                    starts = np.arange(span["count"])
                    piece = data[span["first"] : span["first"] + span["count"] + length - 1]
                    hashes = Stretches(piece).hashes(starts, starts + length)
                    part = hashes % _U(span["parts"])
                    for p in np.unique(part):
                        chosen = part == p
                        deal = int(mix(np.array([span["key"]], np.int64).view(_U) + p)[0] >> _U(2))
                        out.append((deal, id_, span["alone"], starts[chosen] + span["first"], hashes[chosen].view(np.int64)))
                if len(out) > 2000:
                    yield rows(out, batch.schema.field(0).type)
                    out = []
            yield rows(out, batch.schema.field(0).type)

    def rows(out: list, id_type: pa.DataType) -> pa.RecordBatch:
        deal, ids, asks, starts, hashes = zip(*out) if out else ([],) * 5
        kinds = (pa.int64(), id_type, pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((deal, ids, asks, starts, hashes), kinds)], ["deal", "id", "asks", "starts", "hashes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data, found = _bytes(text.as_py()), found.as_py() or []
                starts, ends = _merged(*(np.array([x[k] for x in found], np.int64) for k in ("start", "end"))) if found else ((), ())
                edges = [0, *(e for pair in zip(starts, ends) for e in pair), len(data)]
                kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
                removed.append([{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)])
            spans = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, spans)], ["id", "kept", "n_bytes", "removed"])

    outlined = texts.mapInArrow(outline, f"id {kind}, first bigint, count int, key bigint, span bigint")
    at_anchor, equal = Window.partitionBy("key"), Window.partitionBy("key", "span")
    spans = (
        outlined.withColumns({"low": F.min("span").over(at_anchor), "high": F.max("span").over(at_anchor), "spans": F.count("*").over(at_anchor)})
        .withColumns({"copies": F.count("*").over(equal), "model": F.min(F.struct("id", "first")).over(equal)})
        .where("copies > 1 or low != high")
        .select(
            "id", "first", "count", "key", (F.col("copies") == 1).alias("alone"), F.ceil(F.col("spans") / _SPANS).alias("parts"),
            ((F.col("low") != F.col("high")) & (F.col("model") == F.struct("id", "first"))).alias("compared"),
        )
        .checkpoint()
    )
    compared = spans.where("compared")
    deals = 1 + (compared.agg(F.sum("count")).first()[0] or 0) // _WINDOWS
    asked = compared.groupBy("id").agg(F.collect_list(F.struct("first", "count", "key", "parts", "alone")).alias("spans"))
    hashed = texts.join(asked, "id").mapInArrow(windows, f"deal bigint, id {kind}, asks boolean, starts array<bigint>, hashes array<bigint>")
    single = (
        hashed.withColumn("deal", F.pmod("deal", F.lit(deals)))
        .groupBy("deal")
        .applyInArrow(lambda table: _repeated_windows(table, length), f"id {kind}, start bigint, end bigint")
    )
    whole = spans.where("not alone").select("id", F.col("first").alias("start"), (F.col("first") + F.col("count") - 1 + length).alias("end"))
    covered = whole.unionByName(single).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    out = texts.join(covered, "id", "left").mapInArrow(
        cut, f"id {kind}, kept binary, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>"
    )
    return out.withColumnRenamed("id", id_col)
