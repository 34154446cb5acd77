"""Tokenizing documents and packing them into training sequences with little padding."""

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logweave.llm.memory import release_memory, releases_memory

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Documents expected in one packing group.
GROUP_DOCS = 20_000


def _encoding(ranks: bytes, added: dict[str, int]):
    import tiktoken

    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding(
        "vocabulary", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=added
    )


def _encoder(ranks: bytes, added: dict[str, int], tokenizer: str | None) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the fast library, or by the tokenizer file if that library gives up."""
    fast, exact = _encoding(ranks, added), None

    def encode(text: str) -> np.ndarray:
        nonlocal exact
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its splitting pattern runs out of stack on long runs of blanks
            if tokenizer is None:
                raise
            if exact is None:
                from tokenizers import Tokenizer

                exact = Tokenizer.from_str(tokenizer)
            return np.array(exact.encode(text, add_special_tokens=False).ids)

    return encode


def tokenize(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    end_id: int = 2,
    vocabulary: str | None = None,
) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``length``.

    A document is the ids of its whole text, then ``end_id``.  Only a longer one
    is cut, into full pieces after a first piece that takes the remainder.
    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids before it) and ``ids``.
    NULL and empty texts are the ``end_id`` alone; other columns are ignored.
    ``vocabulary`` is a file of byte-pair ranks that the driver reads, by default
    ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.  The
    tokenizer file beside it, of the same name but ending in ``.json``, lists
    added tokens; each is one id wherever a text holds it.  Without that file
    there are none, and a text with a very long run of blanks raises an error.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    added, whole = {}, None
    tokenizer = os.path.splitext(path)[0] + ".json"
    if os.path.exists(tokenizer):
        with open(tokenizer, encoding="utf-8") as file:
            whole = file.read()
        added = {token["content"]: token["id"] for token in json.loads(whole)["added_tokens"]}
    reference = docs.sparkSession.sparkContext.broadcast(whole)

    @releases_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks.value, added, reference.value)
        for batch in batches:
            for at in range(0, len(batch), 256):  # ids take more room than text
                part = batch.slice(at, 256)
                row, piece, start, ids = [], [], [], []
                for i, text in enumerate(part.column(1)):
                    found = np.append(encode(text.as_py() or ""), end_id)
                    first = (len(found) - 1) % length + 1
                    cuts = [0, *range(first, len(found), length)]
                    row += [i] * len(cuts)
                    piece += range(len(cuts))
                    start += cuts
                    ids += np.split(found.astype(np.int32), cuts[1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                    ["id", "piece", "start", "ids"],
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(cut, f"id {kind}, piece int, start bigint, ids array<int>")
    return out.withColumnRenamed("id", id_col)


def checksum(pieces: DataFrame, out: str = "ids_crc32") -> DataFrame:
    """Replace ``ids`` by its ``length`` and the CRC-32 of its little-endian 32-bit values."""

    def crc(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in arrays:
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            bounds = ids.offsets.to_numpy()
            yield pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())

    return pieces.select(
        *[c for c in pieces.columns if c != "ids"],
        F.size("ids").cast("bigint").alias("length"),
        F.arrow_udf(crc, "bigint")("ids").alias(out),
    )


class Bins:
    """Items packed into bins of one capacity, with the bins of each free space at hand."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[tuple[int, int]]] = []
        self.free: list[int] = []
        self.by_free: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.spaces = 0  # bit f is set while a bin has f free

    def _set(self, bin_: int, free: int) -> None:
        old = self.free[bin_]
        self.by_free[old].discard(bin_)
        if not self.by_free[old]:
            self.spaces &= ~(1 << old)
        self.free[bin_] = free
        self.by_free[free].add(bin_)
        self.spaces |= 1 << free

    def add(self, bin_: int, item: tuple[int, int]) -> None:
        self.items[bin_].append(item)
        self._set(bin_, self.free[bin_] - item[0])

    def remove(self, bin_: int, item: tuple[int, int]) -> None:
        self.items[bin_].remove(item)
        self._set(bin_, self.free[bin_] + item[0])

    def best_fit(self, item: tuple[int, int]) -> None:
        """Put the item where it leaves the least room, or into a new bin."""
        fitting = self.spaces >> item[0]
        if fitting:
            free = item[0] + (fitting & -fitting).bit_length() - 1
            self.add(next(iter(self.by_free[free])), item)
        else:
            self.items.append([])
            self.free.append(self.capacity)
            self.by_free[self.capacity].add(len(self.free) - 1)
            self.add(len(self.free) - 1, item)

    def improve(self, patience: int = 50) -> None:
        """Move, exchange one for one or two for one between underfull bins while squared fill grows.

        The emptiest bin gives longer items to fuller bins, so it drains; an
        emptied bin is dropped and the next emptiest takes its turn.  The search
        ends at the least possible number of bins, or when no exchange helps any of
        the ``patience`` emptiest bins.
        """
        total = sum(self.capacity - f for f in self.free)
        open_bins = {b for b, f in enumerate(self.free) if f}
        # The underfull bins that hold an item of each length.
        holders: dict[int, set[int]] = defaultdict(set)
        for b in open_bins:
            for length, _ in self.items[b]:
                holders[length].add(b)
        used = len(self.free)
        stuck: set[int] = set()
        while used > -(-total // self.capacity):
            donors = [b for b in open_bins if self.items[b] and b not in stuck]
            if not donors or len(stuck) > patience:
                break
            giver = max(donors, key=lambda b: (self.free[b], b))
            if not self._drain(giver, open_bins, holders):
                stuck.add(giver)
            elif not self.items[giver]:
                used -= 1

    def _drain(self, giver: int, open_bins: set[int], holders: dict[int, set[int]]) -> bool:
        """One exchange that takes the most out of ``giver``; whether there was one."""
        own = sorted(self.items[giver], reverse=True)
        bundles = [(a,) for a in own] + [(a, b) for i, a in enumerate(own) for b in own[i + 1 :]]
        for bundle in bundles:
            size = sum(x[0] for x in bundle)
            fitting = self.spaces >> size
            while fitting:  # a move
                free = size + (fitting & -fitting).bit_length() - 1
                taker = next((b for b in self.by_free[free] if b != giver and self.items[b]), None)
                if taker is not None:
                    self._exchange(giver, taker, bundle, (), open_bins, holders)
                    return True
                fitting &= fitting - 1
                if free >= self.free[giver]:
                    break
        for bundle in bundles:
            size = sum(x[0] for x in bundle)
            for back in range(max(1, size - self.capacity), size):  # shorter items come back
                for taker in holders.get(back, ()):
                    if taker != giver and size - back <= self.free[taker] <= self.free[giver]:
                        item = next(x for x in self.items[taker] if x[0] == back)
                        self._exchange(giver, taker, bundle, (item,), open_bins, holders)
                        return True
        return False

    def _exchange(self, giver, taker, given, returned, open_bins, holders) -> None:
        for source, target, items in ((giver, taker, given), (taker, giver, returned)):
            for item in items:
                self.remove(source, item)
        for source, target, items in ((giver, taker, given), (taker, giver, returned)):
            for item in items:
                self.add(target, item)
        for bin_ in (giver, taker):
            for length, _ in (*given, *returned):
                holders[length].discard(bin_)
            if self.free[bin_]:
                for length, _ in self.items[bin_]:
                    holders[length].add(bin_)
            else:
                open_bins.discard(bin_)
                for length, _ in self.items[bin_]:
                    holders[length].discard(bin_)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, using few bins of ``capacity``."""
    bins = Bins(capacity)
    for i in np.argsort(-lengths, kind="stable"):
        bins.best_fit((int(lengths[i]), int(i)))
    bins.improve()
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, items in enumerate(bins.items):
        at = 0
        for length, i in items:
            where[i], offset[i] = number, at
            at += length
    return where, offset


def pack(pieces: DataFrame, documents: int, length_col: str = "length", capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a gapless place for each piece in a sequence of ``capacity`` tokens.

    Pieces are dealt at random into groups of about ``GROUP_DOCS`` of the
    ``documents`` and each group is packed by itself, which costs at most one
    underfull sequence a group.  All columns stay.  Lengths lie between 1 and
    ``capacity``.  An empty table gives an empty one.
    """
    groups = max(1, round(documents / GROUP_DOCS))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key: tuple, table: pa.Table) -> pa.Table:
        where, offset = pack_lengths(table[length_col].to_numpy(), capacity)
        ids = pa.array(where * groups + key[0].as_py())
        release_memory()
        return table.drop(["_group"]).append_column("sequence_id", ids).append_column("offset", pa.array(offset))

    keys = [c for c, kind in pieces.dtypes if kind in ("bigint", "int", "string")]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    return grouped.groupBy("_group").applyInArrow(place, schema)
