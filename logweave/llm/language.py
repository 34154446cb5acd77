"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of the bytes that
followed them.  A text is coded byte by byte: from the longest context known to
the language, an escape is paid for each context in which the byte never
followed, then the byte itself is paid for.  The language that codes the text in
the fewest bits wins.  The counts are frozen once learnt.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.memory import releases_memory
from logweave.llm.sampling import bounded_sample
from logweave.llm.text import mix

_LETTER = re.compile(r"[^\W\d_]")
_U = np.uint64
_SPACED = np.array([b if b > 0x7F or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
#: Bytes coded at a time; bounds the memory of very long texts.
_STRETCH = 1 << 20


def _letters(text: str | None) -> np.ndarray:
    """Lower-case UTF-8 bytes in which every run of other ASCII characters is one space."""
    data = _SPACED[np.frombuffer((text or "").lower().encode(), np.uint8)]
    blank = data == 32
    return data[~(blank & np.append(True, blank[:-1]))] if len(data) else data


def _packed(data: np.ndarray) -> np.ndarray:
    """Each byte with its seven predecessors as one number, the byte itself lowest; texts start after spaces."""
    padded = np.concatenate([np.full(7, 32, np.uint8), data])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(_U)


def _key(packed: np.ndarray, size: int) -> np.ndarray:
    """Keys of the last ``size`` bytes of ``packed`` values; ``size`` is at most 7."""
    return packed & _U((1 << 8 * size) - 1) | _U(size << 56)


class ContextTrees:
    """Frozen code lengths of every context and byte seen in any language."""

    def __init__(self, languages: list[str], order: int, keys: np.ndarray, counts: np.ndarray):
        """``keys`` as made by ``_key``, ascending; ``counts`` has a row per key and a column per language."""
        self.languages, self.order = languages, order
        length = (keys >> _U(56)).astype(int)
        self.bits = np.zeros(counts.shape, np.float32)
        self.escape = np.zeros((len(keys) + 1, len(languages)), np.float32)
        for size in range(1, order + 2):
            rows = np.flatnonzero(length == size)
            body = keys[rows] & _U((1 << 56) - 1)
            context, group = np.unique(body >> _U(8), return_inverse=True)
            total, kinds = (np.zeros((len(context), len(languages))) for _ in range(2))
            np.add.at(total, group, counts[rows])
            np.add.at(kinds, group, counts[rows] > 0)
            seen = total > 0
            leave = np.where(seen, -np.log2(np.where(seen, kinds / np.maximum(total + kinds, 1), 1)), 0)
            if size == 1:
                shorter = np.full((len(rows), len(languages)), 8.0)
                self.escape[-1] = leave[0] if len(leave) else 0
            else:
                shorter = self.bits[np.searchsorted(keys, _key(body, size - 1))]
                self.escape[np.searchsorted(keys, _key(context, size - 1))] = leave
            direct = np.log2(np.maximum((total + kinds)[group], 1)) - np.log2(np.maximum(counts[rows], 1))
            self.bits[rows] = np.where(counts[rows] > 0, direct, leave[group] + shorter)
        # Open addressing: a key lies at its hashed slot or in one of the next ones.
        self.mask = _U((1 << max(4, int(len(keys) * 4).bit_length())) - 1)
        self.slots = np.full(int(self.mask) + 1, -1, np.int32)
        self.keys = keys
        left = np.arange(len(keys))
        slot = mix(keys) & self.mask
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            waiting = self.slots[slot] != left
            left, slot = left[waiting], (slot[waiting] + _U(1)) & self.mask

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        slot = mix(keys) & self.mask
        row = self.slots[slot]
        wrong = np.flatnonzero((row >= 0) & (self.keys[row] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + _U(1)) & self.mask
            row[wrong] = self.slots[slot[wrong]]
            wrong = wrong[(row[wrong] >= 0) & (self.keys[row[wrong]] != keys[wrong])]
        return row

    def code_lengths(self, text: str | None) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        data = _letters(text)
        total = np.zeros(len(self.languages))
        for at in range(0, len(data), _STRETCH):
            before = min(at, 7)
            left = _packed(data[at - before : at + _STRETCH])[before:]
            for size in range(self.order + 1, 0, -1):
                row = self._find(_key(left, size))
                known = row >= 0
                total += self.bits.take(row[known], axis=0).sum(axis=0, dtype=np.float64)
                left = left[~known]
                if not len(left):
                    break
                if size > 1:
                    context = self._find(_key(left >> _U(8), size - 1))
                    total += self.escape.take(context[context >= 0], axis=0).sum(axis=0, dtype=np.float64)
            total += len(left) * (self.escape[-1] + 8.0)
        return total


def learn_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    order: int = 4,
    sample_bytes: int = 2_000_000,
) -> ContextTrees:
    """Context trees of every language named in ``labelled``.

    They are learnt from whole texts, at most ``sample_bytes`` of characters for
    each language (see ``bounded_sample``), which also bounds the counts that
    are gathered here.  Rows with a NULL text, language or id are left out.
    """

    @releases_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packed = _packed(_letters(text.as_py()))
                grams = [_key(packed, size) for size in range(1, order + 2)]
                keys, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
                )

    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where("id is not null and text is not null")
    sample = bounded_sample(rows, "id", "lang", F.length("text"), sample_bytes)
    found = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages, column = np.unique(np.array(found["lang"].to_pylist(), object), return_inverse=True)
    keys, row = np.unique(found["gram"].to_numpy().view(_U), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[row, column] = found["n"].to_numpy()
    return ContextTrees([str(x) for x in languages], order, keys, counts)


def identify_language(
    docs: DataFrame, trees: ContextTrees, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "score"
) -> DataFrame:
    """Add the language of each whole text and the probability that the code lengths give it.

    All columns of ``docs`` stay; columns named like an output are replaced.
    NULL texts and texts without a letter are ``und`` with score 0, as is every
    text if no language was learnt.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @releases_memory
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            names, scores = [], []
            for value in batch:
                text = value.as_py()
                if not text or not model.languages or not _LETTER.search(text):
                    names.append("und")
                    scores.append(0.0)
                    continue
                bits = model.code_lengths(text)
                best = int(bits.argmin())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    predicted = F.arrow_udf(predict, "lang string, score double")
    kept = [docs[c] for c in docs.columns if c not in (lang_out, score_out)]
    out = docs.select(*kept, predicted(docs[text_col]).alias("_language"))
    return out.select(
        *[c for c in out.columns if c != "_language"],
        F.col("_language.lang").alias(lang_out),
        F.col("_language.score").alias(score_out),
    )
