"""Toxicity of documents from their nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell the two labels apart.  An
inverted index of the examples keeps the largest weight of every term in each
block of examples, so whole blocks that cannot hold a nearest neighbour are
skipped while the neighbours found stay exact.  Their votes, weighed by
similarity, give the score, and the neighbours are the evidence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.sampling import labelled_sample
from logweave.llm.text import mix, word_places

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def terms(text: str | None) -> np.ndarray:
    """Distinct terms of the whole text: its words, and the first four and six bytes of longer ones."""
    words, starts = word_places(text)
    data = _LOWER[np.frombuffer((text or "").encode() + b" " * 6, np.uint8)]
    found, stem = [words], np.zeros(len(starts), np.uint64)
    inside = np.ones(len(starts), bool)
    for i in range(6):
        byte = data[starts + i]
        inside &= (byte > 127) | ((byte >= 97) & (byte <= 122)) | ((byte >= 48) & (byte <= 57))
        stem = stem << np.uint64(8) | byte
        if i in (3, 5):
            found.append(mix(stem[inside] + np.uint64(i)))
    return np.unique(np.concatenate(found))


class ExampleIndex:
    """Labelled examples by term, with block maxima."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, ids: np.ndarray, vocabulary: int = 512, block: int = 64, neighbours: int = 15):
        """``texts`` holds each example's distinct terms."""
        self.neighbours, self.block, self.ids = neighbours, block, ids
        self.labels = labels.astype(float)
        self.prior = (self.labels.sum() + 0.5) / (len(labels) + 1)
        every, row = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        found, column = np.unique(every, return_inverse=True)
        spread = np.bincount(column, minlength=len(found)).astype(float)
        toxic = np.bincount(column, self.labels[row], len(found))
        # Signed root of the likelihood ratio of a term's labels against the prior.
        expected = spread * self.prior
        gain = (toxic - expected) / np.sqrt(expected * (1 - self.prior) + 1)
        chosen = np.sort(np.argsort(-gain, kind="stable")[:vocabulary])
        chosen = chosen[gain[chosen] > 2.5]
        self.terms = found[chosen]
        self.idf = np.log((len(texts) + 1) / (spread[chosen] + 0.5))
        place = np.full(len(found), -1)
        place[chosen] = np.arange(len(chosen))
        blocks = -(-len(texts) // block)
        self.postings = np.zeros((len(chosen), blocks * block), np.float32)
        used = place[column] >= 0
        self.postings[place[column[used]], row[used]] = self.idf[place[column[used]]]
        self.postings /= np.maximum(np.linalg.norm(self.postings, axis=0), 1e-9)
        self.most = self.postings.reshape(len(chosen), blocks, block).max(2)

    def _query(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.terms, found)
        rows = at[(at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == found)] if len(self.terms) else at[:0]
        weight = self.idf[rows]
        return rows, weight / max(np.linalg.norm(weight), 1e-9)

    def nearest(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact nearest examples and their cosines, those above 0."""
        rows, weight = self._query(found)
        bound = weight @ self.most[rows]
        best, score = np.zeros(0, int), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or (len(score) == self.neighbours and bound[b] < score[-1]):
                break
            span = np.arange(b * self.block, (b + 1) * self.block)
            near = weight @ self.postings[rows, span[0] : span[-1] + 1]
            best, score = np.append(best, span[near > 0]), np.append(score, near[near > 0])
            order = np.lexsort((best, -score))[: self.neighbours]
            best, score = best[order], score[order]
        return best, score

    def vote(self, found: np.ndarray) -> tuple[float, np.ndarray]:
        """Share of label 1 among the neighbours by squared cosine, with the prior as one more vote; the neighbours."""
        best, score = self.nearest(found)
        weight = score**2
        return float(((weight * self.labels[best]).sum() + self.prior) / (weight.sum() + 1)), best


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    id_col: str = "doc_id",
    sample_chars: int = 12_000_000,
) -> ExampleIndex | None:
    """Index whole texts of a random sample of at most ``sample_chars`` characters, which also bounds what is gathered.

    ``labels`` holds ``label_col``, 0 or 1, by ``id_col``; rows with a NULL id or label are left out and a NULL text
    is an empty one.  Without any labelled row there is no index.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_chars).toArrow()
    if not len(sample):
        return None
    sample = sample.sort_by([("id", "ascending"), ("text", "ascending")])
    return ExampleIndex([terms(t.as_py()) for t in sample["text"]], sample["label"].to_numpy(), np.array(sample["id"].to_pylist()))


def score_toxicity(docs: DataFrame, index: ExampleIndex | None, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and ``evidence`` (ids of the nearest examples, as strings, nearest first).

    All other columns stay.  A text that shares no telling term with any example,
    such as a NULL or empty one, scores the share of label 1 among the examples
    and has no evidence.  Without an index every score is 0.  Equally near
    examples are taken in the order of their ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        for batch in texts:
            scores, evidence = [], []
            for text in batch:
                share, near = index.vote(terms(text.as_py())) if index else (0.0, [])
                scores.append(share)
                evidence.append([str(index.ids[i]) for i in near])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))], ["score", "evidence"])

    kept = [docs[c] for c in docs.columns if c not in ("score", "predicted", "evidence")]
    out = docs.select(*kept, F.arrow_udf(score, "score double, evidence array<string>")(docs[text_col]).alias("_found"))
    return out.select(
        *[c for c in out.columns if c != "_found"],
        "_found.score",
        (F.col("_found.score") >= threshold).cast("int").alias("predicted"),
        "_found.evidence",
    )
