"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag is labelled.  Every passage is
encoded, a gated attention layer weighs the passages, and the weighted sum of the
codes decides.  The weights also tell which passages the score rests on.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.sampling import labelled_sample
from logweave.llm.text import word_places

#: Words in a passage.
PASSAGE = 80
# Each ASCII sign has a class of its own; letters by case, digits, blanks and other bytes share one each.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.zeros(256, np.int64)
for _b in range(256):
    _c = chr(_b)
    _CLASS[_b] = 4 if _b > 0x7F else 0 if _c.islower() else 1 if _c.isupper() else 2 if _c.isdigit() else 3
_CLASS[_SIGNS] = range(5, 5 + len(_SIGNS))
_CLASSES = 5 + len(_SIGNS)
FEATURES = _CLASSES + 3


def passages(text: str | None) -> np.ndarray:
    """Features of each passage of the whole text; a text without words is one passage."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    words, starts = word_places(text)
    cuts = np.append(0, starts[PASSAGE::PASSAGE])
    sizes = np.diff(np.append(cuts, len(data)))
    which = np.repeat(np.arange(len(cuts)), sizes)
    shares = np.bincount(which * _CLASSES + _CLASS[data], minlength=len(cuts) * _CLASSES).reshape(len(cuts), _CLASSES)
    padded = np.full(len(cuts) * PASSAGE, np.iinfo(np.uint64).max)
    padded[: len(words)] = words
    padded = np.sort(padded.reshape(len(cuts), PASSAGE), axis=1)
    count = np.full(len(cuts), PASSAGE)
    count[-1] = len(words) - PASSAGE * (len(cuts) - 1)
    different = (np.diff(padded, axis=1) != 0).sum(1) + 1 - (count < PASSAGE)
    own = np.stack([different / np.maximum(count, 1), sizes / np.maximum(count, 1) / 10, np.log1p(count) / 5], axis=1)
    return np.hstack([np.sqrt(shares / np.maximum(sizes, 1)[:, None]), own]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over passages; ``fit`` learns it from labelled bags."""

    hidden: int = 16
    gates: int = 8
    weights: dict = field(default_factory=dict)
    mean: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict:
        w = self.weights
        code = np.maximum((x - self.mean) / self.spread @ w["encode"] + w["shift"], 0)
        content, gate = np.tanh(code @ w["content"]), _sigmoid(code @ w["gate"])
        energy = (content * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        power = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        attention = power / np.add.reduceat(power, starts)[bag]
        pooled = np.add.reduceat(attention[:, None] * code, starts)
        return {"code": code, "content": content, "gate": gate, "bag": bag, "attention": attention, "pooled": pooled, "score": _sigmoid(pooled @ w["decide"] + w["bias"])}

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.03) -> None:
        """Adam on the log loss of the bags' labels, all bags in each step."""
        rng = np.random.default_rng(0)
        self.mean, self.spread = x.mean(0), x.std(0) + 0.01
        n = x.shape[1]
        shapes = {"encode": (n, self.hidden), "content": (self.hidden, self.gates), "gate": (self.hidden, self.gates), "attend": (self.gates,), "decide": (self.hidden,)}
        self.weights = {k: rng.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()} | {"shift": np.zeros(self.hidden), "bias": np.zeros(1)}
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            slope = self._slope(x, starts, labels)
            for k, g in slope.items():
                g = g + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.weights[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def _slope(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict:
        w, f = self.weights, self._forward(x, starts)
        code, content, gate, bag, attention = (f[k] for k in ("code", "content", "gate", "bag", "attention"))
        error = (f["score"] - labels) / len(labels)
        pooled = error[:, None] * w["decide"]
        drawn = (code * pooled[bag]).sum(1)
        energy = attention * (drawn - np.add.reduceat(attention * drawn, starts)[bag])
        content_in = energy[:, None] * w["attend"] * gate * (1 - content**2)
        gate_in = energy[:, None] * w["attend"] * content * gate * (1 - gate)
        code_in = attention[:, None] * pooled[bag] + content_in @ w["content"].T + gate_in @ w["gate"].T
        code_in = code_in * (code > 0)
        return {
            "encode": ((x - self.mean) / self.spread).T @ code_in,
            "shift": code_in.sum(0),
            "content": code.T @ content_in,
            "gate": code.T @ gate_in,
            "attend": (content * gate).T @ energy,
            "decide": f["pooled"].T @ error,
            "bias": error.sum(keepdims=True),
        }

    def score(self, text: str | None) -> tuple[float, int]:
        """Probability of label 1 and the passage that weighs most."""
        found = self._forward(passages(text), np.zeros(1, np.int64))
        return float(found["score"][0]), int(found["attention"].argmax())


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    id_col: str = "doc_id",
    sample_chars: int = 8_000_000,
) -> AttentionModel | None:
    """Fit the model on whole texts of a random sample of at most ``sample_chars`` characters.

    ``labels`` holds ``label_col``, 0 or 1, by ``id_col``; rows with a NULL id or label are left out and a NULL text
    is an empty one.  Without any labelled row there is no model.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passages(t.as_py()).ravel() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["label", "x"])

    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_chars)
    bags = sample.select("label", "text").mapInArrow(encode, "label int, x array<float>").toArrow()
    if not len(bags):
        return None
    x = np.concatenate([np.asarray(v.values) for v in bags["x"]]).reshape(-1, FEATURES)
    sizes = np.array([len(v) for v in bags["x"]]) // FEATURES
    model = AttentionModel()
    model.fit(x, np.cumsum(sizes) - sizes, bags["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and ``passage`` (number of the passage that weighs most).

    All other columns stay.  NULL and empty texts are one empty passage.
    Without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [shared.value.score(t.as_py()) if shared.value else (0.0, 0) for t in batch]
            scores, top = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(top, pa.int32())], ["score", "passage"])

    kept = [docs[c] for c in docs.columns if c not in ("score", "predicted", "passage")]
    out = docs.select(*kept, F.arrow_udf(score, "score double, passage int")(docs[text_col]).alias("_found"))
    return out.select(
        *[c for c in out.columns if c != "_found"],
        "_found.score",
        (F.col("_found.score") >= threshold).cast("int").alias("predicted"),
        "_found.passage",
    )
