"""A quality score for whole documents by attention over their passages.

Only documents carry labels, but what makes one bad may stand in a part of it.
Every passage is encoded by a small network; a gated attention network weighs
the passages, and the weighted sum of their encodings is scored. Encoder,
attention and score are learned together from the documents' labels
(multiple-instance learning).

A passage is described by the frequencies of its bytes and by how much its
words repeat, not by who published it or in which language it is filed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from aerobook.llm.repeats import word_hashes
from aerobook.llm.texts import map_texts

PASSAGE_WORDS = 100
#: Labelled documents that the model is fitted to at most; which ones follows from a hash of the id.
MAX_LABELLED = 6_000
#: One for each ASCII byte, one for all others, then repeats of the word before, distinct words and word length.
FEATURES = 132
HIDDEN, ATTENTION = 24, 12


def passages(text: bytes) -> np.ndarray:
    """A row of features for each passage of the text; one row of zeros if it has no words."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), dtype=np.float32)
    joined = b" ".join(words)
    data = np.frombuffer(joined, dtype=np.uint8)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
    n = -(-len(words) // PASSAGE_WORDS)
    first = np.arange(0, len(words), PASSAGE_WORDS)
    sizes = np.diff(np.r_[starts[first], len(data)])
    passage = np.repeat(np.arange(n), sizes)
    counts = np.bincount(passage * 129 + np.minimum(data, 128), minlength=129 * n).reshape(n, 129)
    hashes = word_hashes(data, starts, ends)
    owner = np.arange(len(words)) // PASSAGE_WORDS
    held = np.bincount(owner, minlength=n)
    again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    order = np.lexsort((hashes, owner))
    new = np.r_[True, (np.diff(owner[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])]
    distinct = np.bincount(owner[order][new], minlength=n)
    rest = np.stack([again / held, distinct / held, np.minimum(sizes / held / 20, 2)], axis=1)
    return np.hstack([np.sqrt(counts / sizes[:, None]), rest]).astype(np.float32)


@dataclass
class Attention:
    """The model's weights; ``score`` gives a document's chance of being good."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(center: np.ndarray, scale: np.ndarray, seed: int) -> Attention:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "look": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "weigh": (ATTENTION, 1), "judge": (HIDDEN, 1)}
        weights = {k: (draw.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        weights |= {"encode_at": np.zeros(HIDDEN, np.float32), "judge_at": np.zeros(1, np.float32)}
        return Attention(weights | {"center": center, "scale": scale})

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores for documents whose passages begin at ``starts``, with everything that learning needs."""
        w = self.weights
        x = (rows - w["center"]) * w["scale"]
        h = np.maximum(x @ w["encode"] + w["encode_at"], 0)
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-np.clip(h @ w["gate"], -30, 30)))
        weight = (look * gate) @ w["weigh"][:, 0]
        sizes = np.diff(np.r_[starts, len(rows)])
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        z = np.add.reduceat(h * weight[:, None], starts, axis=0)
        logit = z @ w["judge"][:, 0] + w["judge_at"][0]
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        return {"x": x, "h": h, "look": look, "gate": gate, "weight": weight, "sizes": sizes, "z": z, "score": chance}

    def gradients(self, f: dict[str, np.ndarray], labels: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(labels)
        wrong = ((f["score"] - labels) / n).astype(np.float32)
        to_z = np.repeat(wrong[:, None] * w["judge"][:, 0], f["sizes"], axis=0)
        by_weight = (to_z * f["h"]).sum(axis=1)
        to_weight = f["weight"] * (by_weight - np.repeat(np.add.reduceat(by_weight * f["weight"], starts), f["sizes"]))
        to_both = to_weight[:, None] * w["weigh"][:, 0]
        to_look = to_both * f["gate"] * (1 - f["look"] ** 2)
        to_gate = to_both * f["look"] * f["gate"] * (1 - f["gate"])
        to_h = to_z * f["weight"][:, None] + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_h *= f["h"] > 0
        return {
            "judge": f["z"].T @ wrong[:, None],
            "judge_at": wrong.sum(keepdims=True),
            "weigh": (f["look"] * f["gate"]).T @ to_weight[:, None],
            "look": f["h"].T @ to_look,
            "gate": f["h"].T @ to_gate,
            "encode": f["x"].T @ to_h,
            "encode_at": to_h.sum(axis=0),
        }

    def score(self, text: bytes) -> float:
        return float(self.forward(passages(text), np.zeros(1, np.int64))["score"][0])


def fit(documents: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 3e-3, seed: int = 5) -> Attention:
    """Learns the weights with Adam from the passages of labelled documents."""
    draw = np.random.default_rng(seed)
    every = np.concatenate(documents)
    model = Attention.new(every.mean(axis=0), 1 / (every.std(axis=0) + 1e-2), seed)
    first = {k: 0.0 for k in model.weights}
    second = dict(first)
    step = 0
    for _ in range(epochs if len(set(labels.tolist())) > 1 else 0):
        order = draw.permutation(len(documents))
        for some in np.array_split(order, max(1, len(order) // batch)):
            rows = [documents[i] for i in some]
            starts = np.cumsum([0, *map(len, rows[:-1])])
            made = model.gradients(model.forward(np.concatenate(rows), starts), labels[some], starts)
            step += 1
            for k, g in made.items():
                g = g + 1e-4 * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", max_labelled: int = MAX_LABELLED) -> Attention:
    """A model from the texts that ``labels`` (``id`` and ``label``, 1 good, 0 bad) covers.

    At most ``max_labelled`` documents are used. Null labels and ids are left
    out; a document with several labels counts as good only if all say so.
    With one kind of label only there is nothing to learn and the scores mean nothing.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).groupBy(F.col(id).alias("id")).agg(F.min(label).alias("label"))
    chosen = marks.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    encoded = map_texts(texts, "text", ["id", "label"], [StructField("rows", BinaryType())], lambda: lambda t: ([passages(x).tobytes() for x in t],))
    found = encoded.select("row.id", "row.label", "made.rows").dropDuplicates(["id"]).collect()
    found.sort(key=lambda r: r.id)
    if not found:
        return fit([np.zeros((1, FEATURES), np.float32)], np.zeros(1))
    return fit([np.frombuffer(r.rows, np.float32).reshape(-1, FEATURES) for r in found], np.array([float(r.label > 0) for r in found]))


def score(docs: DataFrame, model: Attention, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the columns ``keep``) and ``made.score``, from 0 to 1, for every document; null texts count as empty."""
    fields = [StructField("score", DoubleType(), False)]
    return map_texts(docs, text, keep, fields, lambda: lambda texts: ([model.score(t) for t in texts],))
