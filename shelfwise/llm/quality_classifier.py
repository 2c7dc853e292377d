"""A quality classifier that learns from document labels which passages matter.

A document is a bag of passages. Each passage becomes a vector of writing-style measures,
a small network encodes it, and a gate learned together with the rest weighs the passages
(gated attention). The weighted sum of the encodings gives the document's score, so one bad
stretch can decide about a long text without being averaged away.

The model is fitted where the job is submitted, on at most ``MOST_LABELLED`` labelled texts,
with weights that give both labels equal say. Scoring runs over all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import utf8, word_hashes

PASSAGE_WORDS = 40
MOST_LABELLED = 6_000
_HIDDEN, _GATE = 16, 8
_CHUNK = 1 << 20

# Kinds of bytes whose shares describe a passage's style.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"!",
          b"#*$%&", b"|<>{}[]\\/=_+~^@`", b"\n", b" "]
_KIND = np.full(256, len(_KINDS), np.uint8)
for _i, _own in enumerate(_KINDS):
    _KIND[list(_own)] = _i
_N_KINDS = len(_KINDS) + 1
N_FEATURES = _N_KINDS + 3


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts, and the number of passages of each text.

    A text without words is one passage of zeros.
    """
    split = [t.split() for t in texts]
    n_words = np.array([len(w) for w in split], np.int64)
    counts = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    features = np.zeros((counts.sum(), N_FEATURES))
    if not n_words.any():
        return features, counts
    joined = b"".join([b" ".join(w) + b" " for w in split if w])
    data = np.frombuffer(joined, np.uint8)
    # Which passage each word, and with it each byte, belongs to.
    in_text = np.arange(n_words.sum()) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    passage = np.repeat(np.cumsum(counts) - counts, n_words) + in_text // PASSAGE_WORDS
    ends = np.flatnonzero(data == 32)
    lengths = np.diff(ends, prepend=-1)
    at = np.repeat(passage, lengths) * _N_KINDS + _KIND[data]
    kinds = np.bincount(at, minlength=counts.sum() * _N_KINDS).reshape(-1, _N_KINDS)
    size = np.maximum(kinds.sum(1), 1)
    words = np.maximum(np.bincount(passage, minlength=len(size)), 1)
    hashes = word_hashes(joined)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (in_text[1:] > 0)
    features[:, :_N_KINDS] = np.sqrt(kinds / size[:, None])
    features[:, _N_KINDS] = np.bincount(passage, same, minlength=len(size)) / words
    features[:, _N_KINDS + 1] = np.log1p(size / words) / 3
    features[:, _N_KINDS + 2] = np.bincount(passage, lengths <= 2, minlength=len(size)) / words
    features[np.repeat(n_words == 0, counts)] = 0
    return features, counts


class AttentionModel:
    """Gated-attention pooling over encoded passages, with a logistic output."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed).normal
        shapes = {"encode": (N_FEATURES + 1, _HIDDEN), "what": (_HIDDEN, _GATE), "gate": (_HIDDEN, _GATE),
                  "weigh": (_GATE,), "score": (_HIDDEN + 1,)}
        self.weights = {k: draw(0, 0.5 / np.sqrt(s[0]) ** 0.5, s) for k, s in shapes.items()}

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        x = np.hstack([features, np.ones((len(features), 1))])
        h = np.tanh(x @ w["encode"])
        what, gate = np.tanh(h @ w["what"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logits = (what * gate) @ w["weigh"]
        logits = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), counts))
        attention = logits / np.repeat(np.add.reduceat(logits, starts), counts)
        bag = np.add.reduceat(attention[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"][:-1] + w["score"][-1], -30, 30)))
        return {"x": x, "h": h, "what": what, "gate": gate, "attention": attention, "bag": bag, "score": score}

    def gradients(self, f: dict[str, np.ndarray], counts: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss; ``error`` is its derivative by the logit."""
        w, starts = self.weights, np.cumsum(counts) - counts
        by_bag = np.repeat(error[:, None] * w["score"][:-1], counts, axis=0)
        by_attention = (by_bag * f["h"]).sum(1)
        mean = np.repeat(np.add.reduceat(f["attention"] * by_attention, starts), counts)
        by_logit = (f["attention"] * (by_attention - mean))[:, None]
        by_what = by_logit * w["weigh"] * f["gate"] * (1 - f["what"] ** 2)
        by_gate = by_logit * w["weigh"] * f["what"] * f["gate"] * (1 - f["gate"])
        by_h = f["attention"][:, None] * by_bag + by_what @ w["what"].T + by_gate @ w["gate"].T
        return {"encode": f["x"].T @ (by_h * (1 - f["h"] ** 2)), "what": f["h"].T @ by_what, "gate": f["h"].T @ by_gate,
                "weigh": (by_logit * f["what"] * f["gate"]).sum(0), "score": np.append(error @ f["bag"], error.sum())}

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.01) -> AttentionModel:
        """Adam on shuffled batches. The texts of each label weigh the same in total."""
        features, counts = passages(texts)
        starts, rng = np.cumsum(counts) - counts, np.random.default_rng(3)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                own = order[at:at + batch]
                rows = np.concatenate([np.arange(starts[i], starts[i] + counts[i]) for i in own])
                f = self.forward(features[rows], counts[own])
                found = self.gradients(f, counts[own], weight[own] * (f["score"] - labels[own]) / len(own))
                step += 1
                for k, g in found.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] -= rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features, counts = passages(texts)
        return self.forward(features, counts)["score"]


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> AttentionModel:
    """Fit on documents with a ``quality`` of 0 or 1 in ``labels``, on at most ``most`` labels
    chosen by a hash of doc_id. Without any labelled document, the model stays as it starts."""
    sample = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id")).limit(most).select("doc_id", F.col("quality").cast("double"))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality").collect()
    model = AttentionModel()
    return model.fit([(r.text or "").encode() for r in rows], np.array([r.quality for r in rows])) if rows else model


def score_column(text: Column, model: AttentionModel) -> Column:
    """The chance that a text is good, from 0 to 1; null and empty texts have one as well."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found, batch, held = [], [], 0
        for text in [*utf8(texts), None]:  # a few texts at a time, to bound the memory
            if text is not None:
                batch.append(text)
                held += len(text)
            if batch and (text is None or held >= _CHUNK):
                found.append(model.scores(batch))
                batch, held = [], 0
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score(text)
