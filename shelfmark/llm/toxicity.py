"""Toxicity scores by weak supervision.

Voters are short patterns: a word, or the beginning of words.  A generative
model of the votes estimates how often each voter fires on toxic and on clean
texts and how far voters repeat one another, and turns votes into the
probability that a text is toxic.  A linear classifier trained on these
probabilities then scores every whole text.

The voters and both models are fitted on a bounded sample of labelled rows
(``sample_rows``); scoring covers every document.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.sequences import over_slices

SAMPLE_ROWS = 6_000
LETTERS = r"[^\W\d_]+"


@dataclass(frozen=True)
class Model:
    """``score = sigmoid(bias + weights . features(text))``"""

    voters: tuple[str, ...]  # "word$" matches a whole word, "begin" any word that begins so
    weights: np.ndarray
    bias: float

    def counts(self, texts: list[str]) -> np.ndarray:
        """Words of each text that each voter fires on, and in a last column
        the words that any voter fires on."""
        out = np.zeros((len(texts), len(self.voters) + 1))
        if not self.voters:
            return out
        find = ahocorasick.Automaton()
        for i, v in enumerate(self.voters):
            find.add_word(v.rstrip("$"), (i, len(v.rstrip("$")), v.endswith("$")))
        find.make_automaton()
        for row, text in enumerate(texts):
            text, starts = text.lower(), set()
            for last, (i, size, whole) in find.iter(text):
                start = last - size + 1
                if start and text[start - 1].isalpha() or whole and text[last + 1:last + 2].isalpha():
                    continue
                out[row, i] += 1
                starts.add(start)
            out[row, -1] = len(starts)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(self.counts(texts)) @ self.weights + self.bias, -30, 30)))


def features(counts: np.ndarray) -> np.ndarray:
    """Which voters fired, and on how many words in all (saturating)."""
    total = counts[:, -1:]
    return np.hstack([counts[:, :-1] > 0, np.minimum(total, 4) / 2, total > 1]).astype(float)


def find_voters(words: list[set[str]], toxic: np.ndarray, most: int = 64, share: float = 0.01) -> tuple[str, ...]:
    """Whole words and word beginnings that mark toxic texts, the most telling
    first; each must mark texts by words that earlier voters leave unexplained.

    A voter has to fire on at least ``share`` of the toxic texts, and on four.
    """
    where: dict[str, set[tuple[int, str]]] = defaultdict(set)
    for i in np.flatnonzero(toxic):
        for w in words[i]:
            where[w + "$"].add((i, w))
            for n in range(3, min(len(w), 9)):
                where[w[:n]].add((i, w))
    least = max(4, share * toxic.sum())
    where = {v: f for v, f in where.items() if len(f) >= least}
    clean, heads = Counter(), {v.rstrip("$")[:3] for v in where}
    for i in np.flatnonzero(~toxic):
        clean.update({v for w in words[i] if w[:3] in heads
                      for v in (w + "$", *(w[:n] for n in range(3, min(len(w), 9)))) if v in where})
    odds = np.log(max((~toxic).sum(), 1) / max(toxic.sum(), 1))

    def worth(voter: str, found: set[tuple[int, str]]) -> float:
        hits = len({i for i, _ in found})
        lift = np.log((hits + 0.5) / (clean[voter] + 0.5)) + odds
        return hits * lift if hits >= least and lift > 3 else 0.0

    ranked = sorted((-worth(v, f), -len(v), v) for v, f in where.items())
    chosen, explained = [], set()
    for value, _, voter in ranked:
        if value == 0 or len(chosen) == most:
            break
        left = where[voter] - explained
        if worth(voter, left) > -0.5 * value:
            chosen.append(voter)
            explained |= left
    return tuple(chosen)


def label_model(votes: np.ndarray, toxic: np.ndarray, trust: float = 0.99, rounds: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from a generative model of its votes.

    The annotators' label is one more voter, right in ``trust`` of the cases.
    Expectation maximisation estimates the other voters' firing rates given the
    hidden class; a voter's evidence is divided by its summed correlation with
    the others on toxic texts, so voters that repeat one another count once.
    """
    votes = votes.astype(float)
    label = np.where(toxic, 1, -1) * np.log(trust / (1 - trust))
    chance = np.where(toxic, trust, 1 - trust)
    for _ in range(rounds):
        rates = [(weight @ votes + 0.5) / (weight.sum() + 1) for weight in (chance, 1 - chance)]
        centred = (votes - rates[0]) * np.sqrt(chance)[:, None]
        cov = centred.T @ centred
        scale = np.sqrt(np.diag(cov) + 1e-6)
        shared = np.clip(cov / np.outer(scale, scale), 0, 1).sum(axis=1)
        evidence = label + np.log((chance.sum() + 1) / ((1 - chance).sum() + 1))
        for sign, rate in zip((1, -1), rates):
            evidence += sign * (votes @ (np.log(rate) / shared) + (1 - votes) @ (np.log1p(-rate) / shared))
        chance = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return chance


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.5, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], ridge)
    keep[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (y - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit voters, label model and classifier.  Without a toxic example every
    text scores near zero."""
    y = np.array(toxic, dtype=bool)
    words = [set(re.findall(LETTERS, t.lower())) for t in texts]
    # Copies of a text would make its rare words look telling; copies, near
    # ones too, mostly share their longest words.
    first = {(*heapq.nlargest(3, w, key=lambda x: (len(x), x)), y[i]): i for i, w in reversed(list(enumerate(words)))}
    apart = sorted(first.values())
    model = Model(find_voters([words[i] for i in apart], y[apart]), np.zeros(0), -5.0)
    counts = model.counts(texts)
    if not model.voters:
        return Model((), np.zeros(2), -5.0)
    return Model(model.voters, *fit_linear(features(counts), label_model(counts[:, :-1] > 0, y)))


def held_out(doc_id: str = "doc_id"):
    """One third of the documents, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                    threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    The model learns from at most ``sample_rows`` labelled documents outside
    the held-out third, taken in order of a hash of their ids.  Rows with a
    null id or label are not learned from; a null or empty text scores like any
    text on which no voter fires.
    """
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").toPandas()
            .sort_values(["doc_id", "text"]))
    model = train(rows["text"].tolist(), rows["toxic"].tolist())
    return score_documents(docs, model, threshold)


def score_documents(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        score = model.score([t.decode("utf-8", "replace") for t in texts])
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("held_out"), pa.array(score),
             pa.array(score >= threshold).cast(pa.int32())], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(over_slices(work), f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, "
                                              "score double, predicted int")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    return toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet"))
