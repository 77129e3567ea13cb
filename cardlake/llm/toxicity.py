"""Toxic span tagging with a linear-chain conditional random field.

Labels say only whether a document is toxic.  Words and word beginnings that toxic documents
use far more often than others give the tokens their training labels.  The field learns a
weight for each of them and for the transitions between clean and toxic tokens.  Forward and
backward messages give every token's probability of being toxic; a logistic function of their
sum and maximum scores the document, and likely tokens give the offending offsets.

The model is fitted on at most ``fit_rows`` labelled documents.  It is a few thousand numbers,
and scoring reads every document whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")  # a run of letters; SPARK_WORD says the same to Spark
SPARK_WORD = r"\p{L}+"
STEM_CHARS = (5, 6, 7)
FIT_ROWS = 20_000
CHAIN_ROWS = 1_500
MOST_FEATURES = 2_000
LEAST_DOCUMENTS = 8
LEAST_LOG_ODDS = 2.5
STEPS = 60
KEPT_WORDS = 500_000
TEXTS_AT_ONCE = 500
SCORES = "p_sum double, p_max double"


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word, *(word[:n] + "*" for n in STEM_CHARS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of the field and of the document score; small enough to travel with every task."""

    weights: dict[str, float]
    bias: float
    transition: np.ndarray  # log potentials between clean (0) and toxic (1) tokens
    document: np.ndarray = field(default_factory=lambda: np.array([-4.0, 4.0, 4.0]))

    def document_score(self, p_sum, p_max):
        a, b, c = self.document
        return 1 / (1 + np.exp(-np.clip(a + b * np.log1p(p_sum) + c * p_max, -30, 30)))


class _Emissions(dict):
    """Potential of the toxic state by word, worked out when a word is first seen."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        w = self.model.weights
        value = self[word] = float(np.exp(np.clip(self.model.bias + sum(w.get(f, 0.0) for f in features_of(word.lower())), -30, 30)))
        return value


def _messages(potential: np.ndarray, opens: np.ndarray, step: np.ndarray, start: float) -> np.ndarray:
    """Odds of state 1 along a chain that starts anew at ``opens``.

    Each token maps the odds before it to g -> w (s11 g + s01) / (s10 g + s00).  Such maps
    compose as 2x2 matrices, so the chain is cut into rows that are worked through side by side.
    """
    n = len(potential)
    width = max(1, int(np.sqrt(n) / 4))
    rows = -(-n // width)
    pad = rows * width - n
    # One column per row of tokens, so that each step works on neighbouring numbers.
    w = np.r_[potential, np.ones(pad)].reshape(rows, width).T.copy()
    new = np.r_[opens, np.ones(pad, bool)].reshape(rows, width).T
    a, b = np.where(new, 0.0, step[1, 1]) * w, np.where(new, start, step[0, 1]) * w
    c, d = np.where(new, 0.0, step[1, 0]), np.where(new, 1.0, step[0, 0])
    for k in range(1, width):
        top = a[k] * a[k - 1] + b[k] * c[k - 1], a[k] * b[k - 1] + b[k] * d[k - 1]
        under = c[k] * a[k - 1] + d[k] * c[k - 1], c[k] * b[k - 1] + d[k] * d[k - 1]
        scale = 1 / (top[0] + top[1] + under[0] + under[1])
        a[k], b[k], c[k], d[k] = top[0] * scale, top[1] * scale, under[0] * scale, under[1] * scale
    before, odds = [], start
    for p, q, r, s in zip(*(x[-1].tolist() for x in (a, b, c, d))):
        before.append(odds)
        odds = (p * odds + q) / (r * odds + s)
    return ((a * before + b) / (c * before + d)).T.ravel()[:n]


def marginals(potential: np.ndarray, opens: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token the probability of being toxic, and the forward and backward odds behind it."""
    step = np.exp(transition)
    forward = _messages(potential, opens, step, 1.0)
    closes = np.r_[opens[1:], True]
    backward = _messages(potential[::-1], closes[::-1], step.T, 1.0)[::-1]
    odds = forward * backward / potential
    return odds / (1 + odds), forward, backward


def score_texts(texts: pd.Series, emissions: _Emissions) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Sum and maximum of the token probabilities of each text, all probabilities, and each text's end in them."""
    potentials = [np.fromiter(map(emissions.__getitem__, WORD.findall(t or "")), float) for t in texts]
    sizes = np.array([len(p) for p in potentials], dtype=int)
    ends = np.cumsum(sizes)
    out = pd.DataFrame({"p_sum": np.zeros(len(sizes)), "p_max": np.zeros(len(sizes))})
    some = np.flatnonzero(sizes)
    if len(some) == 0:
        return out, np.zeros(0), ends
    starts = (ends - sizes)[some]
    opens = np.zeros(ends[-1], bool)
    opens[starts] = True
    p, _, _ = marginals(np.concatenate(potentials), opens, emissions.model.transition)
    out.loc[some, "p_sum"] = np.add.reduceat(p, starts)
    out.loc[some, "p_max"] = np.maximum.reduceat(p, starts)
    return out, p, ends


def _features(sample: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents, at most MOST_FEATURES, with their log odds."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(SPARK_WORD), F.lit(0)), F.lower))
    by_word = (sample.select("toxic", F.explode(words).alias("word")).groupBy("word")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_CHARS]
    size = sample.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    if not size["bad"] or not size["good"]:
        return {}
    odds = F.log((F.col("bad") + 0.5) / size["bad"]) - F.log((F.col("good") + 0.5) / size["good"])
    rows = (by_word.select(F.explode(F.array("word", *stems)).alias("feature"), "bad", "good").where("feature IS NOT NULL")
            .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
            .where(F.col("bad") >= LEAST_DOCUMENTS).select("feature", odds.alias("odds")).where(F.col("odds") >= LEAST_LOG_ODDS)
            .orderBy(F.desc("odds"), "feature").limit(MOST_FEATURES))
    return {r["feature"]: r["odds"] for r in rows.collect()}


def _chains(known: dict[str, float]):
    """Per document its number of tokens and the marked ones: position and features."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = [w.lower() for w in WORD.findall(text or "")]
                marks = [(i, f) for i, w in enumerate(words) for f in features_of(w) if f in known]
                rows.append((int(toxic), len(words), [i for i, _ in marks], [f for _, f in marks]))
            yield pd.DataFrame(rows, columns=["toxic", "size", "places", "features"])

    return run


def _fit_chain(chains: pd.DataFrame, known: dict[str, float]) -> ToxicityModel:
    """Maximise the penalised likelihood of the token labels with adaptive gradient steps."""
    names = sorted(known)
    number = {f: i for i, f in enumerate(names)}
    chains = chains[chains["size"] > 0]
    starts = np.cumsum(chains["size"].values) - chains["size"].values
    total = int(chains["size"].sum())
    token = np.array([s + i for s, places in zip(starts, chains["places"]) for i in places], dtype=int)
    mark = np.array([number[f] for fs in chains["features"] for f in fs], dtype=int)
    bad = np.repeat(chains["toxic"].values, [len(p) for p in chains["places"]]).astype(bool)
    truth = np.zeros(total, bool)
    truth[token[bad]] = True
    opens = np.zeros(total, bool)
    opens[starts] = True
    inner = np.flatnonzero(~opens)

    x = np.zeros(len(names) + 5)
    x[len(names)] = -4.0
    speed, size = np.zeros_like(x), np.zeros_like(x)
    pairs = np.bincount(2 * truth[inner - 1] + truth[inner], minlength=4)
    for t in range(1, STEPS + 1):
        scores = x[len(names)] + np.bincount(token, x[mark], total)
        transition = x[-4:].reshape(2, 2)
        p, forward, backward = marginals(np.exp(np.clip(scores, -30, 30)), opens, transition)
        before, after = forward[inner - 1], backward[inner]
        joint = np.exp(transition).ravel()[:, None] * np.array([np.ones(len(inner)), after, before, before * after])
        expected = (joint / joint.sum(0)).sum(1)
        error = truth - p
        gradient = np.r_[np.bincount(mark, error[token], len(names)), error.sum(), pairs - expected] - x
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient ** 2
        x = x + 0.2 * (speed / (1 - 0.9 ** t)) / (np.sqrt(size / (1 - 0.99 ** t)) + 1e-8)
    return ToxicityModel(dict(zip(names, x[:len(names)].tolist())), float(x[len(names)]), x[-4:].reshape(2, 2))


def _fit_document(scores: pd.DataFrame) -> np.ndarray:
    """Logistic regression of the labels on the token probabilities, by Newton steps."""
    x = np.c_[np.ones(len(scores)), np.log1p(scores["p_sum"]), scores["p_max"]]
    y, w = scores["toxic"].values, np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        fit_rows: int = FIT_ROWS, chain_rows: int = CHAIN_ROWS) -> ToxicityModel:
    """A model from at most ``fit_rows`` labelled documents, drawn by a hash of their identifier.

    Rows without a label or an identifier are left out.  Without toxic or without clean documents
    the model finds nothing toxic.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropDuplicates(["id"])
    draw = F.xxhash64("id")
    chosen = known.orderBy(draw, "id").limit(fit_rows)  # the limit bounds what is broadcast
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sample = text.join(F.broadcast(chosen), "id").select("id", "text", "toxic").persist()
    try:
        found = _features(sample)
        if not found:
            return ToxicityModel({}, -20.0, np.zeros((2, 2)), np.array([-10.0, 0.0, 0.0]))
        rows = sample.orderBy(draw, "id").limit(chain_rows).mapInPandas(
            _chains(found), "toxic int, size int, places array<int>, features array<string>")
        model = _fit_chain(rows.toPandas(), found)
        model.document = _fit_document(sample.mapInPandas(_sums(model), f"toxic int, {SCORES}").toPandas())
        return model
    finally:
        sample.unpersist()


def _sums(model: ToxicityModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        emissions = _Emissions(model)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i:i + TEXTS_AT_ONCE]
                out, _, _ = score_texts(part["text"], emissions)
                yield out.assign(toxic=part["toxic"].values)[["toxic", "p_sum", "p_max"]]

    return run


def toxicity(text, model: ToxicityModel, least: float = 0.5):
    """A column with ``score`` (0 to 1) and ``spans``: start and end characters of tokens that are toxic with at least ``least``.

    NULL and empty texts, and texts without letters, score like a text without toxic tokens.
    """

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        emissions = _Emissions(model)
        for batch in batches:
            found = [scored(batch.iloc[i:i + TEXTS_AT_ONCE], emissions) for i in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pd.concat(found) if found else pd.DataFrame({"score": [], "spans": []})

    def scored(texts: pd.Series, emissions: _Emissions) -> pd.DataFrame:
        sums, p, ends = score_texts(texts, emissions)
        begins = np.r_[0, ends[:-1]]
        spans = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(sums["p_max"].values >= least):
            own = p[begins[i]:ends[i]] >= least
            words = WORD.finditer(texts.iloc[i])
            spans[i] = [{"start": m.start(), "end": m.end()} for m, bad in zip(words, own) if bad]
        return pd.DataFrame({"score": model.document_score(sums["p_sum"].values, sums["p_max"].values), "spans": spans})

    return column(text)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``limit``; all columns stay."""
    return docs.where(toxicity(F.col(text_col), model)["score"] < limit)
