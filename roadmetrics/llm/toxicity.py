"""Toxicity of texts from their nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell toxic
examples from others. The nearest examples by exact cosine come from an
inverted index in blocks: the largest weight of each term in a block bounds the
block's best similarity, blocks are scored from the highest bound down, and
the search ends when no bound can beat the examples already found. Votes of
the nearest examples, weighted by similarity, become a probability by a
monotone curve that is fitted to the examples' votes on each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmetrics.llm.tables import in_small_batches
from roadmetrics.llm.words import ALPHANUMERIC, Lookup, slices, stem_hashes

STEMS = (4, 5, 6, 7)
"""Bytes of the word beginnings that are features beside whole words."""

EXAMPLES = 10_000
"""Labelled rows that the model is fitted on, at most: those first by a hash of their id."""

TERMS = 3_000
"""Terms that the model keeps, at most: those whose use depends most on the label."""

LEAST_DEPENDENCE = 30.0
"""Chi-square value from which a term is kept."""

NEIGHBOURS = 25
BLOCK = 64


@dataclass
class Model:
    """Terms with their weights, the index of examples, and the curve from votes to scores."""

    terms: Lookup
    idf: np.ndarray
    index: ExampleIndex
    votes: np.ndarray
    scores: np.ndarray
    without_terms: float

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """Score and nearest examples of a text with these terms."""
        if not len(terms):
            return self.without_terms, []
        near, similarity = self.index.nearest(terms, _weights(counts, self.idf[terms]))
        vote = float(similarity @ self.index.toxic[near] / similarity.sum())
        evidence = [{"doc_id": int(self.index.ids[i]), "similarity": float(s), "toxic": int(self.index.toxic[i])} for i, s in zip(near[:3], similarity[:3])]
        return float(np.interp(vote, self.votes, self.scores)), evidence


class ExampleIndex:
    """Inverted index of example vectors with the largest weight of each term in each block."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, example: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int):
        self.ids, self.toxic = ids, toxic.astype(float)
        self.blocks = -(-len(ids) // BLOCK)
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        cell = term[order] * self.blocks + self.example // BLOCK
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        self.cell_block = cell[starts] % self.blocks
        self.cell_most = np.maximum.reduceat(self.weight, starts) if len(starts) else np.empty(0)
        self.cell_start = np.r_[starts, len(cell)]
        self.first = np.searchsorted(cell[starts], np.arange(terms + 1) * self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples of highest cosine and their cosines; ties go to the earlier example."""
        cells = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms])
        factor = np.repeat(weights, self.first[terms + 1] - self.first[terms])
        block = self.cell_block[cells]
        bound = np.bincount(block, factor * self.cell_most[cells], self.blocks)
        by_block = np.argsort(block, kind="stable")
        limits = np.searchsorted(block[by_block], np.arange(self.blocks + 1))
        found, similarity = np.empty(0, np.int64), np.empty(0)
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        step = 4
        while len(order):
            if len(found) == NEIGHBOURS and bound[order[0]] < similarity[-1] - 1e-12:
                break
            taken, order = order[:step], order[step:]
            step *= 2
            own = np.concatenate([by_block[limits[b] : limits[b + 1]] for b in taken])
            start, size = self.cell_start[cells[own]], self.cell_start[cells[own] + 1] - self.cell_start[cells[own]]
            ends = np.cumsum(size)
            entry = np.arange(ends[-1]) + np.repeat(start - (ends - size), size)
            examples, place = np.unique(self.example[entry], return_inverse=True)
            scores = np.bincount(place, np.repeat(factor[own], size) * self.weight[entry])
            found, similarity = np.r_[found, examples[examples != skip]], np.r_[similarity, scores[examples != skip]]
            best = np.lexsort((found, -similarity))[:NEIGHBOURS]
            found, similarity = found[best], similarity[best]
        return found, similarity


def _weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one text, of length 1."""
    weights = (1 + np.log(counts)) * idf
    return weights / np.sqrt(weights @ weights)


def _counted(texts: list, terms: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every model term in the texts, by text, then term."""
    hashes, owner, _ = stem_hashes(texts, ALPHANUMERIC, STEMS)
    at = terms.of(hashes)
    keys, counts = np.unique(owner[at >= 0] * len(terms.values) + at[at >= 0], return_counts=True)
    return keys // max(len(terms.values), 1), keys % max(len(terms.values), 1), counts


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model:
    """Fit a model on labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); rows with
    a null in either label column are left out. Equal texts count once, with
    the larger label. Terms are chosen on the examples; how common a term is
    counts over all of ``docs``. Without examples, every score is 0.
    """
    docs = in_small_batches(docs.select("doc_id", "text"))
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sample = docs.join(F.broadcast(chosen), "doc_id").groupBy(F.md5(F.coalesce("text", F.lit(""))).alias("copy")).agg(
        F.min("doc_id").alias("doc_id"), F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("copy").persist()

    def use(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, j in slices(frame.text.tolist()):
                part = frame.iloc[i:j]
                hashes, owner, _ = stem_hashes(part.text.tolist(), ALPHANUMERIC, STEMS)
                pairs = pd.DataFrame({"term": hashes.view(np.int64), "owner": owner}).drop_duplicates()
                pairs["toxic"] = part.toxic.to_numpy()[pairs.owner]
                yield pairs.groupby("term").agg(n=("toxic", "size"), toxic=("toxic", "sum")).reset_index()

    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / total if total else 0.0
    uses = sample.mapInPandas(use, "term bigint, n bigint, toxic bigint").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    uses = uses.where("n >= 3").withColumn("dependence", F.expr(
        f"pow(toxic - n * {share}D, 2) / (n * {share * (1 - share) or 1.0}D * greatest(1 - n / {max(total, 1)}D, 1e-3))"))
    kept = uses.where(f"dependence >= {LEAST_DEPENDENCE}").orderBy(F.desc("dependence"), "term").limit(TERMS).select("term").toPandas()
    terms = Lookup(np.sort(kept.term.to_numpy(np.int64).view(np.uint64)))

    def frequency(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, rows = np.zeros(len(terms.values), np.int64), 0
        for frame in frames:
            texts = frame.text.tolist()
            rows += len(texts)
            for i, j in slices(texts):
                count += np.bincount(_counted(texts[i:j], terms)[1], minlength=len(count))
        yield pd.DataFrame({"term": np.r_[-1, np.flatnonzero(count)], "n": np.r_[rows, count[count > 0]]})

    rows = docs.select("text").mapInPandas(frequency, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term").n
    idf = np.log((1 + rows.get(-1, 0)) / (1 + rows.reindex(np.arange(len(terms.values)), fill_value=0).to_numpy())) + 1

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, j in slices(frame.text.tolist()):
                part = frame.iloc[i:j]
                text, term, count = _counted(part.text.tolist(), terms)
                limits = np.searchsorted(text, np.arange(len(part) + 1))
                yield pd.DataFrame({"doc_id": part.doc_id, "toxic": part.toxic, "terms": np.split(term, limits[1:-1]), "counts": np.split(count, limits[1:-1])})

    found = sample.mapInPandas(vectors, "doc_id bigint, toxic int, terms array<bigint>, counts array<bigint>").toPandas()
    sample.unpersist()
    return _fitted(found, terms, idf)


def _fitted(found: pd.DataFrame, terms: Lookup, idf: np.ndarray) -> Model:
    """Index the example vectors and fit the curve from votes to scores."""
    found["main"] = [max(zip(c, t), default=(0, -1))[1] for t, c in zip(found.terms, found.counts)]
    found = found.sort_values(["main", "doc_id"])  # like examples share blocks, so bounds are tight
    blank = found.main < 0
    share = lambda rows: (rows.toxic.sum() + 0.5 * (len(found) > 0) * found.toxic.mean()) / (len(rows) + 0.5) if len(found) else 0.0
    without, found = share(found[blank]), found[~blank]
    sizes = [len(t) for t in found.terms]
    weights = [_weights(np.asarray(c), idf[np.asarray(t)]) for t, c in zip(found.terms, found.counts)]
    flat = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    index = ExampleIndex(found.doc_id.to_numpy(), found.toxic.to_numpy(), np.repeat(np.arange(len(found)), sizes), flat(found.terms, np.int64), flat(weights, float), len(terms.values))
    votes = []
    for i, (own, weight) in enumerate(zip(found.terms, weights)):
        near, similarity = index.nearest(np.asarray(own), weight, skip=i)
        if len(near):
            votes.append((similarity @ index.toxic[near] / similarity.sum(), index.toxic[i]))
    levels = [[0.0, 0.0, 0.5], [1.0, 0.5, 0.5]] if not votes else []
    for vote, label in sorted(votes):  # pooled until the share of toxic examples rises with the vote
        levels.append([vote, label, 1.0])
        while len(levels) > 1 and levels[-2][1] / levels[-2][2] >= levels[-1][1] / levels[-1][2]:
            vote, label, n = levels.pop()
            levels[-1] = [(levels[-1][0] * levels[-1][2] + vote * n) / (levels[-1][2] + n), levels[-1][1] + label, levels[-1][2] + n]
    return Model(terms, idf, index, np.array([v for v, _, _ in levels]), np.array([(t + 0.5) / (n + 1) for _, t, n in levels]), float(without))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add the toxicity of each whole text: ``score`` (0 to 1) and ``evidence``.

    ``evidence`` lists the three nearest examples with doc_id, similarity and
    label. Texts without a term of the model, empty and null ones included,
    score as such examples do on average and have no evidence. Existing columns
    of these names are replaced. Every text is scored by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, evidence array<struct<doc_id: bigint, similarity: double, toxic: int>>")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, model = {}, shared.value
        for part in parts:
            texts, out = part.tolist(), []
            for i, j in slices(texts):
                text, term, count = _counted(texts[i:j], model.terms)
                limits = np.searchsorted(text, np.arange(j - i + 1)).tolist()
                for a, b in zip(limits[:-1], limits[1:]):
                    key = (term[a:b].tobytes(), count[a:b].tobytes())
                    if key not in known:
                        if len(known) > 50_000:
                            known.clear()
                        known[key] = model.score(term[a:b], count[a:b])
                    out.append(known[key])
            yield pd.DataFrame(out, columns=["score", "evidence"])

    scored = in_small_batches(docs).withColumn("score", score(F.col("text").cast("string")))
    return scored.withColumn("evidence", F.col("score.evidence")).withColumn("score", F.col("score.score"))
