"""Score texts for toxicity with a classifier trained by weak supervision.

Voters are found in a sample of labelled documents: words and word beginnings that
toxic documents use more, once, twice or three times a text, and patterns of such
words taken together.  A generative model estimates how often each voter fires in
either class and how strongly voters repeat each other, and gives every sampled
document a probability of being toxic; the given label counts as one more voter,
which can be wrong.  A linear classifier learns these probabilities from the votes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import saved, without
from .wordstream import NOT_ALPHANUMERIC, Words, mix, word_beginnings, word_blocks

_BEGINNINGS = range(3, 13)
_TIMES = (1, 2, 3)
_TOGETHER = (1, 2, 3, 4, 6)


class ToxicityModel(NamedTuple):
    """Term codes in order, and the weights of votes by times and term, then together."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _terms(words: Words):
    """Word positions and codes: whole words, and beginnings of longer words."""
    yield np.arange(len(words.codes)), mix(words.codes ^ np.uint64(0x2545F4914F6CDD1D))
    yield from word_beginnings(words, NOT_ALPHANUMERIC, True, _BEGINNINGS)


def _found(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts and places of the terms found in them, how often, and how many words of each text are terms."""
    n, k = len(words.first) - 1, len(terms)
    text = np.repeat(np.arange(n), np.diff(words.first))
    likely = np.zeros(1 << 16, bool)
    likely[(terms >> np.uint64(48)).astype(np.int64)] = True
    pairs, named = [np.empty(0, np.int64)], np.zeros(len(words.codes), bool)
    for at, codes in _terms(words):
        maybe = likely[(codes >> np.uint64(48)).astype(np.int64)]
        at, codes = at[maybe], codes[maybe]
        term = np.searchsorted(terms, codes)
        found = terms[np.minimum(term, k - 1)] == codes if k else np.zeros(len(codes), bool)
        pairs.append(text[at[found]] * k + term[found])
        named[at[found]] = True
    pairs, times = np.unique(np.concatenate(pairs), return_counts=True)
    return pairs // max(k, 1), pairs % max(k, 1), times, np.bincount(text[named], minlength=n)


def votes(words: Words, terms: np.ndarray) -> np.ndarray:
    """Which voters fire in each text: a row of booleans for each."""
    text, term, times, together = _found(words, terms)
    fired = np.zeros((len(together), len(_TIMES), len(terms)), bool)
    for i, least in enumerate(_TIMES):
        fired[text[times >= least], i, term[times >= least]] = True
    return np.concatenate([fired.reshape(len(together), len(_TIMES) * len(terms)), np.stack([together >= t for t in _TOGETHER], 1)], 1)


def vote_sums(words: Words, model: ToxicityModel) -> np.ndarray:
    """The sum of the weights of each text's votes, in memory that doesn't grow with the number of voters."""
    text, term, times, together = _found(words, model.terms)
    single = len(_TIMES) * len(model.terms)
    by_times = np.cumsum(model.weights[:single].reshape(len(_TIMES), len(model.terms)), 0)
    by_words = np.concatenate([[0], np.cumsum(model.weights[single:])])
    sums = np.bincount(text, by_times[np.searchsorted(_TIMES, times, "right") - 1, term], len(together))
    return sums + by_words[np.searchsorted(_TOGETHER, together, "right")]


def _toxic_documents(batches):
    """How many of the texts have each term, as ``code, n``."""
    found = [np.empty(0, np.uint64)]
    for batch in batches:
        for _, _, words in word_blocks(batch.column("text"), NOT_ALPHANUMERIC, True):
            text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            at, codes = (np.concatenate(x) for x in zip(*_terms(words)))
            order = np.lexsort((text[at], codes))
            of, codes = text[at][order], codes[order]
            new = np.ones(len(codes), bool)
            new[1:] = (codes[1:] != codes[:-1]) | (of[1:] != of[:-1])
            found.append(codes[new])
    codes, n = np.unique(np.concatenate(found), return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n.astype(np.int64))], ["code", "n"])


def term_counts(sample: DataFrame, least: float = 2) -> DataFrame:
    """Terms of at least ``least`` toxic documents of ``sample(row, text, toxic)``.

    Returns ``code`` and, in ``n``, how many toxic, then clean, documents have it once, twice,
    three times.  Terms with the same ``documents`` occur in the same ones, equally often.
    ``row`` must tell documents apart.
    """
    common = (sample.where("toxic = 1").select("text").mapInArrow(_toxic_documents, "code long, n long")
              .groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("code").toArrow())
    shared = sample.sparkSession.sparkContext.broadcast(np.sort(common.column("code").to_numpy().view(np.uint64)))

    def run(batches):
        known = shared.value
        if not len(known):
            return
        pairs, toxic, names, n = [np.empty(0, np.int64)], [np.empty(0, bool)], [np.empty(0, np.uint64)], 0
        for batch in batches:
            labels = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            ids = mix(batch.column("row").to_numpy().view(np.uint64))
            for row, stop, words in word_blocks(batch.column("text"), NOT_ALPHANUMERIC, True):
                text = np.repeat(np.arange(stop - row), np.diff(words.first)) + n
                for at, codes in _terms(words):
                    term = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    same = known[term] == codes
                    pairs.append(term[same] << 32 | text[at[same]])
                toxic.append(labels[row:stop])
                names.append(ids[row:stop])
                n += stop - row
        pair, times = np.unique(np.concatenate(pairs), return_counts=True)
        if not len(pair):
            return
        term, of = pair >> 32, pair & 0xFFFFFFFF
        label, times = np.concatenate(toxic)[of], np.minimum(times, len(_TIMES))
        begin = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
        sums = [np.add.reduceat(((times >= t) & (label == kind)).astype(np.int64), begin) for kind in (True, False) for t in _TIMES]
        documents = np.bitwise_xor.reduceat(mix(np.concatenate(names)[of] + times.astype(np.uint64)), begin)
        yield pa.RecordBatch.from_arrays(
            [pa.array(known[term[begin]].view(np.int64)), pa.array(list(np.stack(sums, 1)), pa.list_(pa.int64())),
             pa.array(documents.view(np.int64))], ["code", "n", "documents"])

    counted = sample.select("row", "text", "toxic").mapInArrow(run, "code long, n array<long>, documents long")
    width = 2 * len(_TIMES)
    return counted.groupBy("code").agg(F.array(*(F.sum(F.col("n")[i]) for i in range(width))).alias("n"), F.bit_xor("documents").alias("documents"))


def posterior(fired: np.ndarray, labels: np.ndarray, rows: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that a document is toxic, from its votes and its given label.

    Each row of ``fired`` and ``labels`` stands for so many documents as ``rows`` says.

    Expectation and maximisation in turn.  Votes that go together more than their
    classes explain count for less: each is divided by the sum of its correlations.
    """
    fired, trust = fired.astype(float), 0.95
    chance = np.where(labels, trust, 1 - trust)
    for _ in range(rounds):
        n = np.array([chance @ rows, (1 - chance) @ rows])
        rates = (np.stack([(chance * rows) @ fired, ((1 - chance) * rows) @ fired]) + 0.5) / (n[:, None] + 1)
        rest = (fired - chance[:, None] * rates[0] - (1 - chance)[:, None] * rates[1]) * np.sqrt(rows)[:, None]
        scale = np.sqrt((rest ** 2).sum(0)) + 1e-9
        related = np.clip((rest / scale).T @ (rest / scale), 0, 1)
        np.fill_diagonal(related, 1)
        share = 1 / related.sum(0)
        odds = (np.log(n[0] + 1) - np.log(n[1] + 1) + fired @ (share * np.log(rates[0] / rates[1]))
                + (1 - fired) @ (share * np.log((1 - rates[0]) / (1 - rates[1]))) + np.where(labels, 1, -1) * np.log(trust / (1 - trust)))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        trust = float(np.clip(np.average(np.where(labels, chance, 1 - chance), weights=rows), 0.6, 0.99))
    return chance


def linear_fit(fired: np.ndarray, target: np.ndarray, rows: np.ndarray, penalty: float = 0.3, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on ``target`` probabilities; the last is the bias."""
    x = np.concatenate([fired, np.ones((len(fired), 1))], 1).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (rows * (target - p)) - ridge * weights
        step = np.linalg.solve((x * (rows * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(ridge), slope)
        weights += step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return weights


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` and the texts of these documents.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their ids; rows
    with a null id or label are left out.  Without labels of both kinds, or without
    terms that tell them apart, the model gives every text the share of toxic rows.
    """
    spark = documents.sparkSession
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "toxicity_labels")
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.repartition(-(-max_rows // 5000) if chosen.count() > 5000 else 1)
    sample = saved(sample.withColumn("row", F.monotonically_increasing_id()), "toxicity_sample")
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.empty(0, np.uint64), np.zeros(len(_TOGETHER)), 30.0 if toxic else -30.0)
    excess = F.array(*(F.col("n")[i] - 5.0 * toxic / clean * F.col("n")[i + len(_TIMES)] for i in range(len(_TIMES))))
    least = max(2.0, 0.01 * toxic)
    # Of terms in the same documents, such as the beginnings of one word, one is enough.
    best = (term_counts(sample, least).withColumn("excess", excess).where(F.array_max("excess") >= least)
            .groupBy("documents").agg(F.min("code").alias("code"), F.any_value("excess").alias("excess")).collect())
    best.sort(key=lambda r: r.code % (1 << 64))
    terms = np.array([r.code for r in best], np.int64).view(np.uint64)
    # A term votes by those of its times that toxic documents have more often.
    voters = np.array([r.excess for r in best]).reshape(len(best), len(_TIMES)).T.ravel() >= least
    voters = np.concatenate([voters, np.ones(len(_TOGETHER), bool)])

    def run(batches):
        for batch in batches:
            bits = [np.packbits(votes(w, terms)[:, voters], axis=1) for _, _, w in word_blocks(batch.column("text"), NOT_ALPHANUMERIC, True)]
            rows = [r.tobytes() for block in bits for r in block]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("toxic")], ["votes", "toxic"])

    # Documents with the same votes and label are one row, with their number.
    rows = sample.select("text", "toxic").mapInArrow(run, "votes binary, toxic int").groupBy("votes", "toxic").count().toArrow()
    packed = np.frombuffer(b"".join(rows.column("votes").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    fired = np.unpackbits(packed, axis=1)[:, :voters.sum()].astype(bool)
    number = rows.column("count").to_numpy().astype(float)
    fitted = linear_fit(fired, posterior(fired, rows.column("toxic").to_numpy().astype(bool), number), number)
    weights = np.zeros(len(voters))
    weights[voters] = fitted[:-1]
    return ToxicityModel(terms, weights, float(fitted[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to documents with a ``text``; higher is likelier toxic.

    Only the text counts.  Null and empty texts get the score of a text without votes.
    An input column named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    out = without(documents, ["score"])

    def run(batches):
        model = ToxicityModel(*shared.value)
        for batch in batches:
            scores = [np.empty(0)]
            for _, _, words in word_blocks(batch.column("text"), NOT_ALPHANUMERIC, True):
                scores.append(1 / (1 + np.exp(-np.clip(vote_sums(words, model) + model.bias, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return out.mapInArrow(run, T.StructType([*out.schema.fields, T.StructField("score", T.DoubleType())]))
