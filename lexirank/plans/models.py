"""Language identification: a naive Bayes model over letters and words.

Each line is described by its lower-cased words and the letter trigrams of those
words (with word boundaries), hashed into a fixed-size vector, and labelled by
its folder's language with case, surrounding white space and Unicode form
folded, so that spellings of one folder name form one class.  Training is Spark
ML's multinomial naive Bayes over the words that each class has, counted once;
prediction adds up the scores of a line's words.  Whole files are classified by
summing their lines' log-likelihoods, which equals classifying the file's pooled
counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as tx
from ..session import saved, work_dir
from ..sources import corpus

NUM_FEATURES = 1 << 18
SMOOTHING = 0.5


class LanguageModel(NamedTuple):
    """Log-likelihoods by class: of the class itself, and of each hashed term (a row for each term)."""

    classes: np.ndarray
    terms: np.ndarray


def lettered_words(lines: DataFrame) -> DataFrame:
    """Lines with a letter, with their lower-cased ``words``."""
    return lines.where(F.col("text").rlike(r"\p{L}")).withColumn("words", tx.words(F.lower("text")))


def word_terms(word: str = "word") -> Column:
    """A word and its boundary-padded letter trigrams."""
    padded = F.concat(F.lit("<"), F.col(word), F.lit(">"))
    grams = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(padded, i, F.lit(3)))
    return F.concat(F.array(word), grams)


def word_counts(lines: DataFrame, *by: str) -> DataFrame:
    """How often each label has each ``word``, and, with a null word, how many lines with letters: ``n``."""
    each = lettered_words(lines).select("label", *by, F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    return saved(each.groupBy("label", *by, "word").agg(F.count(F.lit(1)).alias("n")), "label_words")


def fit(counts: DataFrame):
    """Fit the model on ``counts(label, word, n)``; returns ``(model, indexer, hasher)``.

    A word counts as often as it occurs, which gives the same model as all lines one by one.
    """
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc").fit(counts)
    data = indexer.transform(hasher.transform(counts.where("word IS NOT NULL").withColumn("terms", word_terms())))
    fitted = NaiveBayes(featuresCol="features", labelCol="label_index", weightCol="n", smoothing=SMOOTHING, modelType="multinomial").fit(data)
    lines = {r.label: r.n for r in counts.where("word IS NULL").groupBy("label").agg(F.sum("n").alias("n")).collect()}
    n = np.array([lines[x] for x in indexer.labels], float)
    classes = np.log(n + SMOOTHING) - np.log(n.sum() + SMOOTHING * len(n))
    return LanguageModel(classes, np.ascontiguousarray(fitted.theta.toArray().T)), indexer, hasher


def train(lines: DataFrame):
    """Fit the model on ``lines(text, label)``; returns ``(model, indexer, hasher)``."""
    return fit(word_counts(lines))


def hashed_terms(words: pa.Array, size: int = NUM_FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """The terms of ``words``, hashed as HashingTF does (``size`` is a power of two), and where each word's begin."""
    n = len(words)
    padded = pa.concat_arrays([pc.binary_join_element_wise("<", words, ">", "")])
    _, ends, data = padded.buffers()
    ends, data = np.frombuffer(ends, np.int32)[:n + 1].astype(np.int64), np.frombuffer(data, np.uint8)
    data = np.concatenate([data[:ends[-1]], np.zeros(4, np.uint8)]).astype(np.uint32)
    letters = np.append(np.flatnonzero((data[:ends[-1]] & 0xC0) != 0x80), ends[-1])
    first = np.searchsorted(letters, ends)
    # A word of n letters has n trigrams; the word itself comes before them.
    sizes = np.diff(first) - 1
    begins = np.cumsum(sizes) - sizes
    gram = np.arange(sizes.sum()) - np.repeat(begins - first[:-1] + 1, sizes)
    start, stop = letters[gram], letters[np.minimum(gram + 3, len(letters) - 1)]
    start[begins], stop[begins] = ends[:-1] + 1, ends[1:] - 1

    def mixed(k):
        k = k * np.uint32(0xCC9E2D51)
        return (k << np.uint32(15) | k >> np.uint32(17)) * np.uint32(0x1B873593)

    length = stop - start
    code, left = np.full(len(start), 42, np.uint32), np.arange(len(start))
    for at in range(0, length.max(initial=0), 4):
        left = left[length[left] > at]
        rest = length[left] - at
        four = sum(np.where(rest > i, data[np.minimum(start[left] + at + i, len(data) - 1)], 0).astype(np.uint32) << np.uint32(8 * i) for i in range(4))
        new = code[left] ^ mixed(four)
        code[left] = np.where(rest >= 4, (new << np.uint32(13) | new >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64), new)
    code ^= length.astype(np.uint32)
    code = (code ^ code >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    code = (code ^ code >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return (code ^ code >> np.uint32(16)) & np.uint32(size - 1), begins


def predict(model: LanguageModel, indexer, hasher, lines: DataFrame) -> DataFrame:
    """Add ``predicted`` (class label), ``confidence`` and ``log_likelihood`` (by class) to lines with letters; drops ``text``.

    Each word of a batch of lines is scored once, however often it occurs there.
    """
    shared = lines.sparkSession.sparkContext.broadcast((tuple(model), list(indexer.labels), hasher.getNumFeatures()))
    worded = lettered_words(lines).drop("text")
    kept = [f for f in worded.schema.fields if f.name != "words"]

    def run(batches):
        (classes, terms), labels, size = shared.value
        for whole in batches:
            for begin in range(0, whole.num_rows, 10_000):
                batch = whole.slice(begin, 10_000)
                lists = batch.column("words")
                words = lists.flatten().dictionary_encode()
                codes, begins = hashed_terms(words.dictionary, size)
                scores = np.add.reduceat(terms[codes], begins)
                sizes = pc.list_value_length(lists).to_numpy()
                found = classes + np.add.reduceat(scores[words.indices.to_numpy()], np.cumsum(sizes) - sizes)
                best = found.argmax(1)
                confidence = 1 / np.exp(found - found.max(1, keepdims=True)).sum(1)
                likelihoods = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(labels), pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept), pa.array(labels, pa.string()).take(pa.array(best)), pa.array(confidence), likelihoods],
                    [*(f.name for f in kept), "predicted", "confidence", "log_likelihood"])

    added = [T.StructField("predicted", T.StringType()), T.StructField("confidence", T.DoubleType()), T.StructField("log_likelihood", T.ArrayType(T.DoubleType()))]
    return worded.mapInArrow(run, T.StructType([*kept, *added]))


def labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated lines with their label, written once for all fits and predictions."""
    out = work_dir(spark, "labelled_lines")
    corpus.corpus_lines(spark, root).withColumn("label", tx.fold_name("language")).write.parquet(out)
    return spark.read.parquet(out)


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Train on every line with letters and predict the language of each line.

    Returns ``file_id, line_no, language, label, predicted, confidence``; ``label``
    is the folded folder name the model learns and ``predicted`` its guess.
    """
    lines = labelled_lines(spark, root)
    model, indexer, hasher = train(lines)
    out = predict(model, indexer, hasher, lines)
    return out.select("file_id", "line_no", "language", "label", "predicted", "confidence")


FOLDS = 3


def cross_fitted_scores(lines: DataFrame, folds: int = FOLDS) -> tuple[DataFrame, list]:
    """Score every line with a model trained without the line's file.

    Files are split into ``folds`` groups by a hash of ``file_id``; each group is
    scored by a model fitted on the other groups, so a file cannot vouch for its
    own folder.  Every line is used for training ``folds - 1`` times and scored
    once.  Returns the scored lines and the class labels shared by all models.
    """
    labels = sorted(r.label for r in lines.select("label").distinct().where(F.col("label").isNotNull()).collect())
    fold = F.pmod(F.xxhash64("file_id"), F.lit(folds))
    counts = word_counts(lines.withColumn("fold", fold), "fold")
    parts = []
    for k in range(folds):
        model, indexer, hasher = fit(counts.where(F.col("fold") != k))
        scored = predict(model, indexer, hasher, lines.where(fold == k))
        # Re-order each model's log-likelihoods onto the shared label list.
        own = F.array(*[F.lit(x) for x in indexer.labels])
        ll = F.col("log_likelihood")
        def at(x):
            pos = F.array_position(own, F.lit(x)).cast("int")
            return F.when(pos > 0, F.element_at(ll, F.greatest(pos, F.lit(1)))).otherwise(F.lit(-1e300))

        aligned = F.array(*[at(x) for x in labels])
        parts.append(scored.select("file_id", "path", "language", "label", aligned.alias("ll"),
                                   F.array_contains(own, F.col("label")).alias("seen")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, labels


def misfiled_file_detection(spark: SparkSession, root: str, min_margin: float = 0.0) -> DataFrame:
    """Files whose text as a whole looks like another folder's language.

    Each line is scored by a model that never saw its file (cross-fitting); a
    file's lines' log-likelihoods are summed per class, which equals classifying
    the file's pooled word and trigram counts, and the best class is compared with
    the file's own folded folder name.  Returns ``file_id, path, language,
    predicted, n_lines, margin`` for files whose best class differs, ``margin``
    being the log-likelihood lead of the predicted class over the file's own.
    A file whose language the other folds' files do not have cannot be judged and
    is skipped.
    """
    lines = labelled_lines(spark, root)
    scored, labels = cross_fitted_scores(lines)
    n = len(labels)
    per_file = scored.groupBy("file_id", "path", "language", "label").agg(
        *[F.sum(F.col("ll")[i]).alias(f"c{i}") for i in range(n)], F.count(F.lit(1)).alias("n_lines"),
        F.bool_and("seen").alias("seen"),
    )
    arr = F.array(*[F.col(f"c{i}") for i in range(n)])
    names = F.array(*[F.lit(x) for x in labels])
    best = F.array_position(arr, F.array_max(arr)).cast("int")
    own = F.array_position(names, F.col("label")).cast("int")
    res = per_file.select(
        "file_id", "path", "language", "label", "n_lines", "seen",
        F.element_at(names, best).alias("predicted"),
        (F.array_max(arr) - F.element_at(arr, own)).alias("margin"),
    )
    return (
        res.where(F.col("seen") & (F.col("predicted") != F.col("label")) & (F.col("margin") > min_margin))
        .select("file_id", "path", "language", "predicted", "n_lines", "margin")
    )
