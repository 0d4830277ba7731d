"""Toxicity of documents by multiple-instance learning.

Labels say which documents are toxic, not which sentences. Every sentence gets
a probability from a logistic model over its terms, words and their first
letters, and a document is toxic
unless none of its sentences is: the probabilities are combined by noisy-or,
with a leak for toxicity that no known term shows. Training on document labels
through that combination finds the sentences that explain them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
STEMS = (4, 5, 6, 7)


def terms_of(text: str) -> set[str]:
    """The words of a lower-case text, and the stems of the longer ones, marked by a hyphen."""
    words = set(WORD.findall(text))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and bias of the sentence model, and the noisy-or leak."""

    weights: dict[str, float]
    bias: float
    leak: float

    def sentence(self, terms: set[str]) -> float:
        """Probability that a sentence with these known terms is toxic."""
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[w] for w in terms))))

    def document(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's toxicity, and begin, end and probability of each sentence with known terms."""
        lowered = (text or "").lower()
        if self.weights.keys().isdisjoint(terms_of(lowered)):
            return self.leak, []
        sentences = []
        # Offsets hold in the original text only if lower-casing kept its length.
        aligned = len(lowered) == len(text or "")
        for match in SENTENCE.finditer(text or ""):
            lower = lowered[match.start():match.end()] if aligned else match.group().lower()
            if known := self.weights.keys() & terms_of(lower):
                sentences.append((match.start(), match.end(), self.sentence(known)))
        clean = np.prod([1 - p for _, _, p in sentences]) if sentences else 1.0
        return float(1 - (1 - self.leak) * clean), sentences


def _noisy_or(labels: np.ndarray, doc: np.ndarray, sentence: np.ndarray, term: np.ndarray, terms: int,
              rounds: int, penalty: float) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak that maximise the likelihood of the document labels (Adam, full batch)."""
    theta, mean, spread = np.r_[np.zeros(terms), -2.0, -4.0], np.zeros(terms + 2), np.zeros(terms + 2)
    n = int(sentence.max()) + 1 if len(sentence) else 0
    owner = np.zeros(n, np.int64)
    owner[sentence] = doc
    for step in range(1, rounds + 1):
        logits = np.bincount(sentence, theta[term], n) + theta[-2]
        p, leak = 1 / (1 + np.exp(-logits)), 1 / (1 + np.exp(-theta[-1]))
        log_clean = np.log1p(-np.minimum(p, 1 - 1e-12))
        toxic = 1 - (1 - leak) * np.exp(np.bincount(owner, log_clean, len(labels)))
        pull = labels / np.maximum(toxic, 1e-12) - 1
        per_sentence = pull[owner] * p
        slope = np.r_[np.bincount(term, per_sentence[sentence], terms), per_sentence.sum(), leak * pull.sum()]
        # At zero, a weight moves only if the labels pull harder than the penalty.
        pulled = np.sign(slope[:terms]) * np.maximum(np.abs(slope[:terms]) - penalty, 0)
        slope[:terms] = np.where(theta[:terms] == 0, pulled, slope[:terms] - penalty * np.sign(theta[:terms]))
        slope /= len(labels)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        moved = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
        # A weight that would change its sign stops at zero.
        moved[:terms][theta[:terms] * moved[:terms] < 0] = 0
        theta = moved
    return theta[:terms], float(theta[-2]), float(1 / (1 + np.exp(-theta[-1])))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of ``most`` labelled documents at the most, chosen by a hash of their ids.

    Ids and labels that are null take no part; an id with several labels has
    the largest. The choice is small, so it is sent to the documents.
    """
    chosen = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.col(label)).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.join(F.broadcast(chosen), "id").select("text", "label")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, min_excess: float = 4.0, min_documents: int = 3,
                 min_lift: float = 3.0, rounds: int = 400, penalty: float = 0.3, label: str = "toxic") -> ToxicityModel:
    """Fit the model on ``max_documents`` labelled documents at the most.

    Terms that stand in ``min_documents`` documents take part if the odds that
    a document with them is toxic are ``min_lift`` times those of any document,
    and if chance would have to err by ``min_excess`` standard deviations to make
    as many of them toxic. Odds have no upper end, so a term can pass whatever
    share of the documents is toxic. The number of terms is not limited: those
    whose pull on the labels is below ``penalty`` get no weight. Without such
    terms every document gets the share of toxic ones as its score.
    """
    sample = labelled_sample(docs, labels, label, max_documents)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))

    def stems(length: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) > length), lambda w: F.concat(w.substr(1, length), F.lit("-")))

    terms = sample.select("label", F.explode(F.array_distinct(F.concat(words, *map(stems, STEMS)))).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic"))
    counts = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    rate = counts["toxic"] / max(1, counts["n"])
    excess = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    telling = F.col("toxic") * (1 - rate) > min_lift * rate * (F.col("n") - F.col("toxic"))
    chosen = terms.where((F.col("n") >= min_documents) & telling & (excess >= min_excess)).orderBy("word")
    known = [r["word"] for r in chosen.select("word").collect()]
    if not known:
        return ToxicityModel({}, -4.0, rate)
    number = {w: i for i, w in enumerate(known)}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = []
            for text in batch.column(0):
                lists = ([number[w] for w in terms_of(s) & number.keys()] for s in SENTENCE.findall(text.as_py().lower()))
                bags.append([x for x in lists if x])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(bags, pa.list_(pa.list_(pa.int32())))], ["label", "bags"])

    rows = sample.mapInArrow(convert, "label int, bags array<array<int>>").collect()
    doc, sentence, term, n = [], [], [], 0
    for i, row in enumerate(rows):
        for bag in row["bags"]:
            doc += [i] * len(bag)
            sentence += [n] * len(bag)
            term += bag
            n += 1
    found = _noisy_or(np.array([r["label"] for r in rows], float), *(np.array(x, np.int64) for x in (doc, sentence, term)), len(known), rounds, penalty)
    return ToxicityModel({w: x for w, x in zip(known, found[0].tolist()) if x}, *found[1:])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text", offending: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``sentences``: begin, end and probability of the offending ones.

    Whole texts are read; null and empty ones score the leak, as do all texts
    without a known term. Offsets count characters.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.document(t.as_py()) for t in batch.column(1)]
            spans = [[{"begin": a, "end": b, "probability": p} for a, b, p in s if p >= offending] for _, s in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p for p, _ in found], pa.float64()), pa.array(spans, kind)], schema.names)

    kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
    span = T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("probability", T.DoubleType())])
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("score", T.DoubleType()),
                           T.StructField("sentences", T.ArrayType(span))])
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(convert, schema)
