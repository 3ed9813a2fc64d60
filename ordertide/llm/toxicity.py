"""Toxicity by multiple-instance learning: labels are on documents, scores on sentences.

A document is toxic if any of its sentences is.  Sentence probabilities are combined
by a noisy-or, whose leak term absorbs labels that no sentence explains.  Training
fits the sentence weights through that combination, so the same model then points at
the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrow_text import LOWER, WORD, SpanHashes, byte_class, list_array, text_slices, word_spans

# Labelled documents that a model is fitted on, and words that it may use.
TRAINING_DOCS = 20_000
MAX_WORDS = 2_000
# Documents that must hold a word before it can be used.
MIN_DOCS = 4
# Score of a sentence without any telling word, as a logit.  Only what a sentence has
# above it is evidence, so plain sentences count for nothing, however many a text has.
PLAIN_SENTENCE = -10.0
# Bytes of a word's beginning that count as a word too, for its inflected forms.
STEM_BYTES = 5

_SENTENCE_END = byte_class(b".!?\n")


@dataclass
class ToxicityModel:
    """Weights of lower-case words and word beginnings, found by hash, and the leak rate."""

    words: np.ndarray
    weights: np.ndarray
    leak: float

    def sentence_scores(self, word: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        known = self.words[at] == word
        return PLAIN_SENTENCE + np.bincount(sentence[known], self.weights[at[known]], minlength=count)


def _evidence(z: np.ndarray) -> np.ndarray:
    """What sentences of these logits add to -log P(not toxic) of their document."""
    return np.logaddexp(0, np.maximum(z, PLAIN_SENTENCE)) - np.logaddexp(0, PLAIN_SENTENCE)


def _sentence_words(part, data, offsets) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and their beginnings, with their sentence; the sentences' rows and byte spans.

    A word that a sentence repeats is listed once.
    """
    starts, ends, _ = word_spans(data, offsets, WORD)
    stops = np.cumsum(_SENTENCE_END[data])
    row = np.searchsorted(offsets, starts, side="right") - 1
    place = (stops[starts] if len(starts) else starts) + row  # rises with every full stop and every row
    new = np.diff(place, prepend=-1) > 0
    first = np.flatnonzero(new)
    sentence = np.cumsum(new) - 1
    spans = SpanHashes(LOWER[data])
    long = np.flatnonzero(ends - starts > STEM_BYTES)
    hashes = np.concatenate([spans.of(starts, ends), ~spans.of(starts[long], starts[long] + STEM_BYTES)])
    sentence = np.concatenate([sentence, sentence[long]])
    order = np.lexsort((hashes, sentence))
    hashes, sentence = hashes[order], sentence[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (np.diff(hashes) != 0) | (np.diff(sentence) != 0)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return hashes[keep], sentence[keep], row[first], starts[first], ends[last]


def _fit(words, word, sentence, doc_of, toxic, steps: int) -> ToxicityModel:
    """Gradient descent (Adam) on the log-likelihood of the document labels.

    ``word`` indexes ``words`` for every word of every ``sentence``; ``doc_of`` gives
    the sentence's document.
    """
    docs = len(toxic)
    params = np.zeros(len(words) + 1)  # word weights and the leak (as a logit)
    params[:-1], params[-1] = 3.0, -3.0
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, params[word], minlength=len(doc_of)) + PLAIN_SENTENCE
        p, leak = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-params[-1]))
        clean = np.bincount(doc_of, _evidence(z), minlength=docs) - np.log1p(-leak)  # -log P(not toxic)
        slope = np.where(toxic > 0, -1 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-6), 1.0)
        by_sentence = slope[doc_of] * p * (z > PLAIN_SENTENCE)
        grad = np.append(np.bincount(word, by_sentence[sentence], minlength=len(words)), slope.sum() * leak) / docs
        grad[:-1] += 2e-5 * params[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        params -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(words, params[:-1], float(1 / (1 + np.exp(-params[-1]))))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_docs: int = TRAINING_DOCS, steps: int = 300,
) -> ToxicityModel:
    """Fit a model on at most ``max_docs`` labelled documents, picked by a hash of their id.

    ``labels`` holds the id and a 0/1 label; rows with nulls are ignored.  Spark
    counts in how many documents each word occurs and picks the ``MAX_WORDS`` words
    that toxic documents hold most above average; only those words reach the driver.
    Without labels of both kinds, the model gives every document the same score.
    """
    picked = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).na.drop()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body")).join(F.broadcast(picked), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "body"):
            word, sentence, row, _, _ = _sentence_words(part, data, offsets)
            counts = np.bincount(row[sentence], minlength=part.num_rows)
            order = np.argsort(sentence, kind="stable")
            own = (sentence - np.searchsorted(row, row[sentence]))[order].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(1), list_array(pa.array(word[order].view(np.int64)), counts), list_array(pa.array(own), counts)],
                names=["label", "words", "sentences"],
            )

    bags = texts.select("body", "label").mapInArrow(
        features, "label double, words array<bigint>, sentences array<int>"
    ).checkpoint()
    total = bags.agg(F.count("label").alias("docs"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("toxic")).first()
    rate = total.toxic / max(total.docs, 1)
    above = (F.col("toxic") - rate * F.col("docs")) / F.sqrt(F.col("docs"))
    words = np.sort(np.array([
        r.word for r in bags.select("label", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word").agg(F.count("label").alias("docs"), F.sum("label").alias("toxic"))
        .where(F.col("docs") >= MIN_DOCS).orderBy(above.desc(), "word").limit(MAX_WORDS).collect()
    ], np.int64).view(np.uint64))
    if not len(words) or not 0 < rate < 1:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), rate)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            word = batch.column(1).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            at = np.minimum(np.searchsorted(words, word), len(words) - 1)
            keep = words[at] == word
            counts = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[keep], minlength=len(sizes))
            sentence = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), list_array(pa.array(at[keep].astype(np.int32)), counts), list_array(pa.array(sentence[keep]), counts)],
                names=["label", "words", "sentences"],
            )

    table = bags.mapInArrow(known, "label double, words array<int>, sentences array<int>").toArrow().combine_chunks()
    found, places = (table[c].combine_chunks() for c in ("words", "sentences"))
    key = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy()) << 32 | places.flatten().to_numpy()
    distinct, sentence = np.unique(key, return_inverse=True)
    return _fit(words, found.flatten().to_numpy(), sentence, distinct >> 32, table["label"].to_numpy(), steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, sentences`` for every document, one row per input row.

    ``score`` is the probability of a toxic label.  ``sentences`` lists the sentences
    that are more likely toxic than not, as character positions ``start`` and ``end``
    with their own ``score``.  A text without words (null and empty ones too) has the
    model's leak rate as its score.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "body"):
            word, sentence, row, starts, ends = _sentence_words(part, data, offsets)
            z = model.sentence_scores(word, sentence, len(row))
            clean = np.bincount(row, _evidence(z), minlength=part.num_rows) - np.log1p(-min(model.leak, 1 - 1e-9))
            bad = np.flatnonzero(z > 0)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            base = chars[offsets[row[bad]]]
            found = pa.StructArray.from_arrays(
                [pa.array(chars[starts[bad]] - base), pa.array(chars[ends[bad]] - base), pa.array(1 / (1 + np.exp(-z[bad])))],
                ["start", "end", "score"],
            )
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(-np.expm1(-clean)), list_array(found, np.bincount(row[bad], minlength=part.num_rows))],
                names=["doc_id", "score", "sentences"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"))
    return texts.mapInArrow(
        score,
        f"doc_id {dict(texts.dtypes)['doc_id']}, score double, sentences array<struct<start:bigint,end:bigint,score:double>>",
    )
