"""Toxicity learned from document labels by multiple-instance learning, and found per sentence.

A document is toxic when at least one of its sentences is: its probability is the
noisy-or of its sentences' probabilities.  Fitting that to document labels teaches
the sentence model which words matter, so it can then point at the sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.llm.annotate import annotate
from scorebook.llm.texts import row_slices, span_hashes, text_bytes, word_spans

FEWEST_TEXTS_WITH_WORD = 3
_IS_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_FILTER_BITS = 20
RESULTS = "score double, sentences array<struct<start: int, end: int, score: double>>"


@dataclass
class SentenceModel:
    """Hashes of the words that matter, in order, their weights, and the weight of any sentence."""

    words: np.ndarray
    weights: np.ndarray
    offset: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.words >> np.uint64(64 - _FILTER_BITS)] = True

    def word_weights(self, hashes: np.ndarray) -> np.ndarray:
        """The weight of each word; most words are ruled out by the leading bits of their hash."""
        found = np.zeros(len(hashes))
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        if len(at):
            place = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
            found[at] = np.where(self.words[place] == hashes[at], self.weights[place], 0)
        return found

    def score(self, texts: pa.Array, least: float = 0.5) -> list[pa.Array]:
        """Probability of each text, and its sentences of probability ``least`` or more."""
        data, offsets = text_bytes(texts)
        scores, sentences = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for first, last in row_slices(offsets):
            part = offsets[first : last + 1]
            found = split_words(data[part[0] : part[-1]], part - part[0])
            if not len(found.hashes):
                continue
            logits = self.offset + np.add.reduceat(self.word_weights(found.hashes), found.sentences)
            chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            clean = np.bincount(found.rows, np.log1p(-np.minimum(chance, 1 - 1e-12)), last - first)
            scores[first:last] = -np.expm1(clean)
            for k in np.flatnonzero(chance >= least):
                row, begin, end = found.rows[k], found.begins[k], found.ends[k]
                before = len(data[part[row] : part[0] + begin].tobytes().decode())
                inside = len(data[part[0] + begin : part[0] + end].tobytes().decode())
                sentences[first + row].append({"start": before, "end": before + inside, "score": float(chance[k])})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return [pa.array(scores), pa.array(sentences, kind)]


@dataclass
class Words:
    """Word hashes; for each sentence its first word, its row and its byte range."""

    hashes: np.ndarray
    sentences: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Lower-cased words of all rows, grouped into sentences, which end at ``. ! ?`` or a line's end."""
    starts, ends, first = word_spans(data, offsets, _IS_WORD)
    hashes = span_hashes(data, starts, ends, fold_case=True)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    place = np.cumsum(_ENDS_SENTENCE[data])[starts] + rows if len(starts) else starts
    begin = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(begin[1:], len(starts)) - 1 if len(begin) else begin
    return Words(hashes, begin, rows[begin], starts[begin], ends[last])


def split_texts(texts: pa.Array) -> Words:
    """The words of all texts, split a slice at a time: the working tables are many times as large as the text."""
    data, offsets = text_bytes(texts)
    parts, words = [split_words(data[:0], offsets[:1])], 0
    for first, last in row_slices(offsets):
        part = offsets[first : last + 1]
        found = split_words(data[part[0] : part[-1]], part - part[0])
        begins, ends = found.begins + part[0], found.ends + part[0]
        parts.append(Words(found.hashes, found.sentences + words, found.rows + first, begins, ends))
        words += len(found.hashes)
    return Words(*(np.concatenate([getattr(one, name) for one in parts]) for name in Words.__dataclass_fields__))


def train(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray, steps: int = 300, sparsity: float = 2e-5
) -> SentenceModel:
    """Fit word weights to document labels through the noisy-or; weights that do not help stay 0.

    Without texts of both labels nothing is learned and every text scores near 0.
    """
    found = split_texts(texts)
    sentence = np.repeat(np.arange(len(found.rows)), np.diff(np.append(found.sentences, len(found.hashes))))
    vocabulary, word = np.unique(found.hashes, return_inverse=True)
    pairs = np.unique(word * len(texts) + found.rows[sentence]) if len(word) else word
    frequent = np.bincount(pairs // max(len(texts), 1), minlength=len(vocabulary)) >= FEWEST_TEXTS_WITH_WORD
    number = np.cumsum(frequent) - 1
    keep = frequent[word]
    word, sentence, vocabulary = number[word[keep]], sentence[keep], vocabulary[frequent]
    values, offset = np.zeros(len(vocabulary) + 1), -6.0
    if len(vocabulary) and 0 < labels.mean() < 1:
        values[-1] = offset
        mean, square = np.zeros_like(values), np.zeros_like(values)
        sentences, rows = len(found.rows), found.rows
        scale = weights / weights.sum()
        for step in range(1, steps + 1):
            logits = values[-1] + np.bincount(sentence, values[word], sentences)
            chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            clean = np.exp(np.bincount(rows, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(texts)))
            pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0) * scale
            slope = chance * pull[rows]
            slopes = np.append(np.bincount(word, slope[sentence], len(vocabulary)), slope.sum())
            mean += 0.1 * (slopes - mean)
            square += 0.01 * (slopes * slopes - square)
            rate = 0.1 / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
            values -= rate * mean / (1 - 0.9**step)
            values[:-1] = np.sign(values[:-1]) * np.maximum(np.abs(values[:-1]) - rate[:-1] * sparsity, 0)
        offset = values[-1]
    used = values[:-1] != 0
    return SentenceModel(vocabulary[used], values[:-1][used], float(offset))


def score_toxicity(
    docs: DataFrame, model: SentenceModel, text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``doc`` (the row, or the columns in ``keep``), ``score`` and the offending ``sentences``.

    ``sentences`` holds character offsets and the probability of each sentence that is
    more likely toxic than not.  Whole texts are scored; a text without words scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, text_column, RESULTS, lambda texts: shared.value.score(texts), keep)
