"""Language identification with string kernels.

Texts are compared by which byte n-grams of one to three bytes they contain (a
blended-spectrum presence kernel). A bounded sample of labelled texts is
projected onto landmark texts (Nystroem's method), and one ridge regression per
language is fitted there. Scoring is two matrix products per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedconform.llm.staging import documents
from feedconform.llm.words import slices

# At most about this many labelled texts are used for fitting, shared evenly
# between the languages; the driver holds their n-gram sets (1.6 KB each).
FITTING_TEXTS = 4000
LANDMARKS = 128
RIDGE = 1e-3
FOLDS = 5
# Hash ranges of the n-grams of one, two and three bytes.
RANGES = (256, 4096, 8192)
UNKNOWN = "und"


def ngram_presence(texts: pa.Array) -> np.ndarray:
    """One row per text: 1 for each hashed n-gram that occurs anywhere in it."""
    rows = np.zeros((len(texts), sum(RANGES)), np.uint8)
    for row, text in zip(rows, pc.utf8_lower(texts)):
        b = np.frombuffer(text.as_buffer() or b"", np.uint8).astype(np.uint32)
        row[b] = 1
        pairs = b[:-1] << 8 | b[1:]
        row[RANGES[0] + (pairs * np.uint32(0x9E3779B1) >> np.uint32(20))] = 1
        if len(b) > 2:
            triples = pairs[:-1] << 8 | b[2:]
            row[RANGES[0] + RANGES[1] + (triples * np.uint32(0x85EBCA77) >> np.uint32(19))] = 1
    return rows


def features(presence: np.ndarray) -> np.ndarray:
    """Scale each n-gram length to unit norm, so that the kernel is a dot product."""
    out = presence.astype(np.float32)
    for end, size in zip(np.cumsum(RANGES), RANGES):
        block = out[:, end - size:end]
        block /= np.sqrt(np.maximum(block.sum(1, keepdims=True), 1) * len(RANGES))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # n-gram presence of the landmark texts, as packed bits
    weights: np.ndarray  # from kernel values with the landmarks to one value per language

    def scores(self, texts: pa.Array, landmarks: np.ndarray) -> np.ndarray:
        values = features(ngram_presence(texts)) @ landmarks.T @ self.weights
        odds = np.exp(6 * (values - values.max(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)


def _presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, size=1 << 20):
        packed = np.packbits(ngram_presence(part["text"]), axis=1)
        yield pa.RecordBatch.from_arrays([part["lang"], pa.array([r.tobytes() for r in packed], pa.binary())],
                                         ["lang", "grams"])


def fit_languages(labelled: DataFrame, most: int = FITTING_TEXTS) -> LanguageModel:
    """Fit on about ``most`` of the rows with ``text`` and ``lang``, picked by a hash of
    ``doc_id``. Rows without text or label are ignored; without any labelled row the
    model knows no language."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 0), np.uint8), np.zeros((0, 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, most / len(counts) / n))))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    rows = sorted((r.lang, bytes(r.grams)) for r in picked.mapInArrow(_presence_rows, "lang string, grams binary").collect())
    packed = np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(len(rows), -1)
    known = features(np.unpackbits(packed, axis=1)[:, :sum(RANGES)])
    languages = sorted({r[0] for r in rows})
    targets = np.array([[1.0 if r[0] == x else -1.0 for x in languages] for r in rows])
    # Rows are sorted by language, so even steps cover every language.
    chosen = np.unique(np.linspace(0, len(rows) - 1, LANDMARKS).astype(int))
    between = (known[chosen] @ known[chosen].T).astype(np.float64)
    values, vectors = np.linalg.eigh(between)
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    mapped = known @ known[chosen].T @ root
    # Rare languages weigh as much as common ones.
    balance = np.sqrt([1 / sum(r[0] == x for r in rows) for x in languages])[[languages.index(r[0]) for r in rows], None]
    left = mapped * balance
    weights = np.linalg.solve(left.T @ left + RIDGE * np.eye(len(chosen)), left.T @ (targets * balance))
    return LanguageModel(languages, packed[chosen], (root @ weights).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts that are
    NULL or hold no letter get ``und`` and 0, as does every text when the model knows
    no language. An empty table gives an empty result.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = features(np.unpackbits(model.landmarks, axis=1)[:, :sum(RANGES)]) if model.languages else None
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for part in slices(batches, size=1 << 20):
            letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
            if model.languages and letters.any():
                odds = model.scores(part["text"].filter(pa.array(letters)), landmarks)
                best[letters], score[letters] = odds.argmax(1), odds.max(1)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(folds: int) -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each row of ``documents``, learning from four fifths of them."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(~held_out(FOLDS)))
    return identify_languages(docs, model).select("doc_id", held_out(FOLDS).alias("held_out"), "lang_pred", "score")
