"""Language identification with a string kernel.

Two texts are alike by the character n-grams of one to three letters they
share, each counted once however often it occurs (the blended-spectrum presence
kernel), over the geometric mean of how many each has. A few hundred landmark
texts stand for the training rows (Nyström), and one ridge regression per
language learns on the similarities to them. A batch of texts is scored with
matrix products only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderpulse.llm.tables import arrow_batches, corpus_table

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 400
MAX_LANGUAGES = 200
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-3
# Rows scored together; bounds the presence matrix of a batch.
SCORED_ROWS = 128

# An n-gram is up to three of 32 letter classes: blanks and other characters that are no letter are 0,
# a to z 1 to 26, other letters fall into 27 to 31 by code point.
CLASSES = 32
GRAMS = CLASSES**3 + CLASSES**2 + CLASSES


def _letter_classes() -> np.ndarray:
    """Class of each UTF-16 code unit."""
    units = np.arange(1 << 16)
    letters = np.fromiter((chr(u).isalpha() for u in units), bool, len(units))
    classes = np.where(letters, 27 + units % 5, 0)
    for first in (ord("a"), ord("A")):
        classes[first : first + 26] = np.arange(1, 27)
    # Upper-case letters beyond ASCII go with their lower-case form.
    lower = np.fromiter((ord(chr(u).lower()) if len(chr(u).lower()) == 1 and ord(chr(u).lower()) < 1 << 16 else u
                         for u in units), np.int64, len(units))
    return classes[lower].astype(np.int32)


_CLASSES = _letter_classes()


def presence(texts: list[str | None]) -> np.ndarray:
    """0/1 matrix, one row per text, of the n-grams it has (a row of zeros for null or empty)."""
    found = np.zeros((len(texts), GRAMS), np.float32)
    for row, text in zip(found, texts):
        if not text:
            continue
        units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
        one = _CLASSES[units]
        two = one[:-1] * CLASSES + one[1:]
        three = two[:-1] * CLASSES + one[2:]
        row[one] = 1
        row[CLASSES + two] = 1
        row[CLASSES + CLASSES**2 + three] = 1
        row[0] = 0  # only the absence of a letter
    return found


def _kernel(grams: np.ndarray, landmarks: np.ndarray, landmark_norms: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.maximum(grams.sum(axis=1), 1))
    return (grams @ landmarks) / norms[:, None] / landmark_norms[None, :]


@dataclass(frozen=True)
class LanguageModel:
    """Landmark n-grams and, for each language, weights on the similarities to them."""

    languages: list[str]
    grams: np.ndarray  # the n-grams that any landmark has
    landmarks: np.ndarray  # n-grams x landmarks
    norms: np.ndarray
    weights: np.ndarray  # landmarks x languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language and a score from 0 to 1 for each text.

        A text without a letter, or a model without languages, gives ``und``
        with score 0.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        found = presence(texts)
        norms = np.sqrt(np.maximum(found.sum(axis=1), 1))
        similar = (found[:, self.grams] @ self.landmarks) / norms[:, None] / self.norms[None, :]
        margins = similar @ self.weights
        # Each regression aims at 1 for its language and -1 for the others.
        likely = np.clip((margins.max(axis=1) + 1) / 2, 0, 1).astype(float)
        best = margins.argmax(axis=1)
        known = np.fromiter((bool(t) and any(map(str.isalpha, t)) for t in texts), bool, len(texts))
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, likely, 0.0)


def fit(texts: list[str], langs: list[str], landmarks_per_language: int = LANDMARKS_PER_LANGUAGE,
        ridge: float = RIDGE) -> LanguageModel:
    """Train on labelled texts; the first ones of each language are its landmarks."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], *(np.zeros(0),) * 4)
    order = pd.Series(langs).groupby(langs).cumcount().to_numpy()
    picked = np.flatnonzero(order < landmarks_per_language)
    marks = presence([texts[i] for i in picked])
    used = np.flatnonzero(marks.any(axis=0))
    marks = np.ascontiguousarray(marks[:, used].T)
    norms = np.sqrt(np.maximum(marks.sum(axis=0), 1))

    similar = []
    for start in range(0, len(texts), SCORED_ROWS):
        found = presence(texts[start : start + SCORED_ROWS])
        size = np.sqrt(np.maximum(found.sum(axis=1), 1))
        similar.append((found[:, used] @ marks) / size[:, None] / norms[None, :])
    rows = np.concatenate(similar).astype(float)
    # Nyström: with K_nm the similarities to the landmarks and K_mm those among them, the regression
    # solves (K_mn K_nm + ridge n K_mm) weights = K_mn targets.
    among = (marks.T @ marks / norms[:, None] / norms[None, :]).astype(float)
    targets = np.where(np.asarray(langs)[:, None] == np.asarray(languages)[None, :], 1.0, -1.0)
    # Rare languages count as much as common ones.
    share = 1 / pd.Series(langs).map(pd.Series(langs).value_counts()).to_numpy()[:, None]
    system = rows.T @ (rows * share) + ridge * len(languages) * among + 1e-9 * np.eye(len(among))
    weights = np.linalg.solve(system, rows.T @ (targets * share))
    return LanguageModel(languages, used, marks, norms.astype(np.float32), weights.astype(np.float32))


def held_out(key: str) -> Column:
    """True for the quarter of the keys that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def train(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE, max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on ``rows_per_language`` labelled rows of each language.

    The sample is the rows with the smallest hashed keys among those not held
    out, so it is spread over the table and the same in every run. Of more than
    ``max_languages`` languages the most frequent ones are learned. Rows with a
    null key, text or language teach nothing.
    """
    labelled = docs.select(docs[key].alias("key"), docs[lang].alias("lang"), docs[text].alias("text")).filter(
        ~held_out("key") & F.col("key").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    first = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    # Rank the keys without their texts, then fetch the texts of the few picked ones.
    picked = labelled.select("key", "lang").withColumn("rank", F.row_number().over(first)).filter(
        F.col("rank") <= rows_per_language).join(common, "lang", "left_semi")
    # At most rows_per_language * max_languages keys.
    sample = labelled.join(F.broadcast(picked.select("key", "lang").distinct()), ["key", "lang"])
    rows = sample.select("key", "lang", "text").dropDuplicates(["key", "lang"]).toPandas().sort_values(["lang", "key"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row, from its whole text alone.

    Null, empty and letterless texts give ``und`` with score 0. Repeated rows
    are scored each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_batches(batch, SCORED_ROWS):
                langs, scores = shared.value.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    names=[key, "lang_pred", "score"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, lang_pred string, score double"
    return docs.select(docs[key], docs[text].cast("string")).mapInArrow(score, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language, all columns unchanged.

    Rejects texts for which `LanguageModel.predict` says ``und``. A model that
    has learned no language cannot reject any, so every text with a letter stays.
    """
    if not model.languages:
        return docs.filter(docs[text].rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_batches(batch, SCORED_ROWS):
                langs, _ = shared.value.predict(part.column(at).to_pylist())
                yield part.filter(pa.array([lang != UNDETERMINED for lang in langs], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, marked where the model was not allowed to learn."""
    docs = corpus_table(spark, base, "documents")
    found = identify(docs, train(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
