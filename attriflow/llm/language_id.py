"""Language identification in two steps: first the language family, then the language.

Texts become relative frequencies of hashed letter sequences. Linear support vector
machines, one for each pair of classes, vote on the family; those of the chosen family's
languages vote on the language. Closely related languages are thus only told apart from
each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow.llm.samples import is_held_out, training_sample

UNKNOWN = "und"
FEATURES = 4096
# ISO 639-1 codes by language family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa sd si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "malayo-polynesian": "id jv mg ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Anything in ASCII that is no letter separates words.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def letter_profile(text: str | None) -> np.ndarray | None:
    """Square roots of the relative frequencies of letter sequences of one to three bytes,
    by hash, with length 1 and a constant added; null for a text without letters."""
    if not text or not any(c.isalpha() for c in text):
        return None
    codes = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    counts, grams = np.zeros(FEATURES), codes
    for size in (1, 2, 3):
        if size > 1:
            grams = grams[:-1] * np.uint32(257) + codes[size - 1 :]
        counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=FEATURES)
    return np.append(np.sqrt(counts / counts.sum()), 1.0).astype(np.float32)


def fit_svm(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    signs = np.where(positive, 1.0, -1.0)
    norms = (rows.astype(np.float64) ** 2).sum(axis=1)
    weights, duals, random = np.zeros(rows.shape[1]), np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            slope = signs[i] * (rows[i] @ weights) - 1
            dual = min(max(duals[i] - slope / norms[i], 0.0), cost)
            if dual != duals[i]:
                weights += (dual - duals[i]) * signs[i] * rows[i]
                duals[i] = dual
    return weights


class PairwiseVote:
    """One support vector machine for each pair of classes."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), FEATURES + 1))
        for k, (a, b) in enumerate(self.pairs):
            own = np.isin(labels, [self.classes[a], self.classes[b]])
            self.weights[k] = fit_svm(rows[own], labels[own] == self.classes[a])

    def predict(self, profile: np.ndarray) -> tuple[str, float]:
        """The class with most votes and how sure its closest decision was, from 0 to 1."""
        margins = self.weights @ profile
        votes, closest = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            votes[a if margin > 0 else b] += 1
            closest[a], closest[b] = min(closest[a], margin), min(closest[b], -margin)
        best = max(range(len(votes)), key=lambda i: (votes[i], closest[i]))
        return self.classes[best], float(1 / (1 + np.exp(-4 * min(closest[best], 50))))


class LanguageModel:
    """A vote on the family and, for each family, one on its languages."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(x, x) for x in languages], object)
        self.family = PairwiseVote(profiles, families)
        self.language = {f: PairwiseVote(profiles[families == f], languages[families == f]) for f in self.family.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        profile = letter_profile(text)
        if profile is None or not self.language:
            return UNKNOWN, 0.0
        family, sure = self.family.predict(profile)
        language, also = self.language[family].predict(profile)
        return language, sure * also


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 2000) -> LanguageModel:
    """Fit on a bounded sample of the rows that carry a language and are not held out: at most
    ``sample_rows`` in all, the same number for each language. Texts without letters teach
    nothing. Without any row to learn from, every text is predicted as unknown."""
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("label"), F.col(text_col).alias("text"))
    known = known.where(~is_held_out("id") & F.col("label").isNotNull())
    languages = known.select("label").distinct().limit(sample_rows).count()
    # The sample has a fixed number of rows, so it can go to every task.
    chosen = F.broadcast(training_sample(known, max(1, sample_rows // max(1, languages))).select("id").distinct())

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [letter_profile(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([None if x is None else x.tobytes() for x in made], pa.binary())], ["label", "profile"])

    rows = known.join(chosen, "id").select("label", "text").mapInArrow(profiles, "label string, profile binary").where("profile is not null").toPandas()
    rows = rows.sort_values(["label", "profile"])
    matrix = np.frombuffer(b"".join(rows["profile"]), np.float32).reshape(-1, FEATURES + 1)
    return LanguageModel(matrix, rows["label"].to_numpy(object))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (0 to 1) of each row of ``docs``, from its whole
    text. A text that is null or has no letter is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang", sure: float = 0.9) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with the prediction in ``lang_col`` where
    that is null or where the score is at least ``sure``. Texts that are null or have no letter go."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Some texts at a time, so that long ones do not pile up.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shared.value.predict(text.as_py()) for text in part.column(text_at)]
                known = part.column(lang_at)
                best = pa.array([x[0] for x in found], pa.string()).cast(known.type)
                filled = pc.if_else(pc.or_(pc.is_null(known), pa.array([x[1] >= sure for x in found], pa.bool_())), best, known)
                filled = part.set_column(lang_at, part.schema.field(lang_at), filled)
                yield filled.filter(pa.array([x[0] != UNKNOWN for x in found], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the model was kept from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
