"""Toxicity by a weighted finite-state grammar of clauses.

A first transducer reads letters and writes word classes: insult, threat, target, negation
and reported speech. Insults are word starts with weights learned from labelled texts, so
that inflected and compound forms count; the other classes are short word lists. Small
machines then read the classes of one clause: is somebody insulted or threatened, is it
aimed at a person, is it negated, is it somebody else's speech? They are composed into one
machine whose final state says all of that at once. A text is scored by its matched clauses:
their weights add up by what the grammar says of them, and a logistic model fitted on the
same labelled texts weighs the sums.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow.llm.samples import is_held_out, training_sample
from attriflow.session import materialize, removes_stages

# Word classes that need no training, in English, German, French and Spanish.
WORDS = {
    "threat": "kill strangle stab shoot töten umbringen erschießen erwürgen tuer étrangler poignarder matar estrangular apuñalar",
    "target": "you your yours yourself he she they him them du dich dir dein deine ihr euch tu toi te vous ils elles tú usted ustedes ellos ellas",
    "negation": "not no never isn't aren't don't nicht kein keine keiner nie ne pas jamais aucun aucune nunca jamás ningún ninguna",
    "report": "said says called calls wrote writes quoted sagte sagt nannte schrieb zitierte dit disait écrit appelé dijo dice llamó escribió",
}
CLASS_OF = {word: name for name, words in WORDS.items() for word in words.split()}
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_BREAK = re.compile(r"[.!?;\n]")

# Each machine starts in state 0 and moves from state to state by word class; classes it does
# not list leave it where it is. It accepts in its last state.
MACHINES = {
    "threatened": {(0, "threat"): 1, (0, "target"): 2, (1, "target"): 3, (2, "threat"): 3},
    "aimed": {(0, "insult"): 1, (0, "target"): 2, (1, "target"): 3, (2, "insult"): 3},
    "negated": {(0, "negation"): 1, (1, "insult"): 2, (1, "threat"): 2},
    "reported": {(0, "report"): 1, (1, "insult"): 2, (1, "threat"): 2},
}
FOLDS = 5
START_LENGTHS = range(3, 9)


def compose(machines: dict[str, dict]) -> tuple[list[dict[str, int]], np.ndarray]:
    """The machine that runs all ``machines`` side by side: for each state its moves by word
    class, and which machines accept there. Only states that can be reached are built."""
    symbols = {symbol for moves in machines.values() for _, symbol in moves}
    last = [max(moves.values()) for moves in machines.values()]
    numbers, states, table = {(0,) * len(machines): 0}, [(0,) * len(machines)], []
    for state in states:
        table.append({})
        for symbol in symbols:
            after = tuple(moves.get((at, symbol), at) for at, moves in zip(state, machines.values()))
            if after not in numbers:
                numbers[after] = len(states)
                states.append(after)
            table[-1][symbol] = numbers[after]
    return table, np.array([[at == end for at, end in zip(state, last)] for state in states], float)


def word_starts(text: str | None) -> set[str]:
    """The first three to eight letters of each word."""
    words = {word[: START_LENGTHS[-1]] for word in _WORD.findall((text or "").lower())}
    return {word[:size] for word in words for size in START_LENGTHS if size <= len(word)}


class ClauseGrammar:
    """The composed transducers with the learned weights of insults."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.table, self.accepts = compose(MACHINES)
        self.starts = ahocorasick.Automaton()
        for start in insults | dict.fromkeys(WORDS["threat"].split(), 1.0):
            self.starts.add_word(start, len(start))
        self.starts.make_automaton()

    def _matched_clauses(self, text: str) -> Iterator[str]:
        """The clauses with an insult or a threat in them."""
        breaks, done = None, -1
        for end, size in self.starts.iter(text):
            at = end + 1 - size
            if at < done or (at and text[at - 1].isalpha()):
                continue
            if breaks is None:
                breaks = [m.start() for m in _BREAK.finditer(text)]
            place = bisect_left(breaks, at)
            done = breaks[place] if place < len(breaks) else len(text)
            yield text[breaks[place - 1] + 1 if place else 0 : done]

    def _weight(self, word: str) -> float:
        for size in reversed(START_LENGTHS):
            if len(word) >= size and word[:size] in self.insults:
                return self.insults[word[:size]]
        return 0.0

    def clause_weights(self, text: str | None) -> np.ndarray:
        """What a text's matched clauses add up to: the weights of all insults, then of those in
        clauses that each machine accepts, then the number of insults, and all but the
        threats for each hundred characters as well. Sums are compressed by logarithms."""
        sums, hits = np.zeros(1 + len(MACHINES)), 0
        text = (text or "").lower()
        for clause in self._matched_clauses(text):
            state, total = 0, 0.0
            for word in _WORD.findall(clause):
                weight = self._weight(word)
                symbol = "insult" if weight else CLASS_OF.get(word)
                if symbol:
                    state = self.table[state].get(symbol, state)
                    total += weight
                    hits += weight > 0
            accepted = self.accepts[state]
            sums += np.concatenate(([total], np.maximum(total, accepted[0]) * accepted))
        share = 1000 * np.array([sums[0], hits]) / (len(text) + 300)
        return np.log1p(np.concatenate((sums, [hits], share)))


def insult_weights(starts: list[tuple[str, np.ndarray]], totals: np.ndarray) -> dict[str, float]:
    """Weights of the word starts that go with toxic texts. ``starts`` has for each the number
    of clean and toxic texts with it, ``totals`` those of all. The weight is the logarithm of
    how much more common it is in toxic texts, if that is beyond chance."""
    weights = {}
    for start, (clean, toxic) in starts:
        weight = math.log((toxic + 0.5) / (totals[1] + 1)) - math.log((clean + 0.5) / (totals[0] + 1))
        if toxic >= 4 and weight - 2 * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)) > 1:
            weights[start] = weight
    return weights


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model by Newton's method; the last column is the constant."""
    weights, pull = np.zeros(rows.shape[1]), np.diag(np.append(np.full(rows.shape[1] - 1, penalty), 1e-3))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -35, 35)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + pull, rows.T @ (p - labels) + pull @ weights)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _count_starts(sample: DataFrame) -> DataFrame:
    """Per word start the number of texts with it, by label and fold; null is any text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for part, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.update((start, part) for start in word_starts(text.as_py()) | {None})
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int32()), pa.array(list(found.values()), pa.int64())],
                ["start", "part", "texts"],
            )

    parts = sample.select((F.col("label") * FOLDS + F.col("fold")).cast("int"), "text")
    counts = parts.mapInArrow(count, "start string, part int, texts long").groupBy("start")
    return counts.agg(*[F.sum(F.when(F.col("part") == i, F.col("texts")).otherwise(0)).alias(f"n{i}") for i in range(2 * FOLDS)])


@removes_stages
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 6000, max_insults: int = 20000
) -> tuple[dict[str, float], np.ndarray]:
    """Learn the insults and the weights of the grammar's clauses.

    Learns from a bounded sample of ``labels``: at most half of ``sample_rows`` for each label.
    Keeps at most ``max_insults`` word starts, those of most toxic texts. Rows without an id,
    a text or a label of 0 or 1 teach nothing; an id that is repeated counts once. Without
    both labels every text gets the same score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label in (0, 1)")
    # The sample has a fixed number of rows, so it can go to every task.
    chosen = F.broadcast(training_sample(known.dropDuplicates(["id"]), sample_rows // 2))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(chosen, "id").dropDuplicates(["id"])
    # Copies of a text stay in one fold: no text is judged by what its copies taught.
    sample = materialize(sample.select("label", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"), "text"), "labelled-texts")

    toxic = sum(F.col(f"n{FOLDS + i}") for i in range(FOLDS))
    likely = _count_starts(sample).where(F.col("start").isNull() | (toxic >= 4)).orderBy(F.col("start").isNotNull(), toxic.desc(), "start")
    rows = likely.limit(max_insults + 1).collect()
    counts = {row[0]: np.array(row[1:]).reshape(2, FOLDS) for row in rows}
    totals = counts.pop(None, np.zeros((2, FOLDS)))
    if not totals.sum(axis=1).all():
        return {}, np.zeros(len(MACHINES) + 5)

    def learned(without: int | None = None) -> dict[str, float]:
        used = [i for i in range(FOLDS) if i != without]
        return insult_weights([(start, x[:, used].sum(axis=1)) for start, x in counts.items()], totals[:, used].sum(axis=1))

    # Each text is read with the insults that the other folds teach.
    apart = [learned(fold) for fold in range(FOLDS)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammars = [ClauseGrammar(insults) for insults in apart]
        for batch in batches:
            sums = [grammars[fold].clause_weights(text.as_py()).tolist() for fold, text in zip(batch.column(1).to_pylist(), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(sums, pa.list_(pa.float64()))], ["label", "sums"])

    found = sample.mapInArrow(read, "label int, sums array<double>").toPandas()
    matrix = np.column_stack((np.stack(found["sums"]), np.ones(len(found))))
    return learned(), fit_logistic(matrix, found["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of each row: how likely its whole text is toxic, from 0 to 1. A text
    that is null, empty or without a matched clause gets the score of harmless texts. Rows
    that repeat an id or have none are scored like all others."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults, weights = shared.value
        grammar = ClauseGrammar(insults)
        for batch in batches:
            sums = np.array([grammar.clause_weights(text.as_py()) @ weights[:-1] for text in batch.column(1)], float) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, and whether the model was kept from its label: one
    document in four is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = is_held_out("doc_id", 4, 2)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
