"""The insults and texts here are made up for the tests."""

import numpy as np

from attriflow.llm.toxicity import MACHINES, ClauseGrammar, compose, fit_toxicity, score_toxicity


def accepted(symbols):
    table, accepts = compose(MACHINES)
    state = 0
    for symbol in symbols:
        state = table[state].get(symbol, state)
    return {name for name, yes in zip(MACHINES, accepts[state]) if yes}


def test_composed_machine_says_what_each_machine_says():
    assert accepted(["insult"]) == set()
    assert accepted(["target", "insult"]) == {"aimed"}
    assert accepted(["target", "negation", "insult"]) == {"aimed", "negated"}
    assert accepted(["insult", "negation"]) == set()
    assert accepted(["target", "report", "threat", "target"]) == {"threatened", "reported"}


def test_clauses_and_word_starts():
    grammar = ClauseGrammar({"blorb": 2.0})
    plain = grammar.clause_weights("What a fine day. Tea is ready!")
    assert not plain.any() and not grammar.clause_weights(None).any() and not grammar.clause_weights("").any()
    assert grammar.clause_weights("You blorbian!")[0] == np.log1p(2.0)
    # Inside of a word the letters mean nothing.
    assert not grammar.clause_weights("A weblorb.").any()
    # The negation belongs to another clause.
    assert grammar.clause_weights("Not now. You blorb!")[3] == 0 < grammar.clause_weights("You are not a blorb!")[3]


def corpus(spark):
    words = "tea milk cup leaf pot warm day rain sun river".split()
    rows = []
    for i in range(400):
        text = " ".join(words[(i * j + j) % 10] for j in range(1, 30)) + "."
        rows.append((i, text + (f" You blorb{words[i % 10]}, you!" if i % 4 == 0 else ""), "clash"))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (902, "tea. " * 50_000 + "Blorbs!", None), (None, "tea", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(0, 1), (None, 1), (900, 1), (901, None)], "doc_id long, toxic int")
    return docs, labels


def test_unseen_texts_are_told_apart(spark):
    docs, labels = corpus(spark)
    scores = {row[0]: row[1] for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(scores) == 404
    for i in range(300, 400):
        assert (scores[i] >= 0.5) == (i % 4 == 0)
    assert scores[900] == scores[901] == scores[None] < 0.3 and 0 <= scores[902] <= 1


def test_without_labels_or_texts(spark):
    docs, labels = corpus(spark)
    assert {row[1] for row in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
