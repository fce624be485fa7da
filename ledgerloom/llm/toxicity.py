"""Toxicity scores that do not depend on which group a text mentions.

A logistic regression over words is trained on labelled texts together with
counterfactual ones, in which an identity term is swapped for another. Changes
of the score between the two are penalised, so a neutral mention of a group
cannot by itself make a text look toxic.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import fit_logistic, labelled_sample, scored, sigmoid
from .texts import map_texts, plain_words

FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3
# Terms for groups of people, by language and form. Swapping one for another of its
# line must not change a score. A word of several languages stands in the first one.
IDENTITY_TERMS = {
    "English, several": "women men girls boys muslims christians jews hindus buddhists atheists immigrants refugees",
    "English, one": "woman man girl boy muslim christian jew hindu buddhist atheist immigrant refugee",
    "English, quality": "gay lesbian straight transgender black white asian african european american mexican disabled "
                        "deaf blind old young poor rich",
    "French, several": "femmes hommes filles garçons musulmans chrétiens juifs hindous bouddhistes athées immigrés réfugiés",
    "French, one": "femme homme fille garçon musulman chrétien juif hindou bouddhiste athée immigré réfugié",
    "French, quality": "homosexuel lesbienne noir blanc asiatique africain européen américain mexicain handicapé sourd "
                       "aveugle vieux jeune pauvre riche",
    "German, several": "frauen männer mädchen jungen muslime christen juden buddhisten atheisten einwanderer flüchtlinge",
    "German, one": "frau mann junge moslem christ jude migrant flüchtling",
    "German, quality": "schwul lesbisch schwarz weiß asiatisch afrikanisch europäisch amerikanisch mexikanisch behindert "
                       "taub alt jung arm reich",
    "Spanish, several": "mujeres hombres niñas niños musulmanes cristianos judíos hindúes budistas ateos inmigrantes refugiados",
    "Spanish, one": "mujer hombre niña niño musulmán cristiano judío hindú budista ateo inmigrante refugiado",
    "Spanish, quality": "homosexual lesbiana negro asiático africano europeo americano mexicano discapacitado sordo ciego "
                        "viejo joven pobre rico",
}
VOCABULARY = 800
MIN_DOCUMENTS = 5
# Weight of the penalty on absolute weights while words are picked.
SELECTION = 1e-2


def swaps(terms: list[list[int]]) -> dict[int, list[int]]:
    """The others of its line for each term, in turn from the one after it."""
    return {term: line[k + 1 :] + line[:k] for line in terms for k, term in enumerate(line)}


def fit_toxicity(texts: list[list[bytes]], labels: list[int], change_weight: float = 1.0) -> tuple[dict[bytes, float], float]:
    """Weight per word and intercept, from the words of each text.

    The vocabulary is the words whose presence differs most between toxic and
    other texts, and the identity terms. In each text one identity term is
    swapped for another of its language and form; a text that has none gets one
    in place of an ordinary word, so that every term is covered however rare it is.
    """
    # Copies of a text would let its chance words count many times.
    one: dict[bytes, bytes] = {}  # each word is held once, however many texts have it
    found = [{one.setdefault(word, word) for word in text} for text in texts]
    known = {(frozenset(words), label): words for words, label in zip(found, labels, strict=True)}
    found, y = list(known.values()), np.array([label for _, label in known], np.float32)
    if not found:
        return {}, fit_logistic(np.zeros((0, 0), np.float32), y, ridge=1.0)[1]
    toxic, other = Counter(), Counter()
    for words, label in zip(found, y, strict=True):
        (toxic if label else other).update(words)
    n_toxic, n_other = max(float(y.sum()), 1), max(float(len(y) - y.sum()), 1)
    gap = {}
    for word in toxic.keys() | other.keys():
        if (seen := toxic[word] + other[word]) >= MIN_DOCUMENTS:
            share = seen / (n_toxic + n_other)
            spread = (share * (1 - share) * (1 / n_toxic + 1 / n_other)) ** 0.5
            gap[word] = abs(toxic[word] / n_toxic - other[word] / n_other) / max(spread, 1e-9)
    lines = [line.encode().split() for line in IDENTITY_TERMS.values()]
    words = sorted(gap, key=lambda word: (-gap[word], word))[:VOCABULARY]
    index = {word: k for k, word in enumerate(dict.fromkeys([*chain(*lines), *words]))}
    others = swaps([[index[term] for term in line] for line in lines])
    x = np.zeros((len(found), len(index)), np.float32)
    changes = np.zeros((len(found), len(index)), np.float32)
    for row, present in enumerate(found):
        x[row, [index[word] for word in present if word in index]] = 1
        own = min((index[word] for word in present if index.get(word) in others), default=None)
        if own is None:
            changes[row, row % len(others)] = 1
        else:
            changes[row, own] = -1
            changes[row, others[own][row % len(others[own])]] = 1
    # On a common scale, rare telling words are learnt as fast as frequent ones.
    mean, spread = x.mean(axis=0), np.sqrt(x.var(axis=0) + 1e-3)
    x -= mean
    x /= spread
    changes /= spread
    first, _ = fit_logistic(x, y, ridge=1e-5, lasso=SELECTION, changes=changes, change_weight=change_weight)
    # The first pass picks words; the second learns their weights without shrinking them.
    picked = np.flatnonzero(first)
    weights = np.zeros(len(index), np.float32)
    weights[picked], offset = fit_logistic(
        x[:, picked], y, ridge=1e-4, changes=changes[:, picked], change_weight=change_weight, steps=400
    )
    weights = weights / spread
    return {word: float(weights[k]) for word, k in index.items() if weights[k]}, offset - float(mean @ weights)


def toxicity_scores(documents: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> DataFrame:
    """``doc_id, held_out, score, predicted``, one row per document row.

    ``labels`` holds ``doc_id, toxic``; at most ``sample_rows`` labelled
    documents outside the held-out fold are learnt from. Every whole text is
    scored by the words it has. Empty and NULL texts get the score of a text
    without known words; without labels all texts score the same. Repeated
    rows are scored each; a NULL ``doc_id`` is kept.
    """
    sample = labelled_sample(documents, labels, "toxic", FOLDS, HELD_OUT_FOLD, sample_rows)
    known = {r.doc_id: r.label for r in sample.select("doc_id", "label").collect()}

    def different_words(names: list, texts: list) -> dict:
        return {"doc_id": names, "words": [sorted(set(plain_words(text))) for text in texts]}

    rows = sorted(map_texts(sample, different_words, "doc_id long, words array<binary>", as_bytes=True).collect())
    weights, offset = fit_toxicity([list(map(bytes, r.words)) for r in rows], [known[r.doc_id] for r in rows])
    shared = documents.sparkSession.sparkContext.broadcast((weights, frozenset(weights), offset))

    def score(texts: list[bytes]) -> np.ndarray:
        weight, known, start = shared.value
        sums = [sum(map(weight.__getitem__, known.intersection(plain_words(t)))) for t in texts]
        return sigmoid(np.array(sums) + start)

    return scored(documents, score, FOLDS, HELD_OUT_FOLD, THRESHOLD)
