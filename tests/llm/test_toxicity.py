"""Toxicity chain: held-out accuracy, partial labels and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from pursefit.llm.toxicity import (
    CHAIN, KINDS, category_labels, clean_documents, fit_chain, kinds_of, one_hot, text_features,
    toxicity, train,
)


ABUSE = ("clown", "idiot", "loser", "moron", "stupid", "scum", "trash", "worthless")


def made_up(n, seed):
    """Texts of random words; a fifth hold abuse, some of it only in inflected words."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ba", "ro", "ti", "mu") for b in ("lan", "ker", "sol")
             for c in ("a", "en", "ist", "o", "ing")]
    texts, toxic = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(20, 80))
        bad = i % 5 == 0
        if bad:
            abuse = ABUSE if i % 10 else \
                [f"grubb{end}" for end in ("a", "or", "ish", "est", "um")]
            for w in rng.choices(abuse, k=3):
                text.insert(rng.randrange(len(text)), w.upper() if i % 3 else w)
        texts.append(" ".join(text))
        toxic.append(int(bad))
    return texts, toxic


def test_held_out_accuracy():
    texts, toxic = made_up(1500, 1)
    chain = fit_chain([text_features(t) for t in texts], np.array(toxic) == 1)
    texts, toxic = made_up(800, 2)
    found = chain.probabilities(chain.text_matrix(pd.Series(texts)))
    verdict = found[:, -1] > chain.threshold
    toxic = np.array(toxic) == 1
    assert verdict[toxic].mean() > 0.98 and verdict[~toxic].mean() < 0.01
    assert len(chain.weights) == len(CHAIN)
    # Later models read one more probability each.
    assert [len(w) - len(chain.features) for w in chain.weights] == [*range(1, KINDS + 2)]
    assert np.array_equal(chain.text_matrix(pd.Series(texts)),
                          one_hot([text_features(t) for t in texts], chain.features))


def test_kinds_are_words_that_occur_together():
    groups = [np.repeat([[1, 1, 0, 0, 0, 0, 0]], 9, axis=0), np.repeat([[0, 0, 1, 1, 1, 0, 0]], 5, axis=0),
              np.repeat([[0, 0, 0, 0, 0, 1, 1]], 3, axis=0)]
    kind = kinds_of(np.vstack(groups))
    assert [len({*kind[a:b]}) for a, b in ((0, 2), (2, 5), (5, 7))] == [1, 1, 1] and len({*kind}) == 3
    x = np.vstack([*groups, np.zeros((1, 7)), groups[0][:1]]).astype("i1")
    labels = category_labels(x, np.arange(len(x)) < len(x) - 1)
    assert (np.nansum(labels[:-2, :-1], axis=1) == 1).all() and (labels[:-1, -1] == 1).all()
    # Without a telling word the kind of a toxic document is unknown; a clean one has none.
    assert np.isnan(labels[-2, :-1]).all() and (labels[-1] == 0).all()


def test_clean_documents_keep_their_columns(spark):
    texts, toxic = made_up(600, 3)
    rows = [(i, t, 0.5, "x") for i, t in enumerate(texts)]
    rows += [(None, None, None, None), (7000, "", 1.0, "y"), rows[1], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic double, own string")
    labels = spark.createDataFrame(
        [*enumerate(toxic), (None, 1), (3, None), (1, 0)], "doc_id long, toxic int")
    kept = clean_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(1) == 2 and 0 not in ids and {None, 7000} <= {*ids}
    assert len(ids) > 470
    # Without labels nothing counts as toxic.
    assert clean_documents(docs, labels.limit(0)).count() == len(rows)
    assert clean_documents(docs.limit(0), labels).count() == 0


def test_scores_do_not_depend_on_partitions(spark):
    texts, toxic = made_up(400, 4)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([*enumerate(toxic)], "doc_id long, toxic int")
    one, other = (train(d, labels) for d in (docs.repartition(1), docs.repartition(7)))
    assert np.allclose(one.weights[-1], other.weights[-1])
    found = docs.select(toxicity(docs["text"], one).alias("t")).select("t.*")
    assert found.columns == [*CHAIN, "is_toxic"] and found.where("is_toxic").count() > 60
