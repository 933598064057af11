"""Language prediction: gradients, held-out accuracy and odd texts."""

from zlib import crc32

import numpy as np

from tests.llm.rows import ODD_TEXTS
from tillsight.llm import language

# Made-up prose of two invented languages.
SYLLABLES = {"aa": ["lo", "mi", "ta", "rue", "né"], "bb": ["sch", "unk", "ober", "gra", "ü"]}


def text_in(lang: str, seed: int, words: int = 40) -> str:
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(SYLLABLES[lang], r.integers(1, 4))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, g, "x") for i, (t, g) in enumerate(rows)], "doc_id long, text string, lang string, score string")


def test_gradients_equal_small_differences():
    network = language.ByteNetwork(["a", "b"], hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    data, used, _ = language.segments([b"some words", b"other"])
    inside, target = (np.arange(language.SEGMENT)[:, None] < used).astype(float), np.array([0, 1])
    _, gradient = network.gradients(data, inside, target)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), weight.shape)
        losses = []
        for step in (1e-3, -2e-3):
            weight[at] += step
            losses.append(network.gradients(data, inside, target)[0])
        weight[at] += 1e-3
        assert np.isclose(gradient[name][at], (losses[0] - losses[1]) / 2e-3, rtol=0.02, atol=1e-5), name


def test_held_out_accuracy_and_odd_texts(spark):
    rows = [(text_in(g, 2 * k + (g == "bb")), g) for k in range(120) for g in SYLLABLES]
    odd = [(t, None) for t in [*ODD_TEXTS, "123 +++"]]
    got = {r.doc_id: r for r in language.identify_languages(table(spark, rows + odd)).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(r.held_out == (crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in got.items())
    hidden = [got[i].lang_pred == g for i, (_, g) in enumerate(rows) if got[i].held_out]
    assert np.mean(hidden) > 0.95
    for i, (text, _) in enumerate(odd, len(rows)):
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_tables_with_nothing_to_learn(spark):
    nothing = table(spark, [("some words", None), (None, "aa")])
    assert {r.lang_pred for r in language.identify_languages(nothing).collect()} == {"und"}
    assert language.identify_languages(nothing.where("doc_id < 0")).count() == 0
