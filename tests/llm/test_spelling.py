"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from tripline.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    # Invented words of few letters, so that many are one edit apart, doubled letters included.
    rng = random.Random(7)
    words = ["".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(400)] + ["x" * 90, "x" * 91, "x" * 89 + "y"]
    counts = Counter({w: rng.choice([4, 5, 6, 30, 200, 1100]) for w in words})
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9 + [("short",)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    expected = expected_variants({w: n for w, n in counts.items() if n >= 5})
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(r.root not in (r.word, r.form) for r in found)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Élan VITAL, don't\nx2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words_in(docs).collect()] == ["Élan", "vital", "don", "t", "x", "y"]
    assert spelling.document_variants(docs).count() == 0
