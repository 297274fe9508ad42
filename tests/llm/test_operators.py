"""Each operator against a brute-force version, an exact round trip or held-out accuracy, odd rows included."""

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tripline.llm import (byte_pairs, decontamination, language, near_duplicates, page_text, passages,
                          personal_data, section_tokens, vector_search)

WORDS = "the river runs past old mills and green fields while people walk home under a pale evening sky".split()


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 999)) for _ in range(count))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE), "rb") as file:
        return byte_pairs.read_ranks(file)


def test_tokens_equal_the_tokenizer_library(ranks):
    ours = byte_pairs.Tokenizer(ranks)
    theirs = tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["a", "th", "ing", " ", "\n", "é", "的", "😀", "12", "!?", "'s", " ", "ABC"]
    texts = ["", "a" * 30_000, " " * 5_000 + "x"] + ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3_000)]
    for text in texts:
        packed = ours.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == theirs.encode_ordinary(text)
        assert ours.decode(packed) == text.encode()


def test_near_duplicates_form_classes(spark):
    base, other = prose(1, 300), prose(2, 300)
    edited = base.replace(base.split()[150], "changed")
    docs = documents(spark, [base, other, edited, base.upper() + "!", None, "", "short", prose(3, 300)])
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6, 7: 7}
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeats_within_a_document_do_not_hide_near_duplicates(spark):
    texts = [prose(s, 300) + ("\n" + prose(s + 100, 20)) * n for s in range(10) for n in (1, 30)]
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(20)}


def probability_jaccard(a, b):
    """The similarity by its definition, from word lists."""
    x, y = ({k: 1 + math.log10(n) for k, n in Counter(zip(*(words[i:] for i in range(5)))).items()} for words in (a, b))
    return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y) for i in x.keys() & y.keys())


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for seed in range(12):
        base = prose(seed, 120).split() + prose(seed + 50, 12).split() * rng.choice([1, 1, 3, 12])
        for _ in range(6):
            words = list(base)
            for at in rng.sample(range(len(words)), rng.randint(0, 5)):
                words[at] = f"other{rng.getrandbits(40)}"
            texts.append(words)
    classes = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        near = probability_jaccard(texts[a], texts[b])
        packed = [near_duplicates.shingles(near_duplicates.words_of(" ".join(t))) for t in (texts[a], texts[b])]
        assert near_duplicates.similarity(*packed) == pytest.approx(near)
        if near >= 0.8:
            classes = [min(classes[a], classes[b]) if c in (classes[a], classes[b]) else c for c in classes]
    docs = documents(spark, [" ".join(t) for t in texts])
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert 12 < len(set(classes)) < len(texts) and found == dict(enumerate(classes))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = ". ".join(prose(s, 11) for s in range(6)) + ". "
    texts = [prose(10, 60) + ". " + passage + prose(11, 60), prose(12, 60) + ". " + passage + prose(13, 60), prose(14, 80), None, ""]
    got = passages.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], texts[1].replace(passage, ""), texts[2], None, ""]
    assert [r.first_docs for r in got] == [[], [0], [], [], []]


def test_repeated_sentence_runs_against_all_positions(spark):
    rng = random.Random(5)
    pool = [prose(s, 1 + s % 8) + rng.choice(".!?") for s in range(12)]
    texts = [None, "", "One. Two.", "  \n."] + [" ".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(150)]
    seen, expected = set(), []
    for text in texts:
        sentences = re.findall(r"[^.!?]*[.!?]\s*", text or "")
        gone = set()
        for i in range(len(sentences) - 2):
            run = " ".join("".join(sentences[i:i + 3]).split())
            if run in seen:
                gone.update(range(i, i + 3))
            seen.add(run)
        expected.append((text and "".join(s for i, s in enumerate(sentences) if i not in gone), len(gone)))
    docs = documents(spark, texts)
    got = passages.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in got][:4] == [(None, 0), ("", 0), ("One. Two.", 0), ("  \n.", 0)]
    assert [(r.text, r.n_removed) for r in got][4:] == expected[4:]
    assert sum(n for _, n in expected) > 50
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_first_run_of_one_repeated_sentence_stays(spark):
    got = passages.remove_repeated_passages(documents(spark, ["Yes. " * 7, "Yes. " * 3])).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in got] == [("Yes. " * 3, 4), ("", 3)]


def test_repeated_passages_inside_sentences_go(spark):
    texts = []
    for seed in range(40):
        passage = prose(seed, 60)
        texts += [f"{prose(seed + 100, 7 + seed % 9)} {passage} {prose(seed + 200, 20)}", f"{prose(seed + 300, 30)} {passage} {prose(seed + 400, 9)}"]
    got = passages.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got[::2]] == texts[::2]
    for seed, row in enumerate(got[1::2]):
        left = row.text.split()
        assert left[:30] == prose(seed + 300, 30).split() and left[-9:] == prose(seed + 400, 9).split()
        assert len(left) <= 39 + 25 and row.first_docs == [2 * seed]


def test_benchmark_windows_against_all_positions(spark):
    items = [("a", prose(1, 30)), ("b", "Short, item!"), ("c", None), ("d", "?!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = [prose(2, 50) + " " + " ".join(prose(1, 30).split()[5:20]) + " " + prose(3, 9), "a SHORT item here", prose(4, 40), None, ""]
    report = decontamination.contamination(F.col("text"), benchmark)
    got = [r[0] for r in documents(spark, texts).select("doc_id", report.alias("r")).orderBy("doc_id").select("r").collect()]
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [(74, 15, ["a"]), (4, 2, ["b"]), (40, 0, []), (0, 0, []), (0, 0, [])]


def test_benchmark_items_without_id_are_found(spark):
    benchmark = spark.createDataFrame([(None, prose(1, 30)), ("b", prose(2, 30))], "item_id string, text string")
    report = decontamination.contamination(F.col("text"), benchmark)
    texts = [prose(1, 30) + " " + prose(3, 10), prose(1, 30) + " " + prose(2, 30)]
    got = [r.r for r in documents(spark, texts).select("doc_id", report.alias("r")).orderBy("doc_id").collect()]
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [(40, 30, []), (60, 60, ["b"])]


def test_vector_search_against_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.integers(-3, 4, (300, 20)) / 256)]
    odd = [(900, None), (901, [float("nan")] * 20), (902, [None] * 20), (903, [1.0])]
    vectors = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    got = vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), query_block=4)
    matrix = np.array([v for _, v in rows]) * 256
    expected = []
    for q in range(0, 300, 50):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected


def best_by_all_products(ids, vectors, queries, k):
    """(query's position, score, candidate's id) of the best k different pairs of score and id."""
    for q in queries:
        found = {(-int(v @ vectors[q]), int(i)) for i, v in zip(ids, vectors) if i != ids[q]}
        yield from ((queries.index(q), -score, i) for score, i in sorted(found)[:k])


@pytest.mark.parametrize("size", [3, 1 << 30])
def test_best_matches_with_repeated_ids_and_ties(size):
    rng = np.random.default_rng(2)
    ids, vectors = rng.integers(0, 60, 400), rng.integers(-size, size + 1, (400, 6))
    vectors[200:300], ids[200:250] = vectors[:100], ids[:50]
    queries = list(range(0, 400, 40))
    best = vector_search.BestMatches(ids[queries], vectors[queries], 5)
    for at in (slice(0, 3), slice(3, 150), slice(150, 400)):
        best.add(ids[at], vectors[at])
    assert list(map(tuple, best.found)) == list(best_by_all_products(ids, vectors, queries, 5))


def test_best_matches_hold_no_copy_of_the_vectors_for_each_pair():
    rng = np.random.default_rng(3)
    ids, vectors = np.arange(1500), rng.integers(-99, 100, (1500, 64))
    best = vector_search.BestMatches(ids[:500], vectors[:500], 5)
    tracemalloc.start()
    best.add(ids, vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500 * 1500 * 64 * 8 / 4


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(spark):
    model = language.fit_filter(spark.createDataFrame([("the cat", "en"), ("le chat", "fr"), (None, "de")], "text string, lang string"))
    assert [model.decide(t)[0] for t in (None, "", "12 !", "the cat", "le chat")] == ["und", "und", "und", "en", "fr"]


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages, each with three letters of its own.
    def text(number, seed):
        letters = [chr(0x4E00 + 3 * number + i) for i in range(3)]
        return " ".join("".join(random.Random(seed + i).choices(letters, k=5)) for i in range(30))

    rows = [(text(n, 100 * copy), f"l{n:03}") for n in range(130) for copy in range(3)]
    model = language.fit_filter(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.decide(text(n, 1000))[0] for n in range(130)] == [f"l{n:03}" for n in range(130)]


def test_equally_likely_languages_go_by_their_label(spark):
    rows = [("the same words in both", lang) for lang in ("b", "a")]
    model = language.fit_filter(spark.createDataFrame(rows, "text string, lang string"))
    assert model.decide("the same words")[:2] == ("a", 0.5)


def test_copies_of_a_text_teach_a_language_no_more_than_one(spark):
    rows = [(prose(s, 20), "en") for s in range(30)] + [("le chat et la souris", "fr")]
    once, often = (language.fit_filter(spark.createDataFrame(r, "text string, lang string"), 60) for r in (rows, rows + rows[:1] * 500))
    assert np.array_equal(once.slots, often.slots)


def test_page_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies on this site so that it works for you and for all of us.</div>
    <article><h1>Big &amp; new</h1><p>The cat is on the mat and it was not for the dog to have it, so
    they say.<p>Short <b>o</b>ne.</p><section id="comments"><p>I think that this is the best of all that you have on here.</p></section>
    </article><aside>More</aside><footer>&copy; Site</footer>"""
    text = "Big & new The cat is on the mat and it was not for the dog to have it, so they say. Short one."
    assert page_text.extract(page) == text and page_text.extract(None) == page_text.extract("") == ""


@pytest.mark.parametrize("start, end", [
    ('<div class="content-sidebar-wrap"><main>', "</main>{}</div>"), ('<div class="site has-sidebar"><article>', "</article>{}</div>"),
    ('<form id="page"><div class="menu-open"><article>', "</article></div>{}</form>"), ('<div class="has-sidebar"><div>', "</div>{}</div>")])
def test_wrappers_named_for_a_sidebar_keep_their_article(start, end):
    text = "The cat is on the mat and it was not for the dog to have it, so they say."
    teaser = "This is what you will read in the next of our texts, and it is as good as that."
    aside = f'<aside><p>{teaser}</p></aside>'
    assert page_text.extract(f"<body>{start}<p>{text}</p>{end.format(aside)}</body>") == text
    if "article" in start:
        related = f'<div class="related"><article><p>{teaser[:60]}</p></article></div>'
        assert page_text.extract(f"<body>{start}<p>{text}</p>{end.format(aside)}{related}</body>") == text


def test_sure_personal_data_equals_plain_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return [True, all(int(p) <= 255 for p in text.split(".")) if kind == 1 else True,
                12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 9 <= len(digits) <= 15][kind]

    rng = random.Random(2)
    # Invented fragments of addresses and numbers.
    parts = ["a", "b@", ".", "c.d", "_", "+", "1", "25", "4111111111111111", "0", " ", "-", "(", ")", "é", "256", "1.2.3.4", "\n"]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if holds(k, m[0]))
        assert personal_data.sure_spans(text) == expected


def test_personal_data_of_odd_rows(spark):
    # Invented contact data.
    docs = documents(spark, ["mail jo@example.com or call +1 (202) 555-0143", None, "", "plain words"])
    got = {r.doc_id: r[1] for r in personal_data.find_personal_data(docs).select("doc_id", personal_data.span_text(F.col("spans"))).collect()}
    assert got == {0: "email:5:19,phone:28:45", 1: "", 2: "", 3: ""}


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Invented contact data.
    texts = ["+1 (202) 555-0143 and +1 (202) 555-0144", "10.0.0.1 10.0.0.2 jo@example.com", "4111 1111 1111 1111", "0" * 5_000 + "1.2.3.4", None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = personal_data.documents_with_personal_data(spark, scratch).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(0, 0, 0, 2), (1, 2, 0, 0), (0, 0, 1, 0), (0, 1, 0, 0), (0, 0, 0, 0)]


def test_section_counts_add_up_and_crossing_tokens_go_to_the_larger_part(ranks):
    counts = section_tokens.count_by_section(np.array([3, 7, 9, 12]), np.array([4, 8, 8 + 4]))
    assert counts.tolist() == [1, 2, 1]
    encoder, text = section_tokens.OffsetEncoder(ranks), "One line.\n\n  Two é 的\nend"
    assert encoder.token_ends(text)[-1] == len(text.encode())
