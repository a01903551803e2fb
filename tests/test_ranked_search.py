import math
import random

import pytest

from recordflow.operators import ranked_search as rs
from recordflow.operators.search import build_text_index, split_terms, text_search

BOOKS = "_id long, title string, author string"


def made_up_books(seed, n=400):
    draw = random.Random(seed)
    words = ["The", "road", "Red", "bolt", "of", "Café", "roads", "İzmir", "x"] + ["the", "tale"] * 4
    def text():
        return draw.choice([None, "", *[" ".join(draw.choices(words, k=draw.randrange(1, 9)))] * 9])
    return [(n, text(), text()) for n in range(n)]


def plain_ranking(books, words, phrases, limit):
    fields = {i: [split_terms(f or "") for f in texts] for i, *texts in books}
    sizes = {i: sum(map(len, f)) for i, f in fields.items()}
    mean = sum(sizes.values()) / len(books)
    scores = dict.fromkeys(fields, 0.0)
    for unit in [[w] for w in words] + [split_terms(p) for p in phrases]:
        tf = {i: sum(f[k:k + len(unit)] == unit for f in fs for k in range(len(f))) for i, fs in fields.items()}
        df = sum(map(bool, tf.values()))
        for i, n in tf.items():
            scores[i] += math.log(1 + (len(books) - df + 0.5) / (df + 0.5)) * 2.2 * n / (
                n + 1.2 * (0.25 + 0.75 * sizes[i] / mean))
    return sorted(((round(s, 6), i) for i, s in scores.items() if s > 0), key=lambda x: (-x[0], x[1]))[:limit]


@pytest.mark.parametrize("words, phrases, limit", [
    ("the RED bolt", ["the road"], 10), ("tale", [], 3), ("tale roads", ["the the"], 7),
    ("", ["Red"], 500), ("izmir tale café", ["nowhere at all", "the tale of"], 10)])
def test_ranking_equals_scoring_every_book(spark, words, phrases, limit):
    books = made_up_books(4)
    index = rs.build_ranked_index(spark.createDataFrame(books, BOOKS), "_id", ["title", "author"]).persist()
    got = rs.ranked_search(index, len(books), "_id", words, phrases, limit).collect()
    kept = sorted(set(split_terms(words)) - set(rs.STOP_WORDS))
    want = plain_ranking(books, kept, phrases, limit)
    assert [r._id for r in got] == [i for _, i in want]
    assert [r.score for r in got] == pytest.approx([s for s, _ in want], abs=2e-6)


def test_nothing_to_search_for(spark):
    index = rs.build_ranked_index(spark.createDataFrame(made_up_books(1, 5), BOOKS), "_id", ["title"])
    assert rs.ranked_search(index, 5, "_id", "the of", []).count() == 0
    none = rs.build_ranked_index(spark.createDataFrame([], BOOKS), "_id", ["title"])
    assert rs.ranked_search(none, 0, "_id", "red").count() == 0


def typed_wrong(term):
    """Every text one typing error away, over the letters used here."""
    cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
    letters = "abdeorstxé"
    return {term, *[a + b[1:] for a, b in cuts if b], *[a + c + b for a, b in cuts for c in letters],
            *[a + c + b[1:] for a, b in cuts if b for c in letters],
            *[a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1]}


def test_misspelt_words_equal_trying_all_errors(spark):
    draw = random.Random(8)
    words = sorted(typed_wrong("road") | typed_wrong("tote") | {"x", "roads", "raods", "oadr"})
    books = [(n, " ".join(draw.choices(words, k=3)).upper(), None) for n in range(500)]
    postings = build_text_index(spark.createDataFrame(books, BOOKS), "_id", ["title", "author"])
    query = "Raod tote x"
    got = rs.forgiving_search(postings, rs.build_misspelling_index(postings), query, "_id").collect()
    want = []
    for i, title, _ in books:
        terms = set(split_terms(title))
        found = [q for q in split_terms(query) if any(q in typed_wrong(t) or t in typed_wrong(q) for t in terms)]
        if found:
            want.append((i, len(found), sum(q in terms for q in found)))
    assert sorted(map(tuple, got)) == want


def test_stop_words_are_not_searched_for(spark):
    books = spark.createDataFrame([(1, "The Road", None), (2, "the", None)], BOOKS)
    postings = build_text_index(books, "_id", ["title", "author"])
    def found(query, *stop):
        return sorted(r._id for r in text_search(books, postings, query, "_id", stop).collect())
    assert (found("the road"), found("the road", "the"), found("the", "the")) == ([1, 2], [1], [])
