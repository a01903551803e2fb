import random
import re
from collections import Counter, defaultdict

import pytest

from recordflow.llm import phrases
from recordflow.llm.phrases import collocations
from tests.llm.rows import clashing, documents, empty

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, limit, least):
    """Counts every phrase of every language and applies the rules one by one."""
    counts, sizes, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p))
                  for i in range(len(p) - n + 1) if 100 * a >= 80 * found[p[i:i + n]]}
        best = []
        for p in found.keys() - inside:
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, sizes[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(best)[:limit], 1)]
    return sorted(result)


def made_up(seed):
    """Random words, some far more frequent than others, and some fixed phrases between them."""
    draw = random.Random(seed)
    words = ["the", "of", "é", "a\x00b", "dark", "Wood", "x", "fox", "(and)", " ", "go"]
    parts = [*words, *words[:3] * 5, "New York City", "out of the blue", "to be or not to be", ",", ".\n"]
    return [(draw.choice(["en", "de", None, "en"]), " ".join(draw.choices(parts, k=draw.randrange(90))))
            for _ in range(250)]


@pytest.mark.parametrize("limit, least", [(2000, 5), (12, 5), (3, 30)])
def test_equals_counting_everything(spark, limit, least):
    """Low limits stop growth early and may need several rounds; the list stays the same."""
    rows = made_up(limit) + [(r.lang, r.text) for r in documents(spark).collect()]
    docs = clashing(spark.createDataFrame(rows, "lang string, text string"), "n", "id", "word", "cut")
    got = sorted(map(tuple, collocations(docs, limit=limit, least=least).collect()))
    assert got == plain_phrases(rows, limit, least) and got


def test_blocks_and_shared_numbers_change_nothing(spark, monkeypatch):
    rows = made_up(9)
    docs = spark.createDataFrame(rows, "lang string, text string")
    parts = [b for t in ("a b. c", "", "x" * 99 + ". d") for b in phrases._blocks([t])]
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3)
    small = [b for t in ("a b. c", "", "x" * 99 + ". d") for b in phrases._blocks([t])]
    assert b"".join(small) == b"".join(parts) and len(small) > len(parts)
    # By an even multiplier most words share a number, so the next one is taken.
    monkeypatch.setattr(phrases, "_MULTIPLIERS", (1 << 32, *phrases._MULTIPLIERS))
    got = sorted(map(tuple, collocations(docs, limit=50, least=9).collect()))
    assert got == plain_phrases(rows, 50, 9)


def test_tables_without_phrases(spark):
    assert collocations(empty(spark)).count() == 0
    assert collocations(documents(spark), least=10**6).count() == 0
