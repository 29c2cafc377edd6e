import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetwatch.llm import phrases
from fleetwatch.llm.phrases import collocations, count_pairs


def _mined(rows, longest, least, top, inside):
    """The same by counting every phrase in one dictionary."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        found = []
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            longer = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= inside * a for b in longer):
                continue
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest,numbered", [(2, 1 << 17), (3, 1 << 17), (3, 8), (5, 16)])
def test_equals_counting_every_phrase(spark, monkeypatch, longest, numbered):
    monkeypatch.setattr(phrases, "NUMBERED", numbered)
    monkeypatch.setattr(phrases, "TILE", 8)
    draw = random.Random(longest)
    vocabulary = ["The", "of", "a", "é", "É", "la", "x\x00", "日本", "|", "new", "york", "city"] + [f"w{i}" for i in range(15)]
    rows = [(None, "en"), ("", None), (" \t.", "xx"), ("a " * 5000, "en"), ("new york city " * 30, "fr")]
    for _ in range(300):
        words = [vocabulary[min(int(draw.expovariate(0.2)), len(vocabulary) - 1)] for _ in range(draw.randint(1, 30))]
        rows.append(("".join(w + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in words), draw.choice(["en", "fr", None])))
    docs = spark.createDataFrame([(t, lang, 1, "x", 2) for t, lang in rows], "text string, lang string, n int, hash string, id int")
    got = sorted(tuple(r) for r in collocations(docs.repartition(4), longest, 5, 40, 50).collect())
    assert got == _mined(rows, longest, 5, 40, 50)


def test_products_beyond_64_bits(spark):
    a, left, right = 3_000_000_007, 3_000_000_019, 5_000_000_029
    row = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint")
    assert row.select(phrases.score()).first()[0] == 1000000 * a * a // (left * right)


def test_tiles_count_like_a_dictionary():
    draw = np.random.default_rng(0)
    left = np.concatenate((draw.zipf(1.5, 300_000) % 5000, -draw.integers(1, 9, 50)))
    right = np.concatenate((draw.zipf(1.3, 300_020) % 5000, -draw.integers(1, 9, 30)))
    got = {(a, b): n for a, b, n in zip(*(c.tolist() for c in count_pairs(left, right)))}
    assert got == Counter(zip(left.tolist(), right.tolist()))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
