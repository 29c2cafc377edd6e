import random
from collections import Counter

import pytest

from fleetwatch.llm import spelling
from fleetwatch.llm.spelling import letter_runs, near_words, spelling_variants


def _near(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _vocabulary(n, letters, longest, seed):
    draw = random.Random(seed)
    return sorted({"".join(draw.choice(letters) for _ in range(draw.randint(1, longest))) for _ in range(n)})


@pytest.mark.parametrize("block", [20_000, 7])
def test_near_words_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "CHUNK_CELLS", 3000)
    words = _vocabulary(500, "ab", 9, 0) + _vocabulary(400, "xyzé日😀", 6, 1) + ["q" * 3000, "q" * 3001, "q" * 1500 + "r" + "q" * 1500]
    got = sorted(tuple(r) for r in near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")).collect())
    assert got == sorted((a, b, j) for a in words for j, b in enumerate(words) if _near(a, b))


def test_variants_follow_their_definition(spark):
    draw = random.Random(2)
    counts = {w: 5 ** draw.randint(0, 5) + draw.randint(0, 1) for w in _vocabulary(300, "abc", 9, 3)}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 9
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(4)).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert set(got) == set(known)

    def form(w):
        near = sorted((-known[v], v) for v in known if _near(w, v))
        return (near[0][1] if near and -near[0][0] >= 5 * known[w] else None), len(near)

    chains = Counter()
    for w, r in got.items():
        best, n_near = form(w)
        root, steps = w, 0
        while form(root)[0]:
            root, steps = form(root)[0], steps + 1
        chains[steps] += 1
        assert tuple(r) == (w, best, root, known[w], n_near, known.get(best))
    assert max(chains) > 1


def test_letter_runs(spark):
    texts = [("ÀB-cÿ日d×EĀ \n", ["Àb", "cÿ", "d×e"]), ("", []), (None, None)]
    rows = spark.createDataFrame(texts, "text string, want array<string>")
    assert all(r[0] == r[1] for r in rows.select(letter_runs(rows.text), "want").collect())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("single",)] * 5, "word string")).first().root == "single"
