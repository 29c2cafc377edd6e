"""Near copies, repeated strings and repeated lines against brute force, odd rows included."""

import hashlib
import re

import numpy as np
import pyarrow as pa

from fleetwatch.llm.jaccard_join import similar_documents
from fleetwatch.llm.line_dedup import without_repeated_lines
from fleetwatch.llm.substring_dedup import _places, text_anchors, without_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def corpus(prose):
    base = prose(120, 1)
    edited = base.split(" ")
    edited[60] = "other"
    worse = list(edited)
    worse[10:100:8] = ["x%d" % i for i in range(len(worse[10:100:8]))]
    return {
        1: base, 2: " ".join(edited), 3: " ".join(worse), 4: base.upper(), 5: None, 6: "", 7: " \t\n ", 8: "two words", 9: "Two  words",
        10: prose(30, 2) + "\n" + base[100:220] + "\n" + prose(30, 3), 11: prose(30, 2), 12: "é" * 80, 13: "ß" + "é" * 80, 14: "a" * 300,
        15: prose(3000, 4), 16: prose(3000, 4) + " end", 17: base, 18: "a" * 49, 19: "a" * 50,
    }


def test_similar_documents(documents, prose):
    rows = corpus(prose)
    sets = {}
    for i, text in rows.items():
        w = words(text)
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    least = {i: i for i in rows}
    for _ in rows:
        for i in rows:
            for j in rows:
                if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                    least[i] = min(least[i], least[j])
    table = documents([*rows.items(), (1, rows[1]), (None, rows[1])])
    got = similar_documents(table, length=4, percent=85).collect()
    assert len(got) == len(rows) + 2
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"]} == {i: (len(sets[i]), least[i]) for i in rows}
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    assert similar_documents(documents({})).count() == 0


def test_many_near_copies_make_one_group(documents, prose):
    base = prose(200, 5).split(" ")
    rows = {i: " ".join(base[:i] + ["new%d" % i] + base[i + 1 :]) for i in range(150)}
    got = similar_documents(documents(rows)).collect()
    assert {r["component_id"] for r in got} == {0}


def without_seen_strings(rows):
    """What must be left of each text, by looking up every string of 50 bytes in all earlier texts."""
    seen, expected = set(), {}
    for i, text in sorted(rows.items()):
        b = (text or "").encode()
        gone = [False] * len(b)
        own = {b[k : k + 50] for k in range(len(b) - 49)}
        for k in range(len(b) - 49):
            if b[k : k + 50] in seen:
                gone[k : k + 50] = [True] * 50
        seen |= own
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    return expected


def test_repeated_strings(documents, prose):
    rows = corpus(prose)
    expected = without_seen_strings(rows)
    got = without_repeated_strings(documents([*rows.items(), (None, rows[1])])).collect()
    assert {r[0]: (*r[1:5], bytes(r[5])) for r in got if r[0] is not None} == expected
    assert [r["n_removed"] for r in got if r[0] is None] == [0]
    assert without_repeated_strings(documents({})).count() == 0


def test_strings_around_a_common_phrase(documents, prose):
    """A phrase in every text, with other words around it that some texts share."""
    phrase = " all rights reserved by the owner "
    rows = {i: prose(12, i % 37) + phrase * (1 + i % 3) + prose(12, i % 23) for i in range(150)} | corpus(prose)
    expected = without_seen_strings(rows)
    for crowded in (3, 10_000):
        got = without_repeated_strings(documents(rows), crowded=crowded).collect()
        assert {r[0]: (*r[1:5], bytes(r[5])) for r in got} == expected


def test_places_of_a_common_phrase_are_spread(prose):
    """No group gets more than a small part of the places around one phrase."""
    texts = [prose(12, 2 * i) + " all rights reserved by the owner " + prose(12, 2 * i + 1) for i in range(300)]
    found = [h for _, _, _, h in text_anchors(pa.array(texts))]
    sigs, n = np.unique(np.concatenate(found), return_counts=True)
    common = [sigs[n > 100].view(np.int64)] * len(texts)
    assert len(common[0])
    batch = pa.record_batch({"id": np.arange(len(texts)), "text": texts, "sigs": common, "crowded": common})
    groups = np.concatenate([b.column("group").to_numpy() for b in _places(50)(iter([batch]))])
    assert np.bincount(groups).max() < len(groups) / 20


def test_repeated_lines(documents, prose):
    shared = prose(20, 6)
    near = shared.replace(shared.split(" ")[3], "other")
    rows = {
        1: shared + "\n" + prose(9, 7), 2: prose(9, 8) + "\n" + near.upper(), 3: near, 4: None, 5: "", 6: "\n\n", 7: "all rights reserved\nall rights reserved",
        8: "Reserved all rights", 9: "a b\nb", 10: "a b\nb\nc\n\nC", 11: prose(2000, 9), 12: prose(2000, 9) + " end",
    }
    seen, expected = [], {}
    for i, text in sorted(rows.items()):
        kept = []
        for line in text.split("\n") if text is not None else []:
            w = set(words(line))
            gone = any(100 * len(w & s) >= 80 * len(w | s) for s in seen)
            if w:
                seen.append(w)
            if not gone:
                kept.append(line)
        n = 0 if text is None else text.count("\n") + 1
        expected[i] = (None if text is None else "\n".join(kept), n, n - len(kept))
    got = without_repeated_lines(documents([*rows.items(), (None, shared)])).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in got if r["doc_id"]} == expected
    assert [r["text"] for r in got if r["doc_id"] is None] == [shared]
    assert without_repeated_lines(documents({})).count() == 0


def test_lines_at_the_threshold(documents):
    """Of 90 words, 10 may be others: 80 common words of 100 are just enough."""
    rows = {}
    for k in range(40):
        line = [f"w{k}x{i}" for i in range(90)]
        rows[3 * k] = " ".join(line)
        rows[3 * k + 1] = " ".join(line[10:] + [f"new{k}x{i}" for i in range(10)])
        rows[3 * k + 2] = " ".join(line[11:] + [f"own{k}x{i}" for i in range(11)])
    got = without_repeated_lines(documents(rows)).where("n_removed > 0").select("doc_id").collect()
    assert sorted(r["doc_id"] for r in got) == [3 * k + 1 for k in range(40)]
