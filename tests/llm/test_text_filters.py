"""Benchmark passages, languages, secrets and source mixes on small tables."""

import random
import re
import time

import pytest

from fleetwatch.llm.decontamination import find_benchmark_words, is_contaminated
from fleetwatch.llm.language_id import identify_language
from fleetwatch.llm.mixing import mix_sources
from fleetwatch.llm.secret_ledger import RULES, SecretLedger, span_list
from fleetwatch.session import new_run_dir


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_words(spark, documents, prose, block_bytes):
    item = prose(20, 1)
    items = spark.createDataFrame([(1, item), (2, "just Three words"), (3, None), (4, "--"), (None, prose(15, 2)), (10, item)], "item_id long, text string")
    part = item.split(" ")
    rows = {1: f"x, {'; '.join(part[2:15]).upper()}! y", 2: " ".join(part[:12]), 3: "x just-three WORDS just three words", 4: None, 5: "", 6: item + " " + prose(500, 3), 7: prose(15, 2)}
    got = {r["doc_id"]: r for r in find_benchmark_words(documents(rows), items, block_bytes=block_bytes).withColumn("bad", is_contaminated()).collect()}
    found = {i: (r["found"]["n_words"], [list(x) for x in r["found"]["runs"]], r["found"]["items"], r["bad"]) for i, r in got.items()}
    assert found == {
        1: (15, [[1, 14]], ["1", "10"], True), 2: (12, [], [], False), 3: (7, [[1, 7]], ["2"], True), 4: (0, [], [], False), 5: (0, [], [], False),
        6: (520, [[0, 20]], ["1", "10"], False), 7: (15, [[0, 15]], [], True),
    }
    assert got[1]["name"] == "x" and got[1]["size"] == 1


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = identify_language(docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 <> 0"))
    right, n = got.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right >= 0.99 * n and n > 300


def test_language_of_odd_texts(spark, documents):
    labelled = spark.createDataFrame([("en", "the cat and the dog"), ("de", "die Katze und der Hund"), (None, "x"), ("en", None)], "lang string, text string")
    rows = {1: None, 2: "", 3: "123 !?", 4: "the dog", 5: "der Hund", 6: "Жук", 7: "the cat " * 300_000, 8: "½ ² ①", 9: "Ⅷ"}
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_language(documents(rows), labelled).collect()}
    assert [got[i] for i in (1, 2, 3, 8, 9)] == [("und", 0.0)] * 5
    assert got[4][0] == got[7][0] == "en" and got[5][0] == "de" and got[6][0] in ("de", "en")
    assert all(0 <= score <= 1 for _, score in got.values())
    none = identify_language(documents({1: "words"}), labelled.where("lang = 'xx'")).first()
    assert (none["lang_pred"], none["score"]) == ("und", 0.0)


def test_secret_ledger_scans_contents_once(spark, documents):
    # All credentials here are made up for the test.
    rows = {1: 'é Password = "abcdef12" token: ab', 2: "AKIA" + "Z9" * 8 + " " + "0a" * 12, 3: None, 4: "password: token: abcdefgh"}
    ledger = SecretLedger(spark, new_run_dir(spark, "ledger"))
    scan = lambda r: {x["doc_id"]: x["s"] for x in ledger.scan(documents(r), "doc_id").select("doc_id", span_list("spans").alias("s")).collect()}
    first = {1: "assign:2:22", 2: "access:0:20,hex:21:45", 3: "", 4: ""}
    assert scan(rows) == first
    entries = ledger.entries().count()
    assert scan({**rows, 5: rows[1]}) == first | {5: first[1]}
    assert ledger.entries().count() == entries
    assert scan({}) == {}


def test_secret_spans_equal_a_plain_scan(spark, documents):
    # All credentials here are made up for the test.
    draw = random.Random(1)
    parts = ["token=", "Password: '", "api_key", " ", "é", "AKIA" + "Q7" * 9, "AKIAX ", "0123456789abcdef" * 2, "secret = abcdefgh", "x", "ab", ";", "-----BEGIN RSA PRIVATE KEY-----", "\n"]
    rows = {i: "".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for i in range(200)}
    rows[1000] = "".join(f"é {i:032x}" for i in range(100_000))
    ledger = SecretLedger(spark, new_run_dir(spark, "ledger"))
    began = time.monotonic()
    got = {r["doc_id"]: r["s"] for r in ledger.scan(documents(rows), "doc_id").select("doc_id", span_list("spans").alias("s")).collect()}
    assert time.monotonic() - began < 60
    for i, text in rows.items():
        found = [(m.start(), rank, m.end(), rule.kind) for rank, rule in enumerate(RULES) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
        assert got[i] == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_mix_meets_its_targets(spark, prose):
    rows = [(i, prose(i % 50, i), None, "abcd"[i % 4] if i % 7 else None) for i in range(400)] + [(400, None, None, "a"), (401, prose(3000), None, "b"), (402, "one", None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target string, source string")
    got = mix_sources(docs).collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(5)).collect()) and len(got) == len(rows)
    source = {r[0]: r[3] for r in rows}
    taken, target = {}, {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["size"] == len((rows[r["doc_id"]][1] or "").split())
        taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert target["e"] == 3 and target["b"] == pytest.approx(2 * target["a"])
    assert mix_sources(docs.limit(0)).count() == 0
