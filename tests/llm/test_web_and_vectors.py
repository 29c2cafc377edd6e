"""WARC archives, URL verdicts and the vector join on small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import vector_join
from fleetwatch.llm.url_filter import UrlRule, judge_urls
from fleetwatch.llm.vector_join import near_vectors
from fleetwatch.llm.warc import list_archives, read_warc, write_warc
from fleetwatch.session import new_run_dir

PAGES = "page_id long, url string, html string, payload string, host string"


@pytest.mark.parametrize("split_bytes", [16 << 20, 1000])
def test_archives_round_trip(spark, prose, split_bytes):
    large = prose(400, 1)
    bodies = {1: large, 2: large, 3: "small", 4: "small", 5: None, 6: "", 7: "\x1f\x8b\x08 é" * 50, 8: prose(100_000, 2), 9: large}
    pages = spark.createDataFrame([(i, f"http://a/{i}" if i > 1 else None, t, "x", "y") for i, t in bodies.items()], PAGES)
    folder = new_run_dir(spark, "warc")
    archives = write_warc(pages, folder)
    got = {int(r["record_id"]): r for r in read_warc(archives, split_bytes).collect()}
    assert len(got) == len(bodies) and {i for i, r in got.items() if r["record_type"] == "revisit"} == {1, 2}
    assert got[1]["refers_to"] == "9" and got[1]["payload_bytes"] == len(large) and got[1]["payload_digest"] == got[9]["payload_digest"]
    assert all(bytes(r["payload"]).decode() == (bodies[i] or "") for i, r in got.items() if i > 2)
    assert read_warc(list_archives(spark, folder), payload=False).count() == len(bodies)
    assert read_warc(write_warc(pages.limit(0), new_run_dir(spark, "warc"))).count() == 0


def test_long_urls_and_many_readers(spark):
    pages = spark.createDataFrame([(i, "http://a/" + f"{i}," * (300_000 if i == 3 else 1), "text", "x", "y") for i in range(40)], PAGES)
    got = read_warc(write_warc(pages, new_run_dir(spark, "warc")), 2000).select("record_id", "target_uri", F.spark_partition_id().alias("task")).collect()
    assert {int(r["record_id"]): r["target_uri"] for r in got} == {r["page_id"]: r["url"] for r in pages.collect()}
    assert len({r["task"] for r in got}) > 1


def test_verdicts_by_rule_and_by_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    rows = [
        (1, "http://WWW.Good.com/a?b", link("friend.org")), (2, "http://bad.net/es/1", link("elsewhere.org")), (3, "http://fan.org/", link("bad.net")),
        (4, "http://friend.org", None), (5, None, None), (6, "no scheme", ""), (7, "x://good.com.evil.org/a#b", None), (8, "http://bad.net/es/keep/1", None), (8, "http://bad.net/es/1", None),
    ]
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "net", "/es/"), UrlRule("allow", "bad.net", "/es/keep/")]
    pages = spark.createDataFrame([(i, u, h, "x", "y") for i, u, h in rows], PAGES)
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in judge_urls(pages, rules).collect())
    assert got == [
        (1, "www.good.com", "/a", "com/", "allow"), (2, "bad.net", "/es/1", "net/es/", "block"), (3, "fan.org", "/", "", "block"), (4, "friend.org", "", "", "allow"),
        (5, "", "", "", "allow"), (6, "", "", "", "allow"), (7, "good.com.evil.org", "/a", "", "allow"), (8, "bad.net", "/es/1", "net/es/", "block"), (8, "bad.net", "/es/keep/1", "bad.net/es/keep/", "allow"),
    ]
    assert judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("cell_rows", [8192, 40])
def test_vector_links(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_join, "CELL_ROWS", cell_rows)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + draw.normal(size=8) * 0.18).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] + [1.0] * 7]
    v = np.array(vectors)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= 0.95
    np.fill_diagonal(near, False)
    least = np.arange(len(v))
    for _ in v:
        least = np.array([min(least[i], *least[near[i]]) if near[i].any() else least[i] for i in range(len(v))])
    expected = {i: (int(near[i].sum()), int(least[i]), bool(least[i] == i)) for i in range(len(v))} | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    rows = [*enumerate(vectors), *((1000 + i, x) for i, x in enumerate(odd)), (None, vectors[0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r[0]: tuple(r[1:]) for r in got if r[0] is not None} == expected and near.sum() > 500
    assert [tuple(r) for r in got if r[0] is None] == [(None, 0, None, False)]
