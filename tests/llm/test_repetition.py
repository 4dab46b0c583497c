"""Periodic runs, spelling variants and fingerprint groups against brute force over small made rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from fundscope.llm import simhash_dedup
from fundscope.llm.components import connected_components
from fundscope.llm.periodic_runs import find_periodic_runs, periodic_runs
from fundscope.llm.simhash_dedup import link_fingerprints, simhash_groups, with_fingerprints
from fundscope.llm.spelling import group_spellings, near_words


def runs_by_comparison(words, least, repeats):
    found = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            end = i + p
            smallest = not any(all(words[k] == words[k + q] for k in range(start, end - q)) for q in range(1, p))
            if i > start and end - start >= max(least, repeats * p) and smallest:
                found.append((start, end - start, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_comparison_of_all_periods():
    rng = random.Random(3)
    for _ in range(600):
        words = []
        for _ in range(rng.randint(0, 5)):
            unit = [rng.choice([b"a", b"b", b"c", b"d"][:rng.randint(1, 4)]) for _ in range(rng.randint(1, 14))]
            words += (unit * 12)[:rng.randint(1, 80)] if rng.random() < 0.6 else unit * 2
        least = rng.choice([24, 9, 6])
        assert periodic_runs(words, least, 3) == runs_by_comparison(words, least, 3), words


def test_repeated_words_are_collapsed_and_odd_rows_pass(spark):
    # Made-up texts; columns with the names of results are replaced.
    said = "now then " * 15
    docs = [(1, f"so {said}end", "x"), (2, None, "x"), (3, "", "x"), (4, " \n ", "x"), (None, "one\ttwo", "x"), (1, f"so {said}end", "x")]
    found = find_periodic_runs(spark.createDataFrame(docs, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "text", "runs", "collapsed_text"]
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in found.collect()]
    assert rows == [(1, [(1, 30, 2)], "so now then end"), (2, [], ""), (3, [], ""), (4, [], ""), (None, [], "one two"),
                    (1, [(1, 30, 2)], "so now then end")]


def one_edit(a, b):
    return a != b and (any(a[:i] + a[i + 1:] == b for i in range(len(a))) or any(b[:i] + b[i + 1:] == a for i in range(len(b))) or (
        len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1))


def test_near_words_match_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(300)} | {"z" * k for k in range(5, 9)}
    frame = spark.createDataFrame([(w,) for w in sorted(words)], "word string")
    want = {(a, b) for a in words for b in words if one_edit(a, b)}
    for frequent in (1, 8, 10_000):
        assert {tuple(r) for r in near_words(frame, frequent).collect()} == want


def test_spellings_lead_to_the_most_frequent_form(spark):
    # Made-up words; only A to Z are lower-cased, and words end at all other characters.
    text = " ".join(["Planet"] * 12 + ["planets"] * 6 + ["planetz"] * 3 + ["plan3t"] * 9 + ["ÉCOLES"] * 4 + ["écoles"] * 4 + ["rare"] * 9 + ["seldom"] * 2)
    found = group_spellings(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {
        ("planet", None, "planet", 12, 2, None), ("planets", "planet", "planet", 6, 2, 12), ("planetz", "planet", "planet", 3, 2, 12),
        ("Écoles", None, "Écoles", 4, 1, None), ("écoles", None, "écoles", 4, 1, None)}
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("block", [2048, 8])
def test_fingerprint_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    rng = random.Random(9)
    prints = [0] + [rng.getrandbits(64) for _ in range(30)]
    for _ in range(250):
        seed = rng.choice(prints[:8] if rng.random() < 0.7 else prints)
        for _ in range(rng.randint(0, 6)):
            seed ^= 1 << rng.randrange(64)
        prints.append(seed)
    root = list(range(len(prints)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    rows = [(i, p - (1 << 64) if p >> 63 else p, "x") for i, p in enumerate(prints)]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long, fp string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: find(i) for i in range(len(prints))}


def test_fingerprint_joins_broadcast_nothing(spark, capsys):
    fps = spark.range(300).selectExpr("id doc_id", "id * 7 fingerprint")
    links = link_fingerprints(fps.select(F.col("fingerprint").alias("fp")))
    for found in (links, connected_components(links), simhash_groups(fps)):
        assert found.collect()
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_are_majorities_of_shingle_hashes(spark):
    texts = ["The one two THREE four\nfive six", "a b", None, "", " \t", "x " * 50, "É é e E"]
    def by_hand(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = Counter(" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))) if words else Counter()
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles.elements()]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = with_fingerprints(frame, width=4)
    assert {r.doc_id: r.fingerprint % 2**64 for r in found.collect()} == {i: by_hand(t) for i, t in enumerate(texts)}
    assert simhash_groups(with_fingerprints(frame.where("false"))).count() == 0
