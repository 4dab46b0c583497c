"""Exact and near duplicates and repeated lines against brute force over small made rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from fundscope.llm.components import connected_components
from fundscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from fundscope.llm.line_dedup import remove_repeated_lines
from fundscope.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, kept string, digest string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: independent ones, copies, edited copies of one text, and odd rows."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choice(words) for _ in range(80)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    for _ in range(120):
        own = list(base)
        for _ in range(rng.randint(0, 5)):
            own[rng.randrange(80)] = rng.choice(words)
        made.append(" ".join(own))
    made += [made[0]] * 5 + [made[1].upper(), made[1].replace(" ", "\n\t"), "", None, "  ", "one two", "One  TWO", "é x"]
    return dict(enumerate(made))


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)


def test_near_duplicates_match_brute_force(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = near_duplicates(rows(spark, texts), width=4)
    assert sorted(found.columns) == ["component_id", "digest", "doc_id", "kept", "n_shingles", "text"]
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
        (i, len(sets[i]), find(i), find(i) == i) for i in texts}


def test_exact_duplicates_match_brute_force(spark, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0d]", "", t or "")].append(i)
    want = {i: (min(g, key=lambda k: (-len(texts[k] or ""), k)), len(g)) for g in groups.values() for i in g}
    found = exact_duplicates(rows(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == want
    assert all(r.kept == (r.keep_id == r.doc_id) for r in found)


def test_one_row_of_each_text_stays_when_ids_repeat(spark, texts):
    once = rows(spark, texts)
    nameless = spark.createDataFrame([(None, "no id", "x", "y")] * 3, SCHEMA)
    found = exact_duplicates(once.union(once).union(nameless)).where("kept")
    want = [r.doc_id for r in exact_duplicates(once).where("kept").collect()] + [None]
    assert sorted((r.doc_id for r in found.collect()), key=str) == sorted(want, key=str)


def test_only_the_kept_rows_of_equal_texts_pass(spark, texts):
    twice = rows(spark, texts).union(rows(spark, texts)).union(spark.createDataFrame([(None, "no id", "x", "y")] * 3, SCHEMA))
    want = exact_duplicates(twice).withColumnRenamed("kept", "stays").where("stays")
    found = drop_exact_duplicates(twice)
    assert found.columns == twice.columns
    assert sorted((r.doc_id, r.text) for r in found.where("doc_id is not null").collect()) == sorted(
        (r.doc_id, r.text) for r in want.where("doc_id is not null").collect())
    assert found.where("doc_id is null").count() == 1


def test_near_duplicates_judge_each_text_of_a_repeated_id(spark):
    # Made-up texts: id 5 has a copy of text 3 and a text of its own.
    copy, own = " ".join(f"a{k}" for k in range(30)), " ".join(f"b{k}" for k in range(30))
    frame = spark.createDataFrame([(3, copy), (5, copy + " end"), (5, own), (5, own)], "doc_id long, text string")
    found = sorted((r.doc_id, r.text[0], r.component_id, r.kept) for r in near_duplicates(frame).collect())
    assert found == [(3, "a", 3, True), (5, "a", 3, False), (5, "b", 5, True), (5, "b", 5, True)]


def test_repeated_lines_of_a_repeated_id_leave_its_other_text_alone(spark):
    lines = "\n".join(f"line {k} of many" for k in range(6))
    frame = spark.createDataFrame([(1, lines), (2, lines), (2, lines.replace("line", "row"))], "doc_id long, text string")
    assert sorted((r.doc_id, r.text[:3], r.n_removed_lines) for r in remove_repeated_lines(frame).collect()) == [
        (1, "lin", 0), (2, "", 6), (2, "row", 0)]


def test_repeated_windows_of_lines_match_brute_force(spark):
    rng = random.Random(6)
    docs = {k: "\n".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))) for k in range(40)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    seen, first, again = set(), defaultdict(set), defaultdict(set)
    windows = [(d, k, tuple(t.split("\n")[k:k + 3])) for d, t in docs.items() for k in range(len(t.split("\n")) - 2)]
    count = defaultdict(int)
    for *_, w in windows:
        count[w] += 1
    for d, k, w in windows:
        if count[w] > 1:
            (again if w in seen else first)[d].update(range(k, k + 3))
            seen.add(w)
    want = {d: "\n".join(line for k, line in enumerate(t.split("\n")) if k not in again[d] - first[d]) for d, t in docs.items()}
    assert {r.doc_id: r.text for r in remove_repeated_lines(frame).collect()} == want


def test_repeated_lines_go_but_first_ones_stay(spark):
    docs = {1: "a\nb\nc\nd", 2: "x\na\nb\nc\nd\ny", 3: "a\nb", 4: None, 5: "", 6: "\n\n\n\n", 7: "q\nq\nq\nq\nq"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_lines(frame).collect()}
    assert found == {1: (docs[1], 0), 2: ("x\ny", 4), 3: ("a\nb", 0), 4: (None, 0), 5: ("", 0), 6: (docs[6], 0), 7: ("q\nq\nq", 2)}


def test_repeated_words_inside_long_lines_go(spark):
    # Made-up words; the passage lies inside one line, then over a line's end, with other text around it.
    rng = random.Random(8)
    own = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    for _ in range(5):
        passage, a, b, c, d = own(60), own(30), own(20), own(9), own(40)
        short = own(30)
        docs = {1: " ".join(a + passage + b), 2: " ".join(c + passage + d), 3: " ".join([*d[:5], *passage[:20]]) + "\n" + " ".join(passage[20:] + a[:9]),
                4: " ".join(passage), 5: " ".join(a[:8] + short), 6: " ".join(b[:8] + short)}
        frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
        found = {r.doc_id: r.text for r in remove_repeated_lines(frame).collect()}
        assert [found[k] for k in (1, 5, 6)] == [docs[k] for k in (1, 5, 6)]
        for k, before, after in ((2, c, d), (3, d[:5], a[:9])):
            words = found[k].split()
            left = words[len(before):len(words) - len(after)]
            assert words[:len(before)] == before and words[-len(after):] == after and len(left) <= 30
            assert left == [w for w in passage if w in left]
        assert found[3].count("\n") == 1 and len(found[4].split()) <= 30


def test_repeats_go_without_python_workers(spark, capsys):
    # Made-up words of letters beyond ASCII, broken by other white space in the copy.
    rng = random.Random(9)
    own = lambda n: ["".join(rng.choices("абвгдежзиклмнопрстуфхцчшэюя", k=6)) for _ in range(n)]
    passage, a, b = own(90), own(12), own(12)
    docs = {1: " ".join(a + passage), 2: " ".join(b) + "  " + "\t ".join(passage), 3: "| " * 50_000}
    found = remove_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(2))
    left = {r.doc_id: r.text for r in found.collect()}
    assert left[1] == docs[1] and left[2].split()[:12] == b and len(left[2].split()) <= 12 + 30
    assert 0 < len(left[3].split()) < 200
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (near_duplicates, exact_duplicates, remove_repeated_lines):
        assert operator(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found if r.node < 200} == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 160)}
