"""Languages, quality, personal data, sharding and the whole pipeline."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from fundscope.llm import queries
from fundscope.llm.language import forward_backward, identify_languages, learn_languages
from fundscope.llm.personal_data import KINDS, described, estimate_votes, find_personal_data, redact_personal_data
from fundscope.llm.quality import judge_quality, keep_good_documents
from fundscope.llm.sharding import rebalanced, shard_records
from fundscope.llm.tables import read_table


def test_languages_of_held_out_and_code_switched_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    field = learn_languages(docs.where("doc_id % 3 != 0"))
    found = identify_languages(docs.where("doc_id % 3 = 0"), field).where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    pick = lambda lang: docs.where((F.col("lang") == lang) & (F.length("text") > 300)).orderBy("doc_id").first().text.split()[:25]
    odd = spark.createDataFrame([(1, " ".join(pick("en") + pick("de"))), (2, None), (3, "12 !")], "doc_id long, text string")
    mixed, *rest = identify_languages(odd, field).orderBy("doc_id").collect()
    assert {r.lang for r in mixed.lang_runs} == {"en", "de"} and sum(r.n_words for r in mixed.lang_runs) == 50
    assert [(r.lang_pred, r.score) for r in rest] == [("und", 0.0)] * 2


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a ", "b ", "the ", "c\n", "$ ", "\t", "é ", "X# "], k=rng.randint(0, 150))) for _ in range(200)] + [None, "", " "]
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in judge_quality(frame).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.strip(" \t")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_keeps_clean_texts_of_every_language(spark):
    # Made-up Russian-like and Italian-like texts beside English-like ones, and junk of symbols labelled Russian.
    rng = random.Random(5)
    common = {"ru": "и в не на я что он с как это по но они к у ты из мы за вы", "it": "di e il la che in a per un è non sono si con da ma le i lo al",
              "en": "the of and to in is that for it as with on by at this be are from was or"}
    letters = {"ru": "абвгдежзиклмнопрст", "it": "abcdefgilmnoprst", "en": "abcdefghiklmnoprst"}
    def text(lang, n):
        long = lambda: "".join(rng.choices(letters[lang], k=7))
        return " ".join(rng.choice(common[lang].split()) if rng.random() < 0.45 else long() for _ in range(n)) + "."
    rows = [(text(lang, 180), lang) for lang in common for _ in range(40)]
    rows += [(" ".join("".join(rng.choices("#$%&*|<>", k=6)) for _ in range(180)), "ru"), (text("ru", 180), None), (text("ru", 180), "bg")]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in judge_quality(frame).where("not kept").collect()] == [120]


def test_good_rows_stay_whatever_their_ids(spark):
    good = " ".join(f"w{k}" for k in range(60))
    frame = spark.createDataFrame([(None, good), (1, good), (1, "junk"), (None, "junk")], "doc_id long, text string").withColumn("lang", F.lit("xx"))
    kept = keep_good_documents(frame)
    assert kept.columns == frame.columns
    assert sorted(kept.collect(), key=str) == sorted(frame.where("text != 'junk'").collect(), key=str)


def test_personal_data_spans_and_redaction(spark):
    # All addresses and numbers are made up for the test.
    texts = ["mail a.b@c.example.com now", "ip 1.2.3.4 and 1.2.3.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "+1 (555) 010-9999, ok", "é😀 x@y.z@a.b.c", "", None, "1" * 50_000, "a" * 50_000 + "@"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in find_personal_data(frame).select("doc_id", described(F.col("base_spans")).alias("s")).collect()}
    assert found == {0: "email:5:22", 1: "ip:3:10", 2: "card:5:24", 3: "phone:0:17", 4: "email:3:8", 5: "", 6: "", 7: "", 8: ""}
    redacted = redact_personal_data(frame.withColumn("base_spans", F.lit("own"))).collect()
    assert {r.base_spans for r in redacted} == {"own"}
    clean = {r.doc_id: r.text for r in redacted}
    assert clean[0] == "mail <email> now" and clean[3] == "<phone>, ok" and clean[6] is None and clean[8] == texts[8]


def test_reliable_labelers_outvote_others():
    belief = estimate_votes({"2+++0": 80, "2--+0": 80, "2+-+0": 5, "2-++0": 5})
    assert belief["2+++0"] > 0.9 and belief["2--+0"] < 0.1 and belief["2-++0"] < 0.5
    # Many true spans don't carry a few doubtful ones along, and one kind's votes say nothing about another's.
    crowd = estimate_votes({"1+++0": 100_000, "1-++0": 3, "2--+0": 3})
    assert crowd["1-++0"] < 0.5 and crowd["2--+0"] == estimate_votes({"2--+0": 3})["2--+0"]


def test_classifier_accepts_written_out_addresses_and_rejects_plain_numbers(spark):
    # All addresses and numbers are made up for the test; the long numbers fail the card checksum.
    texts = [f"pay with {n} or write to p{k}@mail.example.com" for k, n in enumerate(["4111111111111111", "5500005555555559"] * 20)]
    doubtful = {100: ("write to jane.doe [at] example [dot] com today", "email:9:40"), 101: ("the number 8646308210557563 of", ""),
                102: ("the number 4111111111111112 of", ""), 103: ("call (030) 555-1234 now", "phone:5:19"), 104: ("release 1.2.3.400 is out", ""),
                105: ("isbn 978-3-16-148410-0", ""), 106: ("id a4111111111111112b", "")}
    for rows in ([*enumerate(texts), *((i, t) for i, (t, _) in doubtful.items())], [(i, t) for i, (t, _) in doubtful.items()]):
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        found = {r.doc_id: r.s for r in find_personal_data(frame).select("doc_id", described(F.col("personal_spans")).alias("s")).collect()}
        assert {i: found[i] for i in doubtful} == {i: s for i, (_, s) in doubtful.items()}


def test_personal_data_digests_match_brute_force(spark, data_dir):
    def spans(text):
        def luhn(d):
            return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
        digits = lambda s: re.sub("[^0-9]", "", s)
        rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
                 (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
                 (r"[0-9]([ -]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
                 (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
        return sorted((m.start(), k, m.end()) for k, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m[0]))
    texts = {r.doc_id: r.text or "" for r in read_table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text").collect()}
    for r in queries.personal_data_spans(spark, f"{data_dir}/sf0.001").collect():
        want = spans(texts[r.doc_id])
        text = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in want) for kind in range(4)]
        assert set(text.split(",")) <= set(r.spans.split(","))


def test_shards_are_even_and_edits_move_little(spark, outdir):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    first = shard_records(docs, outdir, 7).toPandas()
    sizes = first.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in first.groupby("shard").slot)
    more = shard_records(docs.union(spark.sql("select -1L, repeat('x', 5000)")), outdir, 7).toPandas()
    both = first.merge(more, on="doc_id")
    assert set(more.map_version) == {1} and (both.shard_x != both.shard_y).mean() < 0.1
    assert rebalanced([0, 0, 0, 0], [5, 5, 5, 5], 2).count(1) == 2


def test_shards_of_rows_without_ids_and_of_empty_tables(spark, outdir):
    docs = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"), F.lit(7).alias("before"))
    found = shard_records(docs, outdir, 4).toPandas()
    assert set(found.before) == {7} and found.groupby("shard").size().min() > 80
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").slot)
    assert shard_records(docs.limit(0), f"{outdir}/empty", 4).count() == 0


def test_a_later_run_edits_the_shard_map_of_the_same_tables(spark, sf001, outdir):
    docs = read_table(spark, sf001, "documents")
    docs.write.parquet(f"{outdir}/documents.parquet")
    first = {r.doc_id: r for r in queries.document_shards(spark, outdir).collect()}
    docs.limit(1).select((F.col("doc_id") * 0 - 1).alias("doc_id"), F.repeat(F.lit("x"), 200_000).alias("text"), "lang", "source", "n_chars").write.mode("append").parquet(f"{outdir}/documents.parquet")
    second = {r.doc_id: r for r in queries.document_shards(spark, outdir).collect()}
    assert {r.map_version for r in first.values()} == {0} and {r.map_version for r in second.values()} == {1}
    assert all(second[i].virtual_slot == r.virtual_slot for i, r in first.items())
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[i]) + 16, zlib.crc32(texts[i])) for i, r in first.items())


def test_pipeline_stages_keep_columns_and_shrink(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf001).select("doc_id").distinct().count() > 100


def test_languages_without_labelled_texts(spark):
    schema = "doc_id long, text string, lang string"
    for rows in ([], [(1, "some text", None), (2, None, "en")]):
        frame = spark.createDataFrame(rows, schema)
        found = identify_languages(frame, learn_languages(frame)).collect()
        assert [(r.doc_id, r.lang_pred, r.score) for r in found] == [(i, "und", 0.0) for i, *_ in rows]


def test_word_probabilities_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    bounds, moves = np.array([0, 4, 5, 8]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(8, 3))
    found, _ = forward_backward(scores, bounds, moves)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        want = np.zeros((b - a, 3))
        for labels in itertools.product(range(3), repeat=b - a):
            weight = np.exp(sum(scores[a + k, y] for k, y in enumerate(labels)) + sum(moves[x, y] for x, y in itertools.pairwise(labels)))
            for k, y in enumerate(labels):
                want[k, y] += weight
        assert np.allclose(found[a:b], want / want.sum(axis=1, keepdims=True))
