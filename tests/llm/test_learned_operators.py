"""Decontamination and the trained models, on planted cases. All texts are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from memberflow.llm import decontamination, personal_data, secret_scan, toxicity


def prose(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(5)
    items = [prose(rng, 40) for _ in range(20)]
    rows = [(-1, None), (-2, "")]
    for i, item in enumerate(items):
        changed = [w if k % 9 else "changed" for k, w in enumerate(item)]
        rows += [(10 * i, " ".join(prose(rng, 300) + item + prose(rng, 50))), (10 * i + 1, " ".join(prose(rng, 9) + changed)),
                 (10 * i + 2, " ".join(prose(rng, 200) + item[:8] + prose(rng, 200)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(10 * i + k, i) for i in range(20) for k in (0, 1)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(rows) - 40
    for shared in ("CAST(NULL AS LONG)", "7L"):  # ids say nothing about the texts
        left = decontamination.drop_contaminated(docs.selectExpr(f"{shared} AS doc_id", "text"), benchmark)
        assert left.count() == len(rows) - 40


def test_masks_find_every_placement_of_replaced_words():
    for n in range(13, 26):
        replaced = np.array([sum(1 << k for k in at) for at in itertools.combinations(range(n), n // 5)])
        found = np.zeros(len(replaced), dtype=bool)
        for mask in decontamination.MASKS:
            for start in range(n - decontamination.SPAN + 1):
                found |= replaced & sum(1 << start + k for k in mask) == 0
        assert found.all(), n


def test_short_benchmark_items_with_replaced_words(spark):
    item = prose(random.Random(8), 13)
    texts = [" ".join("changed" if k in at else w for k, w in enumerate(item)) for at in itertools.combinations(range(13), 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.contaminated(docs, benchmark).filter("matched = 11").count() == len(texts)


def test_toxic_words_are_found_through_inserted_signs(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(prose(rng, 30) + ["scoundrel" if i % 4 == 0 else "friend"] + prose(rng, 30)), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame([*rows, (999, None, 1)], "doc_id long, text string, toxic int"))
    bad = model.score(pa.array(["You SCOUNDREL!", "a s.c.o.u.n.d.r.e.l", "s c o u n d r e l", "oh scounndrel"]))
    good = model.score(pa.array(["my friend", "", None, "sound barrel"]))
    assert bad.min() > toxicity.THRESHOLD > good.max()


def test_toxic_words_are_found_anywhere_in_spelled_out_sentences():
    marks = toxicity.Landmarks.of(["idiot", "scoundrel"])
    texts = ["y o u a r e a n i d i o t", " ".join("thesearemanyletterswithoutanyharmyouidiotandmore"),
             " ".join("thesearemanyletterswithoutanyharmyouscoundrelandmore"), "s * c * o * u * n * d * r * e * l",
             " ".join("thesearemanyletterswithoutanyharm"), "i d", "i o t"]
    found = toxicity.text_features(pa.array(texts), marks)
    assert found[:2, 0].min() > 0.95 and found[2:4, 1].min() > 0.9 and found[4:6].max() == 0
    long = toxicity.text_features(pa.array([" ".join("abc" * 200_000 + "idiot"), "i d", "i o t"]), marks)
    assert long[0, 0] > 0.95 and long[1].max() == 0


def test_secrets_are_told_from_serial_numbers(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, "s", f'use key = "{rng.getrandbits(160):040x}" now' if i % 2 else
                                   f"order {rng.randrange(10**15, 10**16)}0 came") for i in range(300)] + [(300, None, None)],
                                 "doc_id long, source string, text string")
    found = secret_scan.candidates(docs).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    judged = secret_scan.judge(found, secret_scan.train(found.filter("doc_id < 200")))
    assert judged.filter("doc_id >= 200 AND is_secret <> (doc_id % 2 = 1)").count() == 0 and judged.count() == 300


def test_assigned_values_are_candidates_whatever_their_form(spark):
    # Made-up credentials.
    texts = ['password = "hunter2"', "DB_PASSWORD='correct horse battery staple'", '{"secret": "a\\"b"}', "pwd: x!", "no words here",
             'key = "0123456789abcdef0123"']
    docs = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    got = sorted((r.doc_id, r.token, texts[r.doc_id][r.start:r.end]) for r in secret_scan.candidates(docs).collect())
    tokens = [(0, "hunter2"), (1, "correct horse battery staple"), (2, 'a\\"b'), (3, "x!"), (5, "0123456789abcdef0123")]
    assert got == [(i, t, t) for i, t in tokens]


def test_very_many_addresses_in_one_text(spark):
    """Positions of 20,000 made-up addresses, in time that doesn't grow with their square."""
    text = "".join(f"ä user{i}@mail.example, " for i in range(20_000))
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("email").first()
    assert [(s.start, s.end) for s in row.email] == [m.span() for m in re.finditer(r"user\d+@mail\.example", text)]


def plain_trust(edges, seeds):
    """Trusted patterns by the same rule, with dictionaries."""
    tokens = {p: {t for q, t in edges if q == p} for p, _ in edges}
    known = {(t, k): 1.0 for t, k in seeds}
    scores, before = dict(known), None
    while True:
        trust = {}
        for p, after in tokens.items():
            for k in {k for _, k in known}:
                hits = [scores[t, k] for t in after if (t, k) in scores]
                share = int(sum(hits) / len(after) * 1000 + 1e-6) / 1000
                if len(hits) >= 5 and share >= 0.8:
                    trust[p, k] = share
        if trust == before:
            return trust
        before, scores = trust, dict(known)
        for (p, k), share in trust.items():
            for t in tokens[p]:
                scores[t, k] = max(scores.get((t, k), 0.0), share)


def test_trust_settles_as_in_a_plain_version(spark):
    """A chain of patterns, each of which shares most of its tokens with the one before."""
    edges = [(f"p{n}:", f"t{i}") for n in range(7) for i in range(n * 2, n * 2 + 12)]
    seeds = [(f"t{i}", "email") for i in range(11)]
    expected = {p: k for p, k in plain_trust(edges, seeds)}
    got = personal_data.trusted_patterns(spark.createDataFrame(edges, "pattern string, token string"),
                                         spark.createDataFrame([("x", *s) for s in seeds], "pattern string, token string, kind string"))
    assert {r.pattern: r.kind for r in got.collect()} == expected and len(expected) > 2
