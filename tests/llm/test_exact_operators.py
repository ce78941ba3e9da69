"""Text operators against plain Python versions of what they compute. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from memberflow.llm import byte_pairs, chat_format, jaccard_join, licences, line_quality, personal_data, url_filter

SCHEMA = "doc_id long, text string, source string, entry string, seed string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs_of(spark, texts):
    """Documents with columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "s", "x", "y") for i, t in enumerate(texts)], SCHEMA)


def made_up(n, seed=1, words="ab cd e fg Hij. k, l m\n no# é".split(" "), longest=120):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(longest))) for _ in range(n)]


def near_copies(seed=2):
    rng, out = random.Random(seed), [None, "", " \n", "one", "One", "one two three four"]
    for _ in range(25):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 6, 9, 20, 60, 300, 1100]))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            out.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base
    return out + out[-3:]


def brute_components(texts):
    sets = []
    for t in texts:
        w = [x.lower() for x in WORD.findall(t or "")]
        sets.append(frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset())
    low = list(range(len(sets)))
    for _ in sets:
        before = list(low)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
        if low == before:
            break
    return {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(spark):
    texts = near_copies()
    got = jaccard_join.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts)
    assert jaccard_join.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_crowded_group_equals_all_pairs(spark):
    """2,000 copies of one text with 0 to 9 replaced words: similar to some others, not to all."""
    rng = random.Random(5)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for i in range(2000):
        copy = list(texts[rng.randrange(i)].split(" ") if i and rng.random() < 0.2 else base)
        for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9])):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**9 if rng.random() < 0.7 else 3)}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split(" ") for t in texts)]
    number = {}
    holds = np.zeros((len(sets), len(set().union(*sets))), dtype=np.float32)
    for i, found in enumerate(sets):
        holds[i, [number.setdefault(x, len(number)) for x in found]] = 1
    common, sizes = holds @ holds.T, holds.sum(axis=1)
    linked = 180 * common >= 80 * (sizes[:, None] + sizes[None, :])
    low = np.arange(len(sets))
    while (new := np.where(linked, low[None, :], len(sets)).min(axis=1)).tolist() != low.tolist():
        low = new
    assert 0.01 < linked.mean() < 0.5 and 1 < len(set(low.tolist())) < 2000
    got = jaccard_join.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(low.tolist()))


def test_quality_measures(spark):
    texts = [None, "", "a b", "x " * 3000, *made_up(40)]
    got = {r.doc_id: r for r in line_quality.quality_verdicts(docs_of(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words, runs = WORD.findall(t or ""), collections.defaultdict(list)
        for k in range(len(words) - 2):
            runs[tuple(words[k:k + 3])].append(k)
        repeated = len({p + j for at in runs.values() if len(at) > 1 for p in at for j in range(3)})
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), repeated)
        assert got[i].base_failed == (len(words) < 50 or 2 * repeated > len(words))


def test_depleted_documents_are_rejected(spark):
    notice = " ".join(f"n{k}" for k in range(60))
    own = [" ".join(f"t{i}w{k}" for k in range(50 + 40 * (i % 2))) for i in range(10)]
    docs = docs_of(spark, [f"{notice}\n{t}" for t in own]).drop("source").selectExpr("*", "'h' AS source")
    got = {r.doc_id: r.kept for r in line_quality.quality_verdicts(docs, limit=9).collect()}
    assert got == {i: i % 2 == 1 for i in range(10)}  # 60 words go; 50 or 90 stay


def test_words_of_repeated_lines(spark):
    docs = docs_of(spark, [f"Home   About \t  News\nown{i}" for i in range(5)]).drop("source").selectExpr("*", "'h' AS source")
    got = line_quality.quality_verdicts(docs, limit=4).collect()
    assert {(r.n_words, r.boilerplate_words) for r in got} == {(4, 3)}


def test_repeated_lines_are_removed(spark):
    texts = [f"Menu | Home\nown line {i}\n\n* MENU | home *\nlast {i}" for i in range(10)]
    docs = docs_of(spark, [*texts, None]).drop("source").selectExpr("*", "if(doc_id = 9, 'other', 'h') AS source")
    got = {r.doc_id: r.text for r in line_quality.without_repeated_lines(docs, limit=8).collect()}
    assert got == {**{i: f"own line {i}\n\nlast {i}" for i in range(9)}, 9: texts[9], 10: None}


def test_personal_data(spark):
    rng = random.Random(3)
    parts = ["0", "1", "2", "9", ".", "-", " ", "@", "a", "+", "(", "é", "_", "4111111111111111"]
    texts = [None, "", "9" * 20_000, "a@b.c_d@e.f 1.2.3.4.5.6.7.8", "10.0.0.1 0.0.0.0 1.2.3.256", *("".join(rng.choices(parts, k=60)) for _ in range(300))]

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def spans(t):
        out = []
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}"),
                              ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]")):
            for m in re.finditer(pattern, t):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255 or (
                        kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and 9 <= len(digits) <= 15:
                    out.append(f"{kind}:{m.start()}:{m.end()}")
        return ",".join(out)

    for r in personal_data.personal_data_report(docs_of(spark, texts)).collect():
        assert r.base_sha256 == hashlib.sha256(spans(texts[r.doc_id] or "").encode()).hexdigest()


def test_trusted_words_discover_unknown_identifiers(spark):
    known = [f"write mailto: a{i}@b.org today" for i in range(9)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(
        docs_of(spark, [*known, "write mailto: joe7(at)b today", "see page joe8 today"])).collect()}
    assert got[9] == "email:14:23" and got[10] == ""
    assert personal_data.redact(docs_of(spark, known)).first().text == "write mailto: [EMAIL] today"


def test_identifiers_without_digits_are_discovered(spark):
    names = ["anna", "bert", "carl", "dora", "emil", "fred", "gina", "hans", "ida"]
    known = [f"write mailto: {x}@example.com or ask {x}{i}@example.com" for i, x in enumerate(names)]
    asked = [f"ask {x} today" for x in names]
    texts = [*known, *asked, " so" * 200 + "  mailto:\n anna(at)example now", "ask joe7(at)b"]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(docs_of(spark, texts)).collect()}
    start = texts[18].index("anna")
    assert got[18] == f"email:{start}:{start + len('anna(at)example')}"
    assert got[19] == "" and all(got[i] == "" for i in range(9, 18))  # half of what follows "ask" is no address


def test_encoding_equals_the_vocabulary_s_own_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    texts = [None, "", "  ", "Don't<|endoftext|> STOP 123 ΑΣ İ", "aaaa" * 500, "日本 x\x1cy 👍🏽", *made_up(30)]
    got = byte_pairs.decode(byte_pairs.encode(docs_of(spark, texts), v := byte_pairs.Vocabulary.read(path)), v).collect()
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.token_ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_conversations_read_back(spark):
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|x <<|", "", None, "a\n\nb\\", "<|im_end|>\n"]
    rows = [(c, t, ("user", "assistant", None)[t % 3], said[(c + t) % 6]) for c in range(6) for t in range(1 + 3 * c)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat_format.format_conversations(df).select("conv_id", chat_format.read_back(chat_format.F.col("formatted")).alias("t"))
    expected = {c: [(r or "", x or "") for k, _, r, x in rows if k == c] for c in range(6)}
    assert {r.conv_id: [tuple(x) for x in r.t] for r in got.collect()} == expected


def test_the_best_branch_of_a_tree(spark):
    replies = spark.createDataFrame([("t", 1, None, 1.0), ("t", 2, 1, 5.0), ("t", 3, 1, 2.0), ("t", 4, 2, 0.0), ("t", 5, 3, 9.0)],
                                    "tree string, node long, parent long, score double")
    path = chat_format.best_branches(replies).orderBy("depth").collect()
    assert [r.node for r in path] == [1, 3, 5]


def test_the_cascade_is_exact(spark):
    hosts = spark.range(20_000).selectExpr("concat('h', id, '.org') AS host", "id % 7 = 0 AS listed", "id AS page_id",
                                           "concat('http://H', id, '.org/a?b') AS url")
    judged = url_filter.judge_pages(hosts, [url_filter.Rule("allow", "h7.org", "/")], hosts.filter("listed").select("host"))
    wrong = judged.join(hosts.select("page_id", "listed"), "page_id").filter("(verdict = 'block') <> (listed AND page_id <> 7)")
    assert wrong.count() == 0 and judged.filter("rule = 'h7.org/'").count() == 1


def test_licences_in_other_layouts(spark):
    known = licences.known_licences(spark)
    text = next(r.text for r in known.collect() if r.name == "MIT")
    varied = "  " + text.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 Jo").replace("SUBLICENSE", "sub-licence").replace(" ", "\n ", 1)
    got = {r.doc_id: r.licence for r in licences.licence_matches(docs_of(spark, [text, varied, text + " more", "", None]), known).collect()}
    assert got == {0: "MIT", 1: "MIT", 2: None, 3: None, 4: None}


def test_licences_with_an_owner_and_other_spellings(spark):
    own = spark.createDataFrame([("House", "You shall fulfil these terms.\nCopyright notices stay.")], "name string, text string")
    known = licences.known_licences(spark, own)
    mit = next(r.text for r in known.collect() if r.name == "MIT")
    texts = [f"Copyright Jane Doe\n{mit}", "You shall fulfill these terms.\nCopyright notices stay.", "You shall fulfil these terms."]
    got = {r.doc_id: r.licence for r in licences.licence_matches(docs_of(spark, texts), known).collect()}
    assert got == {0: "MIT", 1: "House", 2: None}


def test_whole_texts_of_common_licences(spark):
    own = spark.createDataFrame([("House", "You may read this.")], "name string, text string")
    known = licences.known_licences(spark, own)
    texts = {r.name: r.text for r in known.collect()}
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "House"]
    got = {r.doc_id: r.licence for r in licences.licence_matches(docs_of(spark, [texts[n].upper() for n in names]), known).collect()}
    assert got == dict(enumerate(names))


def test_a_conversation_of_two_thousand_turns(spark):
    """Read back whole, beside a short one and a cycle of replies that has no root."""
    said = [(1, i, "assistant" if i % 2 else "user", f"turn {i} <|im_end|>") for i in range(2000)] + [(2, 0, "assistant", "alone")]
    df = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    for conv in (1, 2):
        turns = [(role, text) for c, _, role, text in said if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    cycle = spark.createDataFrame([(1, 1, 2, 1.0), (1, 2, 1, 1.0), (2, 1, 0, 1.0)], "tree int, node int, parent int, score double")
    assert [(r.tree, r.node) for r in chat_format.best_branches(cycle).collect()] == [(2, 1)]
