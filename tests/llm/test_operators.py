"""Each operator against a plain version of itself, on small rows made up for the tests, odd ones included."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import (byte_pairs, contamination, dom, licences, main_text, near_duplicates, personal_data, quality, shards,
                         token_counts, toxicity, vocabulary)
from paddock.llm.vocabulary import tokenizer_text

WORDS = [f"w{i}" for i in range(400)]
PROSE = " ".join(WORDS[:100])
PROSE_WORDS = "people who live near the river often walk along its banks in the early morning".split()
#: Made-up texts: null, empty, blank, short, repeated, long, and with characters of several bytes.
ODD = [None, "", " \n\t ", "one", "One two three four", PROSE, PROSE, PROSE.upper(), "é ß 中文 naïve " * 8, "x" * 70_000, "a b " * 30_000]


def table(spark, texts, **extra):
    names = ["doc_id", "text", *extra]
    rows = [(i, t, *(v for v in extra.values())) for i, t in enumerate(texts)]
    kinds = ["doc_id bigint", "text string", *(f"{n} string" for n in extra)]
    return spark.createDataFrame(rows, ", ".join(kinds)).select(*names)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    own = words(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(own[i:i + 5]) for i in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} - {()}


def components(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("part", [near_duplicates.PART_SHINGLES, 300])
def test_near_duplicates_equal_comparison_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part)
    monkeypatch.setattr(near_duplicates, "NODE_SETS", 400 if part > 300 else 4)
    chain = [" ".join(WORDS[i:i + 100]) for i in range(0, 60, 6)]
    edited = [" ".join("edit" if k == 7 * i % 90 else w for k, w in enumerate(WORDS[200:300])) for i in range(12)]
    texts = ODD + chain + edited + [" ".join(WORDS[300:380])]
    got = {r["doc_id"]: r for r in near_duplicates.find_near_duplicates(table(spark, texts, kept="clash")).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == components(texts)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_similar_sets_stay_together_until_nodes_are_small(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SETS", 4)
    random = np.random.default_rng(5)
    # Each set is followed by one that has three quarters of its tokens; all have many tokens in common with others.
    tokens = random.integers(0, 3, (900, near_duplicates.TOKENS)).astype("<u4")
    for i in range(0, 900, 2):
        tokens[i + 1] = tokens[i]
        tokens[i + 1, random.permutation(near_duplicates.TOKENS)[:12]] += 3
    sets = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(tokens)], "id bigint, tokens binary")
    nodes, links = near_duplicates._tree_nodes(sets)
    members, together = {}, {}
    for r in nodes.select("node", "id").collect():
        members.setdefault(r["node"], set()).add(r["id"])
    for r in links.collect():
        together.setdefault(r["b"], {r["b"]}).add(r["a"])
    assert max(map(len, members.values())) <= 4
    kept = {i for group in [*members.values(), *together.values()] for i in group if i % 2 == 0 and i + 1 in group}
    assert kept == set(range(0, 900, 2))


def test_near_duplicates_of_rows_without_id(spark):
    rows = spark.createDataFrame([(None, PROSE), (3, PROSE), (3, PROSE)], "doc_id bigint, text string")
    got = sorted(near_duplicates.find_near_duplicates(rows).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(3, 3, True), (3, 3, True), (None, None, True)]


def plain_hits(text, items, size=13):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    own, hit, named = find(text), set(), set()
    for name, item in items:
        other = find(item)
        k = min(size, len(other))
        known = {tuple(other[i:i + k]) for i in range(len(other) - k + 1)} if other else set()
        for i in range(len(own) - k + 1):
            if k and tuple(own[i:i + k]) in known:
                hit.update(range(i, i + k))
                named.add(str(name))
    return len(own), len(hit), sorted(named)


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_benchmark_passages_equal_plain_search(spark, part_bytes):
    items = [(1, " ".join(WORDS[20:50])), (2, "One, two: three"), (3, None), (4, ""), (5, " ".join(WORDS[40:70])), (5, "naïve")]
    texts = [*ODD, "x " + " ".join(WORDS[30:60]) + " y", "say one two THREE now"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.find_benchmark_passages(table(spark, texts, items="clash"), benchmark, part_bytes=part_bytes)
    got = {r["doc_id"]: r for r in found.withColumn("hit", contamination.n_hit_words(F.col("passages"))).collect()}
    assert [(got[i]["n_words"], got[i]["hit"], got[i]["items"]) for i in range(len(texts))] == [plain_hits(t, items) for t in texts]
    cut = {r["doc_id"]: r["text"] for r in contamination.remove_benchmark_passages(table(spark, texts), benchmark).collect()}
    assert cut[len(ODD)] == "x  y" and cut[len(ODD) + 1] == "say  now" and cut[0] is None


def test_measures_equal_plain_counts(spark):
    def plain(text):
        own = words(text)
        runs = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        twice = {r for r, n in Counter(runs).items() if n > 1}
        covered = {j for i, r in enumerate(runs) if r in twice for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    texts = [*ODD, "a|b ##\nc d\nc d\n\n\nC d", PROSE + " " + PROSE[:60]]
    got = {r["doc_id"]: r for r in quality.measure_texts(table(spark, texts, n_words="clash")).collect()}
    assert [tuple(got[i][m] for m in quality.MEASURES) for i in range(len(texts))] == [plain(t) for t in texts]


def test_symbols_fail_only_where_unusual(spark):
    rows = [(i, "en" if i < 60 else None, 100, 500, 40 if i == 7 else 200 if i >= 60 else 0, 0, 0) for i in range(120)]
    measured = spark.createDataFrame(rows, "doc_id int, lang string, " + ", ".join(f"{m} bigint" for m in quality.MEASURES))
    limits = quality.learn_limits(measured, group_columns=["lang"], least=50)
    judged = quality.judge(measured, limits, group_columns=["lang"])
    assert [r["doc_id"] for r in judged.where("not ordinary").collect()] == [7]


def test_limits_follow_each_group(spark):
    # Made-up measures: one source writes long words throughout, the other short ones.
    rows = [(s, 100, 100 * (n + i % 3), 0, 0, i % 4) for s, n in (("long", 12), ("short", 4)) for i in range(60)]
    odd = [("long", 100, 1400, 0, 0, 0), ("short", 100, 2200, 0, 0, 0), ("short", 100, 500, 0, 0, 60), ("long", 100, 1400, 300, 0, 0)]
    measured = spark.createDataFrame(rows + odd, ["source", *quality.MEASURES])
    limits = quality.learn_limits(measured, group_columns=["source"], least=10)
    found = quality.judge(measured, limits, group_columns=["source"])
    rejected = sorted(tuple(r)[:6] for r in found.where("not ordinary").collect())
    assert rejected == sorted(odd[1:])


def test_tokens_equal_the_library(spark):
    definition = tokenizer_text(None)
    library = Tokenizer.from_str(definition)
    texts = [*ODD, "It's <|endoftext|> a <|ENDOFTEXT|> 123", "ΣΑΣ İ a\x1cb\xa0c", "end<|end"]
    want = [library.encode(t or "", add_special_tokens=False) for t in texts]
    rows = token_counts.count_tokens(table(spark, texts, N_TOKENS="clash"))
    assert {r["doc_id"]: r["n_tokens"] for r in rows.collect()} == dict(enumerate(map(len, want)))
    done = {r["doc_id"]: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(table(spark, texts))).collect()}
    for i, made in enumerate(want):
        assert np.frombuffer(done[i]["token_ids"], "<u4").tolist() == made.ids
        assert done[i]["decoded"] == library.decode(made.ids, skip_special_tokens=False)
    assert {r["doc_id"]: r for r in byte_pairs.encode_texts(table(spark, texts), decoded=True).collect()} == done


def test_remembered_results_take_bounded_memory():
    asked = []
    known = vocabulary.Remembered(lambda t: asked.append(t) or len(t), budget=20 * vocabulary.ENTRY_BYTES)
    for i in range(200):
        assert known["often"] == 5 and known[f"word {i}"] == len(f"word {i}") and known["long " * 50] == 250
    assert asked.count("often") == 1 and len(known) + len(known.older) <= 24


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_chunks_equal_whole_texts(name):
    definition = tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], name))
    small = token_counts.TokenCounter(definition, chunk=120, overlap=40)
    for text in ["y" * 900, "it's 12 <|endoftext|>" * 40, "'re" * 200, " ".join(WORDS), "中 é\n\n" * 150]:
        assert small.count(text) == len(small.tokenizer.encode(text, add_special_tokens=False))


def test_shards_are_even_and_gapless(spark):
    texts = ["copy"] * 3000 + [f"text {i}" * (i % 9) for i in range(3000)] + [None]
    rows = table(spark, texts).withColumn("size", F.coalesce(F.length("text"), F.lit(0)) + 8)
    got = shards.assign_shards(rows, shards=7, size=F.col("size"), group=F.col("text"), row=F.col("doc_id")).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(texts) and sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_personal_data(spark):
    # The addresses and numbers are made up.
    texts = [None, "", "write a.b@mail.example.com or 10.20.30.40, not 10.20.30.400", "é pay 4111 1111 1111 1111 or call +1 (555) 123-4567", "4111111111111112"]
    found = {r["doc_id"]: r["s"] for r in personal_data.find_personal_data(table(spark, texts, spans="clash")).select(
        "doc_id", personal_data.span_list(F.col("certain_spans")).alias("s")).collect()}
    assert found == {0: "", 1: "", 2: "email:6:26,ip:30:41", 3: "card:6:25,phone:34:51", 4: ""}
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked[3] == "é pay <card> or call <phone>" and masked[0] is None and masked[4] == texts[4]


def plain_spans(text):
    """Certain personal data by the same rules, match by match."""
    digits = lambda m: re.sub("[^0-9]", "", m)

    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, good in rules for m in re.finditer(p, text or "") if good(m.group()))


def test_certain_personal_data_equal_plain_search(spark):
    # Numbers and addresses at random, made up for the test.
    random = np.random.default_rng(3)
    parts = ["4111 1111 1111 1111", "4111111111111112", "378282246310005", "10.1.2.3", "300.1.2.3", "1.2.3.4.5.6.7.8", "+1 (555) 123-4567", "+49 30", "a@b.co",
             "x@y", "12", "7", "é", " ", "-", ",", " ", ".", "\n", "word"]
    texts = [None, "", *("".join(random.choice(parts, n)) for n in (5, 9, 30, 90, 300, 1500, 6000) for _ in range(12))]
    found = personal_data.find_personal_data(table(spark, texts)).select("doc_id", personal_data.span_list(F.col("certain_spans")).alias("s"))
    assert {r["doc_id"]: r["s"] for r in found.collect()} == dict(enumerate(map(plain_spans, texts)))


def test_personal_data_in_a_long_text_of_numbers(spark):
    text = ",".join(f"{i % 90 + 10}" for i in range(250_000)) + ", 10.1.2.3" * 3000
    masked = personal_data.mask_personal_data(table(spark, [text])).first()["text"]
    assert masked == text.replace("10.1.2.3", "<ip>")


def test_licences(spark):
    texts = [None, "", "All rights reserved", f"{PROSE}\nThis work is LICENSED under the GNU General Public License, version 3.", "all the reserved rights"]
    got = {r["doc_id"]: [(x["line"], x["licence"]) for x in r["licences"]] for r in licences.find_licences(table(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: [(1, "Proprietary")], 3: [(2, "GPL-3.0")], 4: []}


def test_licences_inside_lines_and_across_them(spark):
    def wrapped(text, width):
        own = text.split()
        return "\n".join("# " + " ".join(own[i:i + width]) for i in range(0, len(own), width))

    mit, bsd2, bsd3 = (licences.TEMPLATES[n][-1] for n in ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    texts = ["Copyright (c) 2020 Example. Released under the MIT License.", f"MIT\n\n{wrapped(mit, 9)}\n{PROSE}",
             wrapped(bsd2, 12), wrapped(bsd3.replace("the copyright holder nor", "Example Inc. nor"), 12),
             f"{PROSE}\n{wrapped(licences.TEMPLATES['GPL-2.0'][1], 10)}", f"{PROSE} Released under\nthe MIT License. {PROSE} Licensed under CC BY-SA 4.0.",
             "The license was released under the rights of all."]
    got = {r["doc_id"]: [(x["line"], x["licence"]) for x in r["licences"]] for r in licences.find_licences(table(spark, texts)).collect()}
    assert got == {0: [(1, "MIT")], 1: [(3, "MIT")], 2: [(1, "BSD-2-Clause")], 3: [(1, "BSD-3-Clause")], 4: [(2, "GPL-2.0")],
                   5: [(1, "MIT"), (2, "CC-BY-SA-4.0")], 6: []}
    single = licences.find_licences(table(spark, ["under WTFPL now"]), templates={"WTFPL": "wtfpl"}).first()["licences"]
    assert [(x["line"], x["licence"], x["dice"]) for x in single] == [(1, "WTFPL", 1.0)]


def test_disguised_insults_are_restored_and_learned(spark):
    # The insult stands for toxic language of any kind.
    texts = [f"{' '.join(WORDS[i:i + 9])} you {'idiot' if i % 2 else 'friend'} there" for i in range(60)] + ["what an 1d10t", "an i.d.i.o.t", None, ""]
    rows = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, toxic int")
    letters = toxicity.learn_letters(rows)
    lexicon = toxicity.learn_lexicon(rows, labels, letters)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_texts(rows, letters, lexicon).collect()}
    assert all((scores[i] > 0.7) == (i % 2 == 1) for i in range(60))
    assert scores[60] > 0.7 and scores[61] > 0.7 and scores[62] == scores[63] < 0.3


def test_disguise_is_read_at_any_length(spark):
    # Made-up insults, disguised on purpose.
    plain = [f"{' '.join(PROSE_WORDS[i % 7:i % 7 + 9])} {'idiot' if i % 2 else 'friend'} there" for i in range(60)]
    spaced = " ".join("you are such an idiot and everyone here has known that for years".replace(" ", ""))
    disguised = [spaced, f"{spaced} " * 9, "1d107", "i" * 30 + "d1" + "o" * 30 + "t", "you.are.an.1d10t.and.everyone.here.has.known.that",
                 "you_are_an_1d10t_and_everyone_here_has_known_that"]
    clean = [" ".join("you are such a friend and everyone here has known that for years".replace(" ", "")), "10107 $1,010.70 +1(010)107"]
    rows = table(spark, plain + disguised + clean)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, toxic int")
    letters = toxicity.learn_letters(rows)
    lexicon = toxicity.learn_lexicon(rows, labels, letters)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_texts(rows, letters, lexicon).collect()}
    assert [scores[60 + i] > 0.7 for i in range(8)] == [True] * 6 + [False] * 2


def test_main_text(spark):
    pages = [None, "", "<nav><ul><li><a href=/>Home</a></ul></nav><article class='post'><h1>Title &amp; more</h1><p>First   part, <b>with\nbold</b>.<p>Second part, it is longer."
             "<div class='share'><a href=/s>Share</a></div></article><div id=comments><p>Reader says no.</p></div><footer>About us</footer><script>x='<p>no</p>'</script>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(rows).collect()}
    assert got == {0: "", 1: "", 2: "Title & more\n\nFirst part, with bold.\n\nSecond part, it is longer."}


def test_formulas_and_fallback_texts_belong_to_the_page():
    page = ("<article><p>Energy is <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation encoding='tex'>E=m</annotation>"
            "</semantics></math> here.</p><object data=a.pdf><p>The chart shows growth.</p></object></article>")
    assert [n.text for n in dom.parse(page) if n.text] == ["Energy is E=m here.", "The chart shows growth."]


@pytest.mark.parametrize("page", [
    "<html><head><title>Name</title><meta charset=utf-8><p>First.</p><p>Second.</p>",
    "<p>First.</p><svg width=1 /><p>Second.</p>",
    "<p>First.</p><svg><title>no</title><path d='M0' /></svg><p>Second.</p>",
    """<p class="a"">First.</p><p title='it"s' class=b'>Second.</p>""",
    "<p>First.</p><noscript><p>Second.</p></noscript>",
    "<p>First.<p data-x='a > b'>Second.<!-- no -->"])
def test_tags_as_browsers_read_them(page):
    assert [n.text for n in dom.parse(page) if n.text] == ["First.", "Second."]


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert shards.assign_shards(none, shards=3, size=F.length("text"), group=F.col("text"), row=F.col("doc_id")).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    letters = toxicity.learn_letters(none)
    assert toxicity.learn_lexicon(none, none.withColumn("toxic", F.lit(1)), letters) == {}
    assert quality.learn_limits(quality.measure_texts(none), group_columns=["text"]).count() == 0
