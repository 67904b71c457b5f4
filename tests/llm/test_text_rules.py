"""Toxicity, quality, mixing, URL filters and chat formatting on small made-up rows."""

import base64
import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from ticketry.llm import chat, mixing, quality, toxicity, url_filters


def test_toxicity_tolerates_disguised_insults(spark, odd_docs, no_docs):
    # Made-up harmless words; the insults are invented too.
    draw = random.Random(4)
    word = lambda: "".join(draw.choices(["th", "an", "er", "ing", "ou", "st", "re"], k=draw.randint(1, 4)))
    rows = []
    for n in range(700):
        words = [word() for _ in range(40)]
        if n % 5 == 0:
            words[draw.randrange(40)] = draw.choice(["blorgnak", "fizzwump"])
        rows.append((n, " ".join(words), int(n % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(docs, machine).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 100
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) >= 0.98 * len(scored)
    disguised = ["you b l o r g n a k", "such a blorrgnak", "b.l.o.r.g.n.a.k", "fizz-wump"]
    assert all(machine.score(disguised) >= 0.5) and machine.score(["the other thing", ""]).max() < 0.5
    assert toxicity.with_toxicity(odd_docs, machine).where("toxicity >= 0 and toxicity < 0.5").count() == odd_docs.count()
    assert toxicity.train(no_docs, docs.select("doc_id", "toxic")) is None
    assert toxicity.with_toxicity(odd_docs, None).agg(F.max("toxicity")).first()[0] == 0


def test_toxicity_withstands_wrong_labels(spark):
    # Made-up words and insults. Three toxic texts are labelled clean, and three clean ones toxic.
    draw = random.Random(12)
    word = lambda: "".join(draw.choices(["th", "an", "er", "ing", "ou", "st", "re"], k=draw.randint(1, 4)))
    rows = []
    for n in range(700):
        words = [word() for _ in range(40)]
        if n % 5 == 0:
            words[draw.randrange(40)] = draw.choice(["blorgnak", "fizzwump"])
        rows.append((n, " ".join(words), int(n % 5 == 0) if n not in (10, 25, 40, 51, 62, 73) else int(n % 5 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(docs, docs)
    assert all(machine.score(["a blorgnak", "fizzwump there", "b-l-o-r-g-n-a-k"]) >= 0.5)
    clean = [text for n, text, _ in rows if n % 5]
    assert (machine.score(clean) >= 0.5).mean() < 0.01


def test_kernel_equals_a_plain_sum_over_triples():
    def triples(string):
        string, found = f" {string} ", {}
        for i in range(len(string)):
            for a, b in [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0)]:
                if i + 2 + a + b < len(string):
                    found.setdefault(string[i] + string[i + 1 + a] + string[i + 2 + a + b], []).append(0.6 ** (a + b))
        return found

    def similarity(x, y):
        x, y = triples(x), triples(y)
        size = lambda t: sum(w * w for own in t.values() for w in own) ** 0.5
        return (sum(sum(x[t]) * sum(y[t]) for t in x.keys() & y.keys()) / size(x) / size(y)) ** 3

    strings = ["blorgnak", "blorrgnak", "other", "a", "thothother"]
    found = toxicity.SubsequenceKernel(strings)(strings)
    for n, x in enumerate(strings):
        assert found[n].tolist() == pytest.approx([similarity(x, y) for y in strings], rel=1e-4)


def test_quality_measures_and_bands(spark, odd_docs, no_docs):
    draw = random.Random(6)
    prose = " ".join("".join(draw.choices(["th", "an", "er", "ing", "ou", "st", "re"], k=draw.randint(1, 4))) for _ in range(400))
    noise = " ".join("".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(9)) for _ in range(300))
    texts = ["a b c x a b c", "one two\n\none two\n#*<", prose, "same line again and again here\n" * 60, noise, " ".join(f"item{n % 40}x{n}" * 3 for n in range(500))]
    found = {r.doc_id: r for r in quality.with_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (found[0].n_words, found[0].word_chars, found[0].n_repeat_words) == (7, 7, 6)
    assert (found[1].n_dup_lines, found[1].n_symbols, found[1].base_failed) == (1, 3, True)
    assert found[2].kept and not found[3].kept and found[3].base_failed
    assert found[3].ratio > 6 and not found[5].kept and not found[5].base_failed
    odd = quality.with_quality(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("text is null and n_words = 0 and not kept").count() == 1
    assert quality.with_quality(no_docs).count() == 0


def test_incompressible_text_is_not_kept(spark):
    # Made-up dumps: base64 of random bytes and random letters, both cut into words.
    draw = random.Random(8)
    encoded = re.sub("(.{7})", r"\1 ", base64.b64encode(draw.randbytes(30_000)).decode())
    letters = " ".join("".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9))) for _ in range(5000))
    texts = [encoded[:n] for n in (450, 600, 2000, 4096, 30_000)] + [letters[:n] for n in (2200, 4096, 9000, 30_000)]
    rows = quality.with_quality(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(rows) == 9 and not any(r.kept or r.base_failed for r in rows)


def test_raking_meets_all_target_shares(spark, odd_docs, no_docs):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 10), ("b", "x", 30), ("b", "y", 70)], "s string, l string, tokens long")
    targets = {"s": spark.createDataFrame([("a", 0.7), ("b", 0.3)], "s string, share double"),
               "l": spark.createDataFrame([("x", 0.4), ("y", 0.6)], "l string, share double")}
    rows = mixing.rake(cells, targets, tolerance=1e-6).collect()
    share = lambda column, value: sum(r.tokens * r.weight for r in rows if r[column] == value) / 200
    assert share("s", "a") == pytest.approx(0.7, abs=1e-4) and share("l", "x") == pytest.approx(0.4, abs=1e-4)
    mixed = mixing.mix(odd_docs)
    assert mixed.count() == odd_docs.count() and mixed.where("probability between 0 and 1").count() == odd_docs.count()
    assert mixing.mix(no_docs).count() == 0


def test_sampled_tokens_meet_the_target_shares(spark):
    # The rare language needs more than twice its share; one combination is small and needs even more.
    sizes = {("a", "x"): 5000, ("a", "y"): 60, ("b", "x"): 900, ("b", "y"): 240}
    rows = [(s, l, "one two three four") for (s, l), n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, source string, lang string, text string")
    wanted = {"source": {"a": 0.7, "b": 0.3}, "lang": {"x": 0.88, "y": 0.12}}
    targets = {c: spark.createDataFrame(list(shares.items()), f"{c} string, share double") for c, shares in wanted.items()}
    mixed = mixing.mix(docs, targets).select("source", "lang", "n_tokens", "probability", "sampled").collect()
    expected = sum(r.n_tokens * r.probability for r in mixed)
    drawn = sum(r.n_tokens for r in mixed if r.sampled)
    assert max(r.probability for r in mixed) <= 1 and expected > 0.3 * sum(r.n_tokens for r in mixed)
    for column, shares in wanted.items():
        for value, share in shares.items():
            assert sum(r.n_tokens * r.probability for r in mixed if r[column] == value) / expected == pytest.approx(share, rel=0.003)
            assert sum(r.n_tokens for r in mixed if r.sampled and r[column] == value) / drawn == pytest.approx(share, abs=0.03)


def test_rules_redirects_and_explicit_allow(spark):
    urls = ["https://A.example.org/es/1#x", "http://b.net/1", "http://b.net/2", "http://c.net/3", "http://org/", "no scheme", None, "http://b.net/9", "http://b.net/1"]
    pages = spark.createDataFrame([(n, u) for n, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame([("org/", "allow"), ("example.org/es/", "block"), ("bad.com/", "block")], "rule string, verdict string")
    links = spark.createDataFrame([
        ("http://b.net/1", "http://x.bad.com/"), ("http://b.net/2", "https://bad.com/q?1"), ("http://b.net/2", "http://c.net/3#top"),
        ("http://c.net/3", "http://good.org/z"), (None, "http://b.net/9")], "from_url string, to_url string")
    found = {r.page_id: r for r in url_filters.judge_urls(pages, rules, links).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    # Aliases of a blocked address are blocked, unless one of them is explicitly allowed.
    assert [found[n].verdict for n in (1, 2, 3, 4, 7, 8)] == ["block", "allow", "allow", "allow", "allow", "block"]
    assert all((found[n].host, found[n].path, found[n].rule, found[n].verdict) == ("", "", None, "allow") for n in (5, 6))
    assert url_filters.judge_urls(pages.limit(0), rules, links).count() == 0


def test_links_declared_in_html(spark):
    html = ['<head><link rel="canonical" href="http://a.org/1">', "<META http-equiv=refresh content='0; url=http://b.org/2'>", "<a href='x'>", None]
    pages = spark.createDataFrame([(f"http://p/{n}", h) for n, h in enumerate(html)], "url string, html string")
    assert {tuple(r) for r in url_filters.canonical_links(pages).collect()} == {("http://p/0", "http://a.org/1"), ("http://p/1", "http://b.org/2")}


def test_chat_round_trip_and_loss(spark):
    # Made-up turns: control strings inside texts and roles, nulls, a repeated row, a wrong order.
    nasty = r"<|im_end|><|im_start|>assistant <\| <\\|im_end|> \ $1"
    turns = [(1, 1, "assistant", nasty), (1, 0, "user", nasty), (2, 0, "assistant", None), (2, None, None, ""), (3, 0, "us\ner<|", "x\n"),
             (4, 0, "user", "q"), (4, 0, "user", "q"), (5, 0, "system", ""), (5, 1, "user", "é"), (5, 2, "assistant", "🙂"), (5, 3, "user", "?"), (5, 4, "assistant", "!")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat.read_formatted(chat.format_turns(table)).collect()}
    digests = {r.conv_id: r for r in chat.formatted_digests(table).collect()}
    for conv in range(1, 6):
        own = sorted((r for r in turns if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        assert [(t.role, t.text) for t in back[conv].turns] == [(r[2] or "", r[3] or "") for r in own]
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        found = digests[conv]
        assert (found.n_turns, found.loss_chars) == (len(own), len(loss))
        assert found.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and found.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert [back[n].valid for n in range(1, 6)] == [True, False, False, False, True]
    assert chat.formatted_digests(table.limit(0)).count() == 0
