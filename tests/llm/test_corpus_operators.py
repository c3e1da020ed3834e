"""Corpus operators on small made-up rows, against plain Python or a round trip."""

from __future__ import annotations

import random
import re

import pytest

from bytetally.llm import (decontamination, main_text, near_duplicates, rule_statistics, secret_scan, sharding,
                           url_rules, warc)

WORDS = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "ir", "os", "um")]


def _text(seed, length=120):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, null and empty texts, and a clashing column."""
    near = _text(1).split()
    near[60] = "changed"
    rows = [(5, _text(1)), (3, _text(1)), (4, " ".join(near)), (8, _text(2)), (9, None), (10, ""), (9, None), (None, _text(3))]
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, shard string")


def test_near_duplicates_form_groups(docs):
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 85, 3).collect()}
    assert found == {(5, 3, False), (3, 3, True), (4, 3, False), (8, 8, True), (9, 9, True), (10, 10, True), (None, None, True)}


def _lowest_ids(texts, percent):
    """The first place in each text's group, from all pairs."""
    sets = [{tuple(t.split()[i:i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    lowest = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and lowest[a] != lowest[b]:
                old, new = max(lowest[a], lowest[b]), min(lowest[a], lowest[b])
                lowest = [new if x == old else x for x in lowest]
    return lowest


def test_copies_shortened_twice_stay_in_their_group(spark, monkeypatch):
    """The shortest is close enough to the middle one only, which leaves the list with the longest."""
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 1)
    texts = []
    for group in range(60):
        words = _text(group, 202).split()
        texts += [" ".join(words[:length]) for length in (202, 200, 198, 163, 133)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows, 80, 3).collect()}
    assert found == dict(enumerate(_lowest_ids(texts, 80)))


def test_long_lists_lose_no_link(spark, monkeypatch):
    """Groups around the threshold, all compared in small blocks, against all pairs."""
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4000)
    rng, texts = random.Random(5), []
    for group in range(3):
        for _ in range(25):
            words = _text(group, 150).split()
            for place in rng.sample(range(150), rng.randint(1, 7)):
                words[place] = rng.choice(WORDS) + "x"
            texts.append(" ".join(words))
    lowest = _lowest_ids(texts, 85)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows, 85, 3).collect()}
    assert 3 < len(set(lowest)) < len(texts)
    assert found == dict(enumerate(lowest))


def test_no_documents(docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_shards_are_gapless(docs):
    rows = docs.selectExpr("doc_id", "doc_id AS key", "coalesce(octet_length(text), 0) + 8 AS size", "shard")
    placed = sharding.assign_shards(rows, 3).collect()
    slots = {}
    for row in placed:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(placed) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_words_match_brute_force():
    text = "a b c d a b c\nx\nx\n"
    counts = dict(zip(rule_statistics.COUNTS, rule_statistics.text_counts(text)))
    assert (counts["n_words"], counts["n_repeat_words"], counts["n_dup_lines"]) == (9, 6, 1)
    assert set(rule_statistics.text_counts(None)) == {0}


def test_secrets_are_found_and_masked(spark):
    # The credentials are made up for this test.
    texts = ["é password = hunter22x then", "key AKIA" + "ABCD1234" * 2, "plain words", None, "token=abc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan_secrets(rows)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans == {0: [("assign", 2, 22)], 1: [("access", 4, 24)], 2: [], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(found).collect()}
    assert masked[0] == "é [secret] then" and masked[2] == "plain words" and masked[3] is None


def test_random_keys_are_found_among_few_words(spark):
    # The keys are drawn at random for this test.
    rng = random.Random(3)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) for _ in range(50)]
    rows = spark.createDataFrame([(f"see {key} and internationalization",) for key in keys], "text string")
    found = [[(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan_secrets(rows).collect()]
    assert found.count([("random", 4, 44)]) >= 47 and all(len(spans) < 2 for spans in found)


def test_benchmark_item_with_other_numbers(spark):
    item = "Yesterday the farmer Anton sold 12 apples and then Anton bought 7 pears at the old market"
    texts = [item.replace("Anton", "Bruno").replace("12", "31"), item.replace("Anton", "Bruno", 1), "nothing here", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    leaks = {r.doc_id: [(x.item_id, x.changed_slots) for x in r.leaks] for r in decontamination.with_leaks(rows, items).collect()}
    assert leaks == {0: [(7, 2)], 1: [], 2: [], 3: []}


@pytest.mark.parametrize("item, text, changed", [
    ("Yesterday the farmer Anton sold 12 apples and then Anton bought 7 pears", str.lower, 0),
    ("Yesterday the farmer Anton sold 12 apples and then Anton bought 7 pears", str.upper, 0),
    ("What is the capital of France?", "Question 12 {}".format, 0),
    ("Tom has 3 red apples. Tom buys 4 more apples.", lambda x: x.replace("Tom", "Ann"), 1)])
def test_benchmark_item_with_other_capitals_or_names(item, text, changed):
    leaks = decontamination.Benchmark([(7, item), (8, "Who is Tom?")]).leaks(text(item))
    assert [(x["item_id"], x["changed_slots"]) for x in leaks] == [(7, changed)]


def test_benchmark_item_with_a_changed_word_or_quoted_in_part():
    words = random.Random(4).sample(WORDS, 59)
    benchmark = decontamination.Benchmark([(1, " ".join(words[:20])), (2, " ".join(words)), (3, "what is the capital of France")])
    found = lambda text: [x["item_id"] for x in benchmark.leaks(" ".join(text))]
    assert found([*words[:10], "changed", *words[11:20]]) == [1]
    assert found(["Before", *words[19:], "after"]) == [2]
    assert found(words[30:50]) == found("what is the capital of the world".split()) == []


def test_archives_round_trip(spark, tmp_path):
    html = "<p>" + "word " * 40
    rows = [(2, "http://a.b/c d", html), (1, None, html), (3, "u\r\nv", ""), (4, "x", None)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_records(index).collect()}
    assert found == {1: ("response", None, 203), 2: ("revisit", 1, 203), 3: ("response", None, 0), 4: ("response", None, 0)}


def test_article_without_surroundings():
    html = ("<body><header>Site</header><nav><a href=x>Menu</a></nav><div class='post-12'><h1>Title</h1><p>One <b>t</b>wo &amp; "
            "three<p>four</p><ul class='comments'><li>Nice!</li></ul></div><footer>End</footer>")
    assert main_text.extract(html, None) == "Title One two & three four"
    assert main_text.extract(None, None) == ""


@pytest.mark.parametrize("aside", [
    "<aside><div>ad</div>more</aside>", "<nav><ul><li>Menu<li>Home</ul><div><p>x</div></nav>",
    "<div class=ad><section><div>ad</div></section>ad</div>", "<p class=ad><span>ad</span> ad<p>"])
def test_text_goes_on_after_an_aside_with_elements(aside):
    html = f"<body><div><article><p>start</p>{aside}rest</article></div><div>Other</div></body>"
    assert main_text.extract(html, "/body/div/article") == "start rest"


def test_title_lead_and_caption_belong_to_the_text():
    body = "<div class=body>" + "<p>word</p>" * 40 + "<figure><img src=x><figcaption>Caption</figcaption></figure></div>"
    links = "<div><a href=x>Home</a> | <a href=y>News</a></div>"
    html = f"<body>{links}<div class=story><h1><a href=z>Title</a></h1><p>lead</p>{body}</div></body>"
    assert main_text.extract(html, None) == "Title lead " + "word " * 40 + "Caption"
    page = main_text.parse_page(html)
    assert page.path(main_text.best_container(page)) == "/body/div.story"
    assert main_text.extract("<main><article>one two three four</article><article>five</article></main>", None) == "one two three four five"


@pytest.mark.parametrize("html, expected", [
    ("<div class='content-sidebar-wrap'><article><p>one two</article><div class=sidebar>Menu</div></div>", "one two"),
    ("<div class='site has-sidebar'><div><p>one two three</div><div id=sidebar>Menu</div></div>", "one two three"),
    ("<article><div class='entry-header'><h1>Title</h1></div><p>one</article>", "Title one"),
    ("<article><p>one<p class='share-price'>two<p class=share>Tell a friend</article>", "one two"),
    ("<form><main><p>one</main><input></form><footer>End</footer>", "one"),
    ("<article><p>one</article><div id=comments><article class='comment-body'><p>" + "Nice! " * 99 + "</article></div>", "one"),
    ("<div>" * 20_000 + "<p>deep", "deep"), ("<div><p>" * 20_000 + "deep", "deep"), ("<ul><li>" * 10_000 + "</b>deep", "deep")],
    ids=range(9))
def test_articles_in_odd_surroundings(html, expected):
    assert main_text.extract(html, None) == expected


def test_few_bad_urls_and_common_tokens_make_rules(spark):
    """10 bad URLs of a host among 6,000, and 10 that only a common word tells from good ones."""
    urls = ([("http://spam.test/en/a", 1)] * 10 + [("http://shop.test/en/a", 1)] * 10 + [("http://shop.test/fr/a", 0)] * 10
            + [("http://good.test/en/a", 0)] * 5970)
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad int"))
    judged = url_rules.judge_urls(spark.createDataFrame(sorted({(u,) for u, _ in urls}), "url string"), {}, rules)
    assert {r.url for r in judged.collect() if r.verdict == "block"} == {"http://spam.test/en/a", "http://shop.test/en/a"}


def test_long_slugs_make_rules_in_bounded_time(spark):
    """Slugs of 30 words: of bad pages only, with a word changed in each, and of good and bad pages alike."""
    words = random.Random(6).sample(WORDS, 60)
    slug, mixed = "-".join(words[:30]), "-".join(words[30:])
    urls = [(f"http://a.test/{slug}/{i}", 1) for i in range(10)] + [(f"http://b.test/{mixed}/{i}", i % 2) for i in range(20)]
    urls += [(f"http://c.test/{slug.replace(words[i], 'changed')}", 1) for i in range(10)] + [("http://good.test/x", 0)] * 50
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad int"))
    asked = [f"http://new.test/{words[3]}", "http://new.test/x", f"http://b.test/{mixed}/99", None]
    rows = spark.createDataFrame([(u, True, "x") for u in asked], "url string, bad boolean, tokens string")
    judged = url_rules.judge_urls(rows, {}, rules)
    assert judged.columns == ["url", "bad", "tokens", "host", "path", "rule", "verdict"]
    assert {r.url: r.verdict for r in judged.collect()} == dict(zip(asked, ["block", "allow", "allow", "allow"]))


def test_no_labelled_urls(spark):
    assert url_rules.mine_rules(spark.createDataFrame([(None, 1), ("x", None)], "url string, bad int")).count() == 0


def test_combinations_that_only_foretell_together(spark):
    urls = [("http://h.test/red/car", 1)] * 9 + [("http://h.test/red/bus", 0)] * 9 + [("http://h.test/blue/car", 0)] * 9
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad int"))
    assert [sorted(map(tuple, r["items"])) for r in rules.collect()] == [[("car",), ("red",)]]


def test_fixed_url_rules(spark):
    urls = ["http://WWW.a.com/en/x?q", "https://a.com/", "no scheme", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    mined = spark.createDataFrame([], "items array<array<string>>, confidence double, key array<string>")
    judged = {r.url: (r.host, r.path, r.rule, r.verdict)
              for r in url_rules.judge_urls(rows, {"com/": "allow", "a.com/en/": "block"}, mined).collect()}
    assert judged == {urls[0]: ("www.a.com", "/en/x", "a.com/en/", "block"), urls[1]: ("a.com", "/", "com/", "allow"),
                      urls[2]: ("", "", None, "allow"), None: ("", "", None, "allow")}


@pytest.mark.parametrize("text", ["a  b", "it's  we'll\n\n x ", "", " ", "é ñ　z 12ab"])
def test_pieces_join_to_the_text(text):
    from bytetally.llm.pieces import split_pieces

    assert "".join(p[0] if isinstance(p, tuple) else " " + p for p in split_pieces(text)) == text
    assert re.sub(r"\s", "", text) == re.sub(r"\s", "", "".join(p[0] if isinstance(p, tuple) else p for p in split_pieces(text)))


def test_words_are_cut_from_the_marks_after_them():
    from bytetally.llm.pieces import split_words

    assert split_words("The end, the end.\nIt's a.b  c") == ["The", " end", ",", " the", " end", ".", "\nIt's", " a.b", "  c"]


def test_token_ids_of_pieces_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    from bytetally.llm import corpus_jobs, pieces, token_files

    content = corpus_jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    draw = random.Random(5)
    signs = " \n\n  \t\r\x0b\x1c\x85\u3000''.,!?)(-_`~@[]19²½Ⅷabst'édÉ×ªжλ中́😀\0<|>"
    texts = ["".join(draw.choices(signs, k=draw.randrange(24))) for _ in range(5000)]  # made up for the test
    found = token_files._piece_ids(content).look_up(map(pieces.split_words, texts))
    assert [ids.tolist() for ids, _ in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_sets_are_compared_without_python_workers(spark):
    from bytetally.llm.near_duplicates import _similarities

    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [2, 3, 4, 5, 6])], "node long, hashes array<long>")
    pairs = spark.createDataFrame([(2, 1)], "high long, low long")
    found = _similarities(pairs, sets, sets, 0.5)
    assert [tuple(row) for row in found.collect()] == [(2, 1, 3, 6)]
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()
