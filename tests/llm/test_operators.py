"""The corpus operators on small rows, against plain Python versions of what they promise.

All texts, addresses and links below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from salesmatch.llm import (
    decontaminate,
    html_text,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_spans,
    url_filter,
)
from salesmatch.llm.components import connected_components

WORDS = [a + b for a in "ka lo mi nu re so ta vi".split() for b in "ban dor fel gim hup".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < 0.6 else rng.choice(["the", "of", "and", "to"]) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, a shared passage, repeats, odd and empty texts."""
    long, passage = prose(1, 300), prose(2, 40)
    near = long.split()
    near[150] = "changed"
    rows = [(1, long), (2, long), (3, " ".join(near)), (4, prose(3, 80) + "\n" + passage), (5, passage + " " + prose(4, 90))]
    rows += [(6, None), (7, ""), (8, "one two"), (9, "One  two\t"), (10, "same line here\n" * 60), (11, "é" * 150), (12, prose(5, 5000))]
    return rows


@pytest.fixture()
def docs(spark):
    schema = "doc_id long, text string, source string, score string, component_id string"
    return spark.createDataFrame([(i, t, "ab"[i % 2], "x", None) for i, t in texts()], schema)


def test_components_are_named_by_their_smallest_node(spark):
    links = [(5, 4), (4, 3), (9, 8), (3, 5), (7, 7), (8, 9), (20, 3), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(3, 3), (4, 3), (5, 3), (20, 3), (8, 8), (9, 8)}


def shingle_groups(rows: list[tuple[int, str | None]]) -> tuple[dict[int, set], dict[int, int]]:
    """Shingle set and smallest reachable id per text, from all pairs."""
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    near = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


def test_near_duplicates_equal_all_pairs(docs):
    sets, group = shingle_groups(texts())
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_broadcast_nothing(docs):
    """Tables that grow with the corpus stay off the driver, also where they look small."""
    found = near_duplicates.near_duplicates(docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_large_families_equal_all_pairs(spark, monkeypatch):
    """Near copies, a chain whose ends differ, and texts that share too little, all in one family of many blocks."""
    base, other = prose(20, 200).split(), prose(21, 200).split()
    rows = [(i, " ".join([*base[:i], f"edit{i}", *base[i:]])) for i in range(30)]
    rows += [(40 + i, " ".join(base[: 200 - 8 * i] + other[: 8 * i])) for i in range(1, 20)]
    rows += [(70 + i, " ".join(base[:110] + prose(30 + i, 60).split())) for i in range(12)]
    monkeypatch.setattr(near_duplicates, "COMMON", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 5)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    _, group = shingle_groups(rows)
    assert len(set(group.values())) > 10
    assert {r.doc_id: r.component_id for r in found} == group


def test_texts_of_different_groups_meet_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    rows = [(1, i, 100 if i < 10 else 200 if i < 17 else i, 1) for i in range(25)] + [(2, 30, 30, 1), (2, 31, 31, 1)]
    texts = spark.createDataFrame(rows, "component long, doc_id long, group long, n_bytes long")
    cells = {}
    for r in near_duplicates._block_pairs(texts).collect():
        cells.setdefault(r.cell, []).append(r)
    met = Counter()
    for cell, members in cells.items():
        for a in members:
            met.update((a.doc_id, b.doc_id) for b in members if a.doc_id < b.doc_id and (cell.i == cell.j or a.side != b.side))
    apart = {(a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and a[2] != b[2]}
    assert {pair: met[pair] for pair in apart} == dict.fromkeys(apart, 1)
    assert not {(a, b) for a, b in met if b < 10}


def test_common_hashes_link_like_rare_ones(spark, monkeypatch):
    rows = [(i, prose(7, 120) + f" end{i}") for i in range(12)] + [(50, prose(8, 100))]
    monkeypatch.setattr(near_duplicates, "COMMON", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.kept} == {0, 50}


def test_suffix_array_sorts_all_suffixes():
    import numpy as np

    rng = random.Random(3)
    for _ in range(50):
        text = np.array([rng.randrange(1, 4) for _ in range(30)] + [0], np.uint8)
        own = text.tobytes()
        assert repeated_spans.suffix_array(text, 40).tolist() == sorted(range(31), key=lambda i: own[i:])


def test_repeated_passages_equal_a_scan_of_all_windows(docs):
    seen, want = set(), {}
    for i, t in texts():
        own = (t or "").encode()
        gone = [False] * len(own)
        for a in range(len(own) - 99):
            window = own[a : a + 100]
            if window in seen:
                gone[a : a + 100] = [True] * 100
            seen.add(window)
        want[i] = (len(own), sum(gone), bytes(b for b, g in zip(own, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_spans.remove_repeats(docs).collect()}
    assert found == want


def test_a_passage_in_many_documents_makes_no_large_group(spark, monkeypatch):
    passage = prose(70, 60)
    rows = [(i, f"{prose(400 + i, 30)} {passage} {prose(800 + i, 30)}") for i in range(60)] + [(None, passage), (3, passage * 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    removed = lambda: sorted(map(str, repeated_spans.remove_repeats(frame).collect()))
    whole, groups, split = removed(), [], repeated_spans.split_groups
    monkeypatch.setattr(repeated_spans, "MOST_RUNS", 8)
    monkeypatch.setattr(repeated_spans, "block_count", lambda *_: 3)
    monkeypatch.setattr(repeated_spans, "split_groups", lambda *a: groups.append(split(*a)) or groups[-1])
    assert removed() == whole
    sizes = groups[0].where("run is not null").select("value", "run").distinct().groupBy("value").count()
    assert max(r["count"] for r in sizes.collect()) <= 8


def test_texts_that_share_only_a_phrase_are_not_compared(spark, monkeypatch):
    rows = [(i, f"{prose(400 + i, 30)} in the early hours of the morning {prose(800 + i, 30)}") for i in range(40)]
    compared, split = [], repeated_spans.split_groups
    monkeypatch.setattr(repeated_spans, "split_groups", lambda runs, *a: compared.append(runs.count()) or split(runs, *a))
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert compared == [0] and not any(r.n_removed for r in found)


def test_near_duplicate_rounds_read_the_corpus_twice(spark, monkeypatch):
    """Once for the sketches and once for the texts of the families, also when a family needs a second round."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    read, rounds, pairs = spark.sparkContext.accumulator(0), [], near_duplicates._block_pairs
    monkeypatch.setattr(near_duplicates, "_block_pairs", lambda texts: rounds.append(1) or pairs(texts))

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, f"{prose(70, 60)} {prose(400 + i, 4)}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 40
    assert rounds and read.value == 2 * len(rows)


def test_rule_counts_and_verdicts(docs):
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, t in texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if x.split()]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
    assert rows[1].kept and not rows[6].kept and not rows[10].kept


def test_function_words_judge_only_languages_they_belong_to(spark):
    letters = str.maketrans("abdefghiklmnoprstuv", "абдефгхиклмнопрстув")
    text = " ".join(w for w in prose(21, 300).split() if len(w) > 3)
    rows = [(1, text.translate(letters), "ru"), (2, text, "pl"), (3, text, None), (4, text, "en"), (5, text, "de-AT"), (6, prose(22, 200), "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality_rules.judge_quality(frame, rules=quality_rules.default_rules(frame["lang"])).collect()
    assert {r.doc_id: r.kept for r in judged} == {1: True, 2: True, 3: True, 4: False, 5: False, 6: True}
    assert all(r.kept for r in quality_rules.judge_quality(frame.drop("lang")).collect())


def test_urls_get_the_longest_rule(spark):
    urls = ["http://www.example.com/en/1?x", "https://a.EXAMPLE.com/en/2", "http://b.com/", "http://b.com", "http://x.net/es/1", "http://notexample.com.org/en/", None, "no scheme", "http://x.net/es"]
    rows = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(rows, url_filter.rule_table(spark, url_filter.PAGE_RULES)).collect()}
    want = [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), None, ("net/es/", "block")]
    assert found == {u: w or (None, "allow") for u, w in zip(urls, want + [None] * 4)}


def test_url_verdicts_equal_trying_every_rule(spark):
    rules = [*url_filter.PAGE_RULES, ("a.com", "/en/x", "block"), ("com", "/en/", "block"), ("b.a.com", "/", "allow")]
    hosts = ["com", "a.com", "b.a.com", "xa.com", "Example.COM", "www.example.com", "c.www.example.com", "x.net", "net", "com.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/x", "/en/xy/z", "/EN/", "/es/1?/fr/", "/fr/#a", "?/en/", "//en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]

    def verdict(url: str) -> tuple[str | None, str]:
        host, path = re.fullmatch(r"http://([^/?#]*)([^?#]*).*", url).groups()
        fits = [r for r in rules if f".{host.lower()}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=None)
        return (best[0] + best[1], best[2]) if best else (None, "allow")

    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(rows, url_filter.rule_table(spark, rules)).collect()}
    assert found == {u: verdict(u) for u in urls}


def test_benchmark_items_equal_trying_every_place():
    """Items with random edits, in texts of the same words; the plain version measures every part of every text."""
    rng = random.Random(5)
    items = [(n, prose(40 + n, 12 + 4 * n).encode().split()) for n in range(6)]
    finder = decontaminate.ItemFinder(items, edit_share=0.15, recall=0.99)
    hits = 0
    for trial in range(60):
        words = list(items[trial % 6][1])
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [rng.choice(WORDS).encode()] * rng.randrange(2)
        text = prose(200 + trial, 15).encode().split() + words + prose(300 + trial, 15).encode().split()
        want = {}
        for number, item in items:
            row = [0] * (len(text) + 1)
            for i, x in enumerate(item, 1):
                above, row = row, [i]
                for j, y in enumerate(text, 1):
                    row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
            if min(row) <= int(0.15 * len(item)):
                want[number] = min(row)
        assert {n: edits for n, _, _, edits in finder.find(b" ".join(text))} == want
        hits += len(want)
    assert 10 < hits < 60


def test_benchmark_items_are_found_with_small_edits(spark):
    item = prose(11, 40)
    edited = item.split()
    edited[10] = "other"
    del edited[25]
    rows = [(1, prose(12, 50) + " " + item.upper()), (2, prose(13, 9) + " " + " ".join(edited)), (3, prose(14, 400)), (4, None), (5, item[:80])]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.edits == 0) for r in found} == {(1, 7, True), (2, 7, False)}


def test_benchmark_items_may_gain_or_lose_all_allowed_words():
    for size, edits in ((8, 1), (13, 1), (16, 2), (40, 6)):
        item = [f"w{i}".encode() for i in range(size)]
        finder = decontaminate.ItemFinder([(7, item)], edit_share=0.15, recall=0.99)
        places = [size * (i + 1) // (edits + 2) for i in range(edits + 1)]
        for n in (edits, edits + 1):
            shorter = [w for i, w in enumerate(item) if i not in places[:n]]
            longer = [x for i, w in enumerate(item) for x in ([b"new", w] if i in places[:n] else [w])]
            for words in (shorter, longer):
                found = finder.find(b" ".join([b"before"] * 20 + words + [b"after"] * 20))
                assert found == ([(7, 20, size, n)] if n == edits else [])


def test_license_labels(spark):
    rows = [(1, "x. Released under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "the mit and license")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(found[i].n_base, found[i].base_labels, found[i].labels) for i in (1, 2, 3, 4)] == [(1, "mit", "mit"), (0, "", "cc-by-nc"), (0, "", ""), (0, "", "")]
    assert found[1].first_word == 4 and found[3].first_word is None


def test_classifier_ranks_unseen_documents(spark):
    good = [(i, prose(100 + i, 60)) for i in range(60)]
    bad = [(100 + i, prose(300 + i, 60).replace(" ", "*** ")) for i in range(30)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    model = quality_classifier.train(frame(good[:40] + bad[:20]), frame(good[:40]), prior=0.66)
    scored = {r.doc_id: r.score for r in quality_classifier.score_quality(frame(good[40:] + bad[20:] + [(999, None)]), model).collect()}
    assert min(scored[i] for i, _ in good[40:]) > max(scored[i] for i, _ in bad[20:])
    assert 0 <= scored[999] <= 1


def test_language_model_counts_and_prefers_known_order(docs):
    from pyspark.sql import functions as F

    found = {r.doc_id: r for r in language_model.score_texts(docs, F.when(F.col("doc_id") == 2, 0).when(F.col("doc_id") < 5, 1).otherwise(2)).collect()}
    tokens = Counter(w for i, t in texts() if i != 2 for w in [*(t or "").encode().lower().split(), None])
    assert {r.train_tokens for r in found.values()} == {sum(tokens.values())}
    assert found[2].held_out and found[2].n_known == found[2].n_tokens == 301
    assert found[2].score > found[2].base_score and found[6].n_tokens == 1
    for i, t in texts():
        own = [*(t or "").encode().lower().split(), None]
        plain = sum(math.log10((tokens[w] + 0.1) / (sum(tokens.values()) + 0.1 * (len(tokens) + 1))) for w in own)
        assert found[i].base_score == pytest.approx(plain, rel=1e-9)


def test_page_text(spark):
    page = "<title>t</title><nav>menu</nav><article><h1>A &amp; b</h1><p><b>one<br>two<p>three<script>var x='</p>'</script></article><footer>f</footer>"
    open_page = "<div>Home page</div><div>{}</div><div>Contact us</div>"
    rows = [(1, "http://a/1", page), (2, "http://b/1", open_page.format("first")), (3, "http://b/2", open_page.format("second")), (4, None, None)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "A & b\none two\nthree", 2: "first", 3: "second", 4: ""}


def test_pages_with_an_article_are_differenced_too(spark):
    # Made-up pages: a headline outside the article, the site's slogan, and a paragraph that both articles quote.
    page = "<div>Our slogan</div><h1>{0}</h1><article><p>quoted</p><p>text of {0}</p></article><div>Call us</div>"
    rows = [(i, f"http://{host}/{i}", page.format(name)) for i, host, name in ((1, "a", "one"), (2, "a", "two"), (3, "b", "three"))]
    found = html_text.extract_text(spark.createDataFrame(rows + rows[:1], "page_id int, url string, html string")).collect()
    one = (1, "one\nquoted\ntext of one", 3)
    assert sorted((r.page_id, r.text, r.n_shared) for r in found) == [one, one, (2, "two\nquoted\ntext of two", 3), (3, "quoted\ntext of three", 0)]


def test_page_texts_equal_a_scan_of_all_neighbours(spark, no_broadcasts):
    rng = random.Random(10)
    rows = []
    for i in range(1500):  # made-up pages of few different lines, more than one window holds
        lines = [f"<p>{rng.choice('abcdefgh')}</p>" for _ in range(rng.randrange(1, 9))] + [f"<p>page {i}</p>"]
        cut = rng.randrange(len(lines))
        rows.append((i, f"http://h{rng.choice([0, 0, 0, rng.randrange(1, 300)])}/{i:04}", "".join(lines[:cut]) + rng.choice(["<div>{}</div>", "<article>{}</article>"]).format("".join(lines[cut:]))))
    expected, ordered = {}, sorted(rows, key=lambda r: (r[1].split("/")[2], r[1]))
    for at, (i, url, html) in enumerate(ordered):
        near = [r for r in ordered[max(at - 1, 0) : at] + ordered[at + 1 : at + 2] if r[1].split("/")[2] == url.split("/")[2]]
        lines, other = html_text.page_lines(html), [t for t, _ in html_text.page_lines(near[0][2])] if near else []
        shared = html_text.common_lines([t for t, _ in lines], other)
        alone = not near and any(main for _, main in lines)
        expected[i] = ("\n".join(t for n, (t, main) in enumerate(lines) if main or not (alone or n in shared)), len(shared))
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5))
    assert {r.page_id: (r.text, r.n_shared) for r in found.collect()} == expected


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(11)
    for size in [12] * 200 + [600] * 2:
        own, other = ([rng.randrange(4) for _ in range(rng.randrange(size))] for _ in range(2))
        longest = [0] * (len(other) + 1)
        for x in own:
            before = longest[:]
            for j, y in enumerate(other):
                longest[j + 1] = before[j] + 1 if x == y else max(before[j + 1], longest[j])
        shared = html_text.common_lines(own, other)
        left = iter(other)
        assert len(shared) == longest[-1] and all(own[i] in left for i in sorted(shared))


def test_class_names_never_remove_the_article():
    text = "<p>text</p>"
    for name in ("content has-sidebar", "no-sidebar", "content-sidebar-wrap", "sidebar", "page social"):
        assert html_text.page_blocks(f"<div class='{name}'><div>{text}</div></div>")[1] == ([] if name in ("sidebar", "page social") else ["text"])
        assert html_text.page_blocks(f"<div class='{name}'><article>{text}</article></div>")[0] == ["text"]
        assert html_text.page_blocks(f"<article class='{name}' id='comments'>{text}</article>")[0] == ["text"]
    page = "<main><div class='widget'>lead<article>{}<div class='ad'>buy</div><ol class='comments'><article>me too</article></ol></article></div><p>a <i class='ad'>b</i> c</main>"
    assert html_text.page_blocks(page.format(text)) == (["lead", "text", "a c"], [])


def test_comments_go_wherever_they_stand():
    comments = "<ol class='comment-list'><li class='comment'><article class='comment-body'><p>me too</p></article></li></ol>"
    post = "<div class='content has-sidebar'><article><p>text</p>{}</article></div>"
    assert html_text.page_blocks(post.format(comments)) == (["text"], [])
    assert html_text.page_blocks(post.format("") + f"<div id='comments'>{comments}</div>") == (["text"], [])
    assert html_text.page_blocks(f"<div class='widget'><article>text</article></div>{comments}") == (["text"], [])


def test_license_phrases_equal_a_scan_of_all_places(spark):
    rng = random.Random(4)
    words = "MIT mit license License. apache general public x, 9 über".split()
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(40)))) for i in range(200)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(k, label) for phrase, label in licenses.PHRASES for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_a_run_of_words_covers_one_place_of_a_template(spark):
    template = [("twice", "one two three four five one two three four six")]
    rows = [(1, "one two three four"), (2, "one two three four five one two three four six"), (3, "x one two three four y one two three four six")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.labels, round(r.score, 2)) for r in licenses.scan_licenses(frame, templates=template).collect()}
    assert found == {1: ("", 0.0), 2: ("twice", 1.0), 3: ("twice", 0.9)}


def test_whole_passes_take_every_document_once(spark):
    rng = random.Random(5)
    for n in (21, 30):
        rows = [(i, f"s{i % n}", rng.randrange(1, 900)) for i in range(40 * n)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
        mixed = mixing.mix_sources(docs, docs["n"], ["doc_id"], target_entropy=0.0).collect()
        assert sorted(r.doc_id for r in mixed) == list(range(40 * n))


def test_mix_meets_the_target(spark):
    rows = [(i, "big" if i % 10 else "small", 100) for i in range(2000)] + [(5000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mixing.mix_sources(docs, docs["n"], ["doc_id", "source"], target_entropy=0.9).groupBy("source").sum("n_tokens").collect()
    tokens = {r[0]: r[1] for r in mixed}
    share = tokens["small"] / (tokens["small"] + tokens["big"])
    assert abs(share - 0.316) < 0.01  # the share at which two sources have 0.9 of the largest entropy
    assert abs(tokens["small"] + tokens["big"] - 200_000) <= 200
