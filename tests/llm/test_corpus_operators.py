"""The corpus operators against brute-force versions on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedledger.llm import archives, decontamination, minhash, suffixes, tokens
from feedledger.llm.components import connected_components
from feedledger.llm.embeddings import near_embeddings
from feedledger.llm.extraction import extract_articles, text_blocks
from feedledger.llm.minhash import near_duplicates
from feedledger.llm.mixing import mix_sources
from feedledger.llm.passages import remove_repeated_passages
from feedledger.llm.quality import score_quality
from feedledger.llm.toxicity import score_toxicity

DOC = "doc_id long, text string, lang string, source string, n_chars long"
#: A column that operators use themselves, and one of another type.
CLASHING = ", node string, score array<int>"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(count))


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    base, shared = words(rng, 150), words(rng, 120)
    texts: list[str | None] = [None, "", "  \n", "one", "one two", "ONE  two", "x" * 30_000, "ab " * 700]
    texts += [base] * 6 + [base.upper().replace("É", "é")]
    for edits in (1, 2, 4, 8, 16, 30):
        changed = base.split(" ")
        for at in rng.sample(range(150), edits):
            changed[at] = words(rng, 1)
        texts.append(" ".join(changed))
    texts += [f"{words(rng, 20)} {shared} {words(rng, 20)}" for _ in range(4)]
    return texts + [words(rng, 80) for _ in range(10)]


def documents(spark, texts, first=0):
    rows = [(first + i, t, "en", None if i % 5 == 0 else f"s{i % 5}", len(t or ""), "x", [i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC + CLASHING)


def smallest_reachable(ids, linked) -> dict:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {k: 100 for k in range(100, 130)} | {200: 200}
    assert {r["node"]: r["component"] for r in got} == want


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    texts = made_up_texts()
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    ids = range(len(texts))
    linked = [(a, b) for a in ids for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(ids, linked)
    got = near_duplicates(documents(spark, texts), size, percent).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got) == [
        (i, len(sets[i]), want[i], want[i] == i) for i in ids
    ]


def test_edited_copies_of_a_text_are_compared_with_their_original(spark, monkeypatch):
    rng = random.Random(3)
    base = words(rng, 150)
    texts = [base]
    for _ in range(60):  # each shares 80 % of its shingles with the original, but not with the other copies
        changed = base.split(" ")
        for at in rng.sample(range(5, 145), 3):
            changed[at] = words(rng, 1)
        texts.append(" ".join(changed))
    compared, confirmed = [], minhash._confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    got = near_duplicates(documents(spark, texts)).collect()
    assert {r["component_id"] for r in got} == {0}
    assert sum(compared) <= 3 * len(texts)


def test_only_tables_that_results_read_are_left(spark, monkeypatch, scratch):
    monkeypatch.setattr("feedledger.session.shared_folder", lambda _: scratch)
    docs = documents(spark, made_up_texts())
    groups, cut = near_duplicates(docs), remove_repeated_passages(docs)
    left = sorted(name.rsplit("-", 1)[0] for name in os.listdir(f"{scratch}/feedledger") if not name.startswith("."))
    assert left == ["cells", "grouped", "stretches"]
    assert groups.count() == cut.count() == docs.count()


def test_suffix_arrays_equal_sorted_suffixes():
    rng = np.random.default_rng(1)
    for count in (0, 1, 2, 7, 60, 300):
        for symbols in (1, 2, 3, 40):
            values = np.unique(np.append(rng.integers(1, symbols + 1, count), 0), return_inverse=True)[1]
            text = values.tolist()
            order = suffixes.suffix_array(values)
            assert order == sorted(range(len(text)), key=lambda k: text[k:])
            grams = Counter(tuple(text[k : k + 3]) for k in range(len(text) - 2))
            want = [len(text[k : k + 3]) == 3 and grams[tuple(text[k : k + 3])] > 1 for k in range(len(text))]
            assert suffixes.repeated_starts(values, 3).tolist() == want


@pytest.mark.parametrize("core_cells", [5_000, 1])
def test_removed_passages_equal_counted_windows(spark, monkeypatch, core_cells):
    monkeypatch.setattr("feedledger.llm.passages.CORE_CELLS", core_cells)
    texts, length = made_up_texts(), 400
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + length] for b in raw for k in range(len(b) - length + 1))
    want = []
    for i, b in enumerate(raw):
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        rest = bytes(x for x, g in zip(b, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((i, len(b), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()))
    got = remove_repeated_passages(documents(spark, texts)).drop("rest").collect()
    assert sorted(map(tuple, got)) == want and any(w[2] for w in want)


def test_leaks_are_found_with_edits_and_others_left_alone(spark):
    rng = random.Random(8)
    item = words(rng, 30)
    edited = item.replace(" ", "\n", 3).upper().replace("É", "é").replace("SS", "ß")
    for at in (10, 60):
        edited = edited[:at] + "#" + edited[at + 1 :]
    texts = [f"{words(rng, 50)} {item} {words(rng, 9)}", words(rng, 200), f"a {edited}", item[: len(item) // 2], None, ""]
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, " "), (10, item)], "item_id long, text string")
    got = decontamination.contaminated(documents(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 7), (0, 10), (2, 7), (2, 10)]
    assert {r["edits"] for r in got if r["doc_id"] == 0} == {0}


def test_mix_meets_targets_and_keeps_within_three_copies(spark):
    rng = random.Random(2)
    docs = documents(spark, [None, ""] + [words(rng, rng.randint(1, 90)) for _ in range(600)])
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert len(got) == 602 and sum(target.values()) == pytest.approx(sum(size.values()))
    # s1, s2, s3, s4, null weigh 1, 2, 3, 1, 2
    assert target["s3"] == pytest.approx(3 * target["s1"]) and target[None] == pytest.approx(target["s2"])
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)


def test_near_embeddings_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = [list(map(float, c + rng.normal(size=24) * s)) for c in centres for s in (0, 0, 0.1, 0.2, 0.3)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0], [float("inf")] * 24]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = [(a, b) for a in range(60) for b in range(a) if unit[a] @ unit[b] >= 0.95] + [(65, 66)]
    counts = Counter(x for pair in linked for x in pair)
    want = smallest_reachable(range(len(rows)), linked)
    got = near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")).collect()
    assert sorted(map(tuple, got)) == [(i, counts[i], want[i], want[i] == i) for i in range(len(rows))]


def test_articles_lose_menus_comments_and_site_furniture(spark):
    page = (
        '<html><head><title>t</title></head><body><nav><ul><li>Menu</li></ul></nav><div class="top">Our slogan</div>{}'
        '<div class="comments"><p>First!</p></div><footer>&copy; us</footer><script>if (a < b) "</p>"</script></body></html>'
    )
    bodies = [f"<div><p>Text&nbsp;{k} &amp; <b>more</b>\n here<p>Next {k}</div>" for k in range(8)]
    rows = [(k, "http://a.example/x", page.format(b), 0) for k, b in enumerate(bodies)]
    rows += [(8, None, None, 0), (9, "x", "", 0), (10, "http://b.example", page.format("<article><h1>Head</h1>a<br>b</article>"), 0)]
    got = {r["page_id"]: r["text"] for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, blocks int")).collect()}
    assert got == {k: f"Text {k} & more here\n\nNext {k}" for k in range(8)} | {8: "", 9: "", 10: "Head\n\na b"}


def articles(spark, pages) -> list[str]:
    rows = [(k, "http://a.example/x", html) for k, html in enumerate(pages)]
    return [r["text"] for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_articles_stay_whole_on_a_host_of_mostly_copies(spark, tag):
    page = '<body><script>track({})</script><div class="top">Our slogan</div><{}><h1>{}</h1><h2>{}</h2><p>{}</p></{}></body>'
    stories = [("Copied", "Part 0", "The same story")] * 1_000 + [(f"Title {k}", f"Part {k % 10}", f"Story {k}") for k in range(3_000)]
    got = articles(spark, [page.format(k, tag, *story, tag) for k, story in enumerate(stories)])
    assert got == ["\n\n".join(story) for story in stories]


def test_a_node_of_few_different_pages_is_no_furniture(spark):
    page = "<body><div><ul><li>Tea<li>Tea<li>Tea<li>Tea<li>Tea</ul><p>{}</p></div></body>"
    assert articles(spark, [page.format(k % 2) for k in range(10)]) == ["\n\n".join(["Tea"] * 5 + [str(k % 2)]) for k in range(10)]


@pytest.mark.parametrize("story", ["<article><p>The whole story</p></article>", "<main><p>The whole story</p></main>", "<div><p>The whole story</p></div>"])
@pytest.mark.parametrize(
    "wrapper",
    [
        'body class="overflow-hidden"',
        'body style="display:none"',
        'main aria-hidden="false"',
        'div aria-hidden="true"',
        'div class="overflow-hidden" title="display: none"',
        'div data-hidden="1" hidden=until-found',
        'div class="layout has-sidebar"',
        'div class="no-sidebar"',
        'div class="content-sidebar-wrap"',
        'form id="page"',
    ],
)
def test_elements_around_a_page_do_not_remove_it(wrapper, story):
    page = f'<{wrapper}><nav>Menu</nav>{story}<div class="sidebar"><article>Other</article></div></{wrapper.split()[0]}>'
    assert [text for _, _, text, _ in text_blocks(page)] == ["The whole story"]


def test_furniture_keeps_only_nested_articles():
    declared = '<div class="widget">Label<article>Story</article></div><form>Name</form><div class="right-sidebar">Links</div>'
    around = ("aside", 'div class="post-comments"', "div id=ad", "div hidden", 'div style="color:red;display:none"')
    apart = "".join(f"<{e}><article>No</article></{e.split()[0]}>" for e in around)
    assert [text for _, _, text, _ in text_blocks(declared + apart)] == ["Story"]


@pytest.mark.parametrize("sentence", ["A long story in a plain element. ", "これは長い物語です。"])
def test_teaser_cards_do_not_replace_a_story_outside_them(spark, sentence):
    story, cards = sentence * 9, "<article>Card 1</article><article>Card 2</article>"
    pages = [f"<div><h1>Head</h1><p>{story}</p></div>{cards}", f"<div>Slogan</div><article><p>{story}</p></article>"]
    assert articles(spark, pages) == [f"Head\n\n{story.strip()}\n\nCard 1\n\nCard 2", story.strip()]


@pytest.mark.parametrize(
    "page,wanted",
    [
        ("<p>{0} <button>Buy now</button> <select><option>One</select></p><label>Name</label>", "{0}"),
        ("<p>{0}<span class=ad>Cheap shoes</span> <a class='share-link' href=x>Share</a> end</p>", "{0} end"),
        ("<p>{0}</p><ol class=commentlist><li>First!</ol>", "{0}"),
        ("<div class='social-science'><h1>Title</h1><p>{0}</p></div>", "Title\n\n{0}"),
        ("<div class='page-widget'><h1>Title</h1><div class='text-widget'><p>{0}</p></div><div class=share>Share</div></div>", "Title\n\n{0}"),
        ("<div class=menu>" + "<a href=x>Some link text</a> " * 40 + "</div><p>{0}</p>", "{0}"),
        ("<header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header><p>{0}</p></div>", "Title\n\n{0}"),
        ("<p>{0} <span class=ad>never closed</p><p>More</p>", "{0}\n\nMore"),
    ],
)
def test_controls_adverts_and_declared_names(page, wanted):
    story = "A story of some length that says what happened, to whom, where and why it matters to all of us."
    assert "\n\n".join(text for _, _, text, _ in text_blocks(f"<body>{page.format(story)}</body>")) == wanted.format(story)


def test_archives_are_read_back_and_searched_by_url(spark):
    long = "é" * 80
    rows = [(5, "http://b.example/1?q=ü", long), (3, "http://a.example/", long), (4, None, "short"), (6, "http://a.example/", "short"), (7, "bad url\n", None)]
    captures = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    directory = archives.index_captures(captures)
    got = {r["page_id"]: r for r in archives.read_captures(directory).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 4: ("response", None), 6: ("response", None), 7: ("response", None)
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert sorted(r["page_id"] for r in archives.find_captures(directory, "http://a.example/")) == [3, 6]
    assert archives.find_captures(directory, "http://c.example/") == []


def test_many_blocks_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_CAPTURES", 10)
    pages = spark.createDataFrame([(k, f"http://h{k % 7}.org/{k}", f"<p>{k}</p>") for k in range(500)], "page_id long, url string, html string")
    read = archives.read_captures(archives.index_captures(archives.write_archives(pages)))
    tasks = read.select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["page_id"] for r in tasks) == list(range(500)) and len({r["task"] for r in tasks}) > 5


def test_counts_after_edits_equal_counts_of_whole_texts(spark):
    rng, ranks = random.Random(6), tokens.read_ranks()
    count = tokens._counter(ranks)
    rows, want = [], []
    for i, text in enumerate(made_up_texts()):
        edits, whole = [], text or ""
        for _ in range(3):
            start = rng.randint(0, len(whole))
            end, new = min(len(whole), start + rng.choice([0, 1, 700])), rng.choice(["", " ", "x", " new words"])
            edits.append((start, end, new))
            whole = whole[:start] + new + whole[end:]
        rows.append((i, text, edits if i % 7 else None))
        want.append((i, count([text or ""])[0], count([whole if i % 7 else text or ""])[0]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, new: string>>")
    got = tokens.apply_edits(tokens.count_tokens(docs, ranks), ranks)
    assert sorted(map(tuple, got.select("doc_id", "tokens_before", "n_tokens").collect())) == want


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        text, toxic, good = words(rng, 60), i % 4 == 0, i % 3 != 0
        if toxic:  # a made-up insult
            text = text.replace(" ", " grumbold ", 3)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "", None, 0, "x", [1]))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, "", None, 0, "x", [1]), (900, "", "", None, 0, "x", [1])], DOC + CLASHING)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, column in ((score_quality, 1), (score_toxicity, 2)):
        got = score(docs, known, F.col("doc_id") % 5 != 0).collect()
        assert len(got) == 402 and all(0 <= r["score"] <= 1 for r in got)
        held_out = [(r["score"] >= 0.3) == labels[r["doc_id"]][column] for r in got if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 5 == 0]
        assert sum(held_out) >= 0.95 * len(held_out)
        assert {r["score"] for r in score(docs, known.limit(0), F.lit(True)).collect()} == {0.0}


def test_operators_take_empty_tables(spark):
    docs = documents(spark, []).limit(0)
    for result in (near_duplicates(docs), remove_repeated_passages(docs), mix_sources(docs)):
        assert result.collect() == []


def test_pipeline_stages_return_documents(spark):
    texts = made_up_texts()
    docs = documents(spark, texts)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near duplicates"](spark, docs.union(docs), "")
    assert kept.columns == docs.columns
    # six copies of one text, its upper-case version and slight edits leave one row
    assert kept.where(F.col("text") == texts[8]).count() <= 1 and kept.count() == kept.select("doc_id").distinct().count()
    assert stages["repeated passages"](spark, kept, "").count() == kept.count()


def test_pipeline_cuts_a_shared_passage_of_sixty_short_words(spark):
    rng = random.Random(12)
    shared = " ".join("".join(rng.choice("abcde") for _ in range(4)) for _ in range(60))
    own = [words(rng, 90) for _ in range(3)]
    docs = documents(spark, [f"{own[0]} {shared} end", f"{shared} {own[1]}", own[2]])
    cut = dict(corpus_pipeline.STAGES)["repeated passages"](spark, docs, "")
    got = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert not any(shared[100:150] in text for text in got.values())
    assert got[0].startswith(own[0]) and got[1].endswith(own[1][5:]) and got[2] == own[2]


def test_pipeline_runs_all_stages_on_rows_without_ids_and_with_clashing_names(spark, scratch):
    rng = random.Random(21)
    item = "which of these rivers is the longest one that flows through more than four countries"
    texts = [words(rng, 90) for _ in range(30)]
    rude = [f"{words(rng, 40)} you stupid idiot {words(rng, 10)} vile scum" for _ in range(20)]
    copy, leak = words(rng, 80), f"{words(rng, 30)} {item} {words(rng, 30)}"
    rows = [(k, t) for k, t in enumerate([*texts, *rude, copy, copy, leak, None, ""])] + [(None, words(rng, 60)), (None, words(rng, 60))]
    # columns named like those that the operators add
    schema = "doc_id long, text string, lang string, source string, n_chars long, row int, score string, features int, row_key string"
    docs = spark.createDataFrame([(k, t, "en", f"s{i % 2}", len(t or ""), i, f"x{i}", i, f"k{i}") for i, (k, t) in enumerate(rows)], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(30 <= k < 50)) for k in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), docs
    for name in list(stages)[:-1]:
        kept = stages[name](spark, kept, scratch)
        assert kept.columns == docs.columns
    got = {(r["row"], r["row_key"], r["score"]) for r in kept.collect()}
    assert all((f"k{i}", f"x{i}") == (key, score) for i, key, score in got)
    left = {i for i, _, _ in got}
    assert left >= set(range(30)) | {50, 55, 56} and not left & {51, 52} and len(left & set(range(30, 50))) <= 2
    mixed = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert mixed and mixed <= {rows[i][0] for i in left}
