"""Filter audits, fill-in-the-middle texts and personal data against plain versions.

All texts, names, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pytest

from feedledger.llm import queries
from feedledger.llm.infilling import fill_in_middle, restored
from feedledger.llm.interactions import audit_filters, potentials, removal_game
from feedledger.llm.personal import (
    KINDS,
    Example,
    Likelihood,
    Model,
    example,
    find_personal_data,
    fit,
    passes_luhn,
    personal_spans,
    rule_spans,
)

DOCUMENT = "doc_id long, text string, lang string, n int, part array<int>, output double"
TEXTS = [
    None, "", " \n ", "one", "  one two\tthree \v four\f", "held <S> already", "é𝒳 " * 400, "AB CD " * 80 + "#",
    "one two three " * 50, "one two three " * 50, "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 5, "word" * 40_000,
    "Call me & write " * 40, "one", " ".join(f"w{k}" for k in range(130)), " ".join(f"w{k}" for k in range(130)),
]


def documents(spark, texts=TEXTS, extra=()):
    rows = [(k, t, (None, "en", "fr")[k % 3], 1, [k], 0.5) for k, t in enumerate(texts * 3)]
    return spark.createDataFrame([*rows, *extra], DOCUMENT)


def test_infilled_texts_equal_a_plain_version(spark):
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    made = restored(fill_in_middle(documents(spark))).collect()
    forms = set()
    for row in made:
        text = (TEXTS * 3)[row["doc_id"]] or ""
        units = unit.findall(text)
        digest = hashlib.sha256(f"42:{row['doc_id']}".encode()).hexdigest()
        one, two, three, four = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        form, output, lengths = "plain", text, (None, None)
        if text and "<S>" not in text and three % 100 < 50:
            low, high = sorted(x % (len(units) + 1) for x in (one, two))
            prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
            form = "spm" if four % 100 < 80 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            lengths = len(prefix), len(middle)
        forms.add(form)
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (len(units), form, *lengths)
        assert row["output"] == output and row["restored"] == text
    assert forms == {"plain", "spm", "psm"}


def test_filter_audit_equals_filters_applied_in_every_order(spark):
    labels = spark.createDataFrame([(k, k % 2, k % 5 == 0) for k in range(0, 40)] + [(3, 1, True)], "doc_id long, quality int, toxic boolean")
    labels = labels.withColumn("toxic", labels["toxic"].cast("int"))
    # rows without an id are nobody's copies, rows that repeat an id are judged alike
    docs = documents(spark, extra=[(None, "one", "en", 1, [], 0.0), (3, "one", "fr", 1, [], 0.0)])
    rows = docs.select("doc_id", "text", "lang").collect()
    good = {r["doc_id"] for r in labels.collect() if r["quality"] == 1}
    toxic = {r["doc_id"] for r in labels.collect() if r["toxic"] == 1}
    least: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    judged = []
    for doc_id, text, lang in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and least[text] < doc_id,
        }
        judged.append((lang or "", {k for k, v in fails.items() if v}, doc_id in good, doc_id in toxic))
    wanted = {}
    for part in {j[0] for j in judged}:
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = [j for j in judged if j[0] == part], []
            for step, name in enumerate(order, 1):
                here, redundant = [j for j in left if name in j[1]], sum(name in j[1] for j in gone)
                left, gone = [j for j in left if name not in j[1]], gone + here
                removals[name] += len(here)
                alone = sum(j[0] == part and j[1] == {name} for j in judged)
                wanted[part, "".join(order), step] = [len(left), len(here), redundant, alone, sum(j[2] for j in here), sum(j[3] for j in here)]
        for (of, order, step), counts in wanted.items():
            if of == part:
                counts.append(removals[order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in audit_filters(docs, labels).collect()} == wanted


def test_potential_differences_are_mean_removals():
    counts = {0: 4, 1: 3, 3: 2, 6: 5, 7: 1}
    worth = removal_game(counts, 3)
    found = potentials(worth, 3)
    for player in range(3):
        total = 0
        for order in permutations(range(3)):
            before = sum(1 << p for p in order[: order.index(player)])
            total += worth[before | 1 << player] - worth[before]
        assert found[7] - found[7 ^ 1 << player] == total


PERSONAL = [
    "write to jo.b%x@mail.example.com_z@b.example.org or a@b", "at 10.2.3.44.5.6.7.8 and 300.1.1.1 and 001.2.3.4", "card 4952 9359-0025 3052 or 4952935900253053",
    "+1 (980) 555-2833 and +12 and +1.980.555.2833...", "+14952935900253052", "", None, "@" * 50, "1." * 3_000, "9 " * 5_000, "x" * 100_000 + "@", "é𝒳 a@b.cd",
]


def test_rules_equal_plain_expressions():
    plain = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    for text in PERSONAL:
        if not text or len(text) > 50_000:
            continue
        wanted = []
        for kind, expression in enumerate(plain):
            for m in re.finditer(expression, text):
                digits = re.sub("[^0-9]", "", m[0])
                fine = (True, kind == 1 and max(map(int, m[0].split("."))) < 256, 14 <= len(digits) <= 19 and passes_luhn(digits), 10 <= len(digits) <= 15)
                if fine[kind]:
                    wanted.append((m.start(), kind, m.end()))
        assert rule_spans(text) == sorted(wanted)


def segmentations(tokens, spans, at=0):
    """All ways to cut a part into plain tokens and candidate spans, each with a kind."""
    if at == tokens:
        yield []
        return
    for rest in segmentations(tokens, spans, at + 1):
        yield [(at, at + 1, 0, None)] + rest
    for i, j, features in spans:
        if i == at:
            for rest in segmentations(tokens, spans, j):
                yield from ([(i, j, kind, features)] + rest for kind in range(1, len(KINDS) + 1))


def test_likelihood_gradient_and_best_cut_equal_enumeration():
    rng = np.random.default_rng(3)
    spans = [(0, 2, ["a", "b"]), (1, 2, ["b"]), (1, 4, ["c"]), (3, 4, ["a", "c"])]
    parts = [Example(4, spans, {(1, 4): 2}), Example(2, [(0, 1, ["c"])], {})]
    likelihood = Likelihood(parts)
    weights, follows = rng.normal(size=(3, len(KINDS))), rng.normal(size=(len(KINDS) + 1,) * 2)

    def score(cut, weights, follows):
        total, before = 0.0, 0
        for _, _, kind, features in cut:
            total += follows[before, kind] + sum(weights[likelihood.features[f], kind - 1] for f in features or ())
            before = kind
        return total

    def value(weights, follows):
        total = 0.0
        for part in parts:
            cuts = list(segmentations(part.tokens, part.spans))
            right = next(c for c in cuts if {(i, j): k for i, j, k, _ in c if k} == part.right)
            total += score(right, weights, follows) - np.log(sum(np.exp(score(c, weights, follows)) for c in cuts))
        return total

    found, by_weight, by_pair = likelihood(weights, follows)
    assert found == pytest.approx(value(weights, follows))
    for array, gradient in ((weights, by_weight), (follows, by_pair)):
        for at in np.ndindex(array.shape):
            array[at] += 1e-5
            higher = value(weights, follows)
            array[at] -= 2e-5
            assert gradient[at] == pytest.approx((higher - value(weights, follows)) / 2e-5, abs=1e-4)
            array[at] += 1e-5
    model = Model({f: weights[k] for f, k in likelihood.features.items()}, follows)
    best = max(segmentations(4, spans), key=lambda c: score(c, weights, follows))
    assert model.decode([0, 1, 2, 3, 4], spans) == [(i, k - 1, j) for i, j, k, _ in best if k]


def test_model_adds_disguised_spans_and_keeps_those_of_the_rules(spark):
    texts = [f"please write to {n}.{k}@mail{k}.example.com or call +1 (9{k:02}) 555-{k:04} about it" for k in range(30) for n in ("jo", "ann")]
    texts += ["or write to kim (at) mail5 dot example dot com today", "or call 912-555-0199 today", "nothing here at all, 12 of 30", None, ""]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(spark, texts)).collect()}
    assert len(found) == 3 * len(texts)
    for k in range(60):
        assert [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in found[k] if not s["kind"].startswith("likely")] == rule_spans(texts[k])
    assert [(texts[60][s["start"] : s["end"]], s["kind"]) for s in found[60]] == [("kim (at) mail5 dot example dot com", "likely_email")]
    assert [(texts[61][s["start"] : s["end"]], s["kind"]) for s in found[61]] == [("912-555-0199", "likely_phone")]
    assert found[62] == found[63] == found[64] == []


def test_a_model_without_examples_adds_nothing():
    assert personal_spans("call 912-555-0199 today", fit([])) == []
    assert example("call 912-555-0199 today", []).spans


def test_operators_take_empty_tables_and_odd_texts(spark):
    none = documents(spark).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fill_in_middle(none).count() == audit_filters(none, labels).count() == find_personal_data(none).count() == 0
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(spark, PERSONAL)).collect()}
    assert len(found) == 3 * len(PERSONAL)


@pytest.mark.parametrize(
    "query,columns",
    [
        ("filter_interactions", "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley"),
        ("infilled_documents", "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256"),
        ("personal_data", "doc_id n_email n_ip n_card n_phone base_sha256 spans"),
    ],
)
def test_queries_return_their_columns(spark, scratch, query, columns):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = getattr(queries, query)(spark, scratch)
    assert found.columns == columns.split() and found.count() > 0


def test_personal_data_is_counted_and_digested_by_rule(spark, scratch):
    texts = ["a@b.cd 10.2.3.4 and 4952935900253052 or +1 (980) 555-2833 x@y.zz", "nothing", None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.personal_data(spark, scratch).collect()}
    listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in rule_spans(texts[0]))
    assert listed.count(":") == 10 and rows[0]["spans"] == listed
    assert [rows[0][f"n_{k}"] for k in KINDS] == [2, 1, 1, 1]
    assert rows[0]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert rows[1]["base_sha256"] == rows[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
