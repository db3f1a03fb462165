"""Quality rules, language profiles, the quality network, url rules and benchmark leaks."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from kilnworks.llm.decontamination import leaked_items, least_distance, letter_masks, plain
from kilnworks.llm.language_id import LENGTHS, Encoder, learn_profiles, letters, unit
from kilnworks.llm.quality_classifier import ByteConvNet, train_classifier
from kilnworks.llm.quality_rules import (
    LEAST_MARGINS, RANKS, apply_quality_rules, group_limits, text_counts)
from kilnworks.llm.url_rules import judge_urls
from tests.llm.conftest import prose


@pytest.mark.parametrize("text, counts", [
    (None, (0, 0, 0, 0, 0, 0, 0)),
    (b"", (0, 0, 0, 0, 0, 0, 0)),
    ("é #1\n\n é #1\né #1".encode(), (6, 9, 3, 1, 6, 3, 0)),
    (b"a b c d a b c", (7, 7, 0, 0, 6, 1, 0)),
    (b"a a a a", (4, 4, 0, 0, 4, 1, 0)),
])
def test_text_counts(text, counts):
    assert text_counts(text) == counts


def test_rules_follow_the_group(spark):
    """Symbols are usual in one source and make a document stand out in the other."""
    rows = [(i, prose(i, 60) + " #" * (i % 7 + 20 if i % 2 else 0), "en", "code" if i % 2 else "news")
            for i in range(600)]
    rows.append((600, prose(600, 60) + " #" * 23, "en", "news"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = [row["doc_id"] for row in apply_quality_rules(docs).filter("not kept").collect()]
    assert dropped == [600]


def test_limits_equal_exact_quantiles(spark):
    """Groups with wide and narrow ranges, and one in which a tenth lies far outside."""
    draw = np.random.default_rng(3)
    groups = {"wide": draw.uniform(0, 0.3, 150), "narrow": draw.uniform(0, 0.01, 150),
              "mixed": np.append(draw.uniform(0, 0.01, 135), draw.uniform(0.6, 0.9, 15))}
    rows = [("en", source, False, *[float(value)] * 4) for source, values in groups.items() for value in values]
    measured = spark.createDataFrame(rows, "lang string, source string, base_failed boolean, "
                                     + ", ".join(f"{share} double" for share in LEAST_MARGINS))
    found = {row["source"]: row for row in group_limits(measured, min_group=100).collect()}
    for source, values in groups.items():
        middle, end, *tail = np.quantile(values, RANKS, method="inverted_cdf")
        for share, margin in LEAST_MARGINS.items():
            top = end
            for value in tail:
                if value <= top + max(2 * (top - middle), margin):
                    top = value
            assert found[source][f"max_{share}"] == pytest.approx(top + max(2 * (top - middle), margin))
    assert found["mixed"]["max_symbol_share"] < 0.05 < 0.5 < found["wide"]["max_symbol_share"]


def test_rules_on_odd_rows(odd_docs, no_docs):
    rows = apply_quality_rules(odd_docs).collect()
    assert len(rows) == 11
    assert {row["doc_id"] for row in rows if row["base_failed"]} == {1, 2, 3, 4, 5, 9}
    assert apply_quality_rules(no_docs).count() == 0


def test_profiles_tell_languages_apart(spark):
    """Made-up words over two sets of syllables stand for two languages."""
    def line(kind, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(kind, k=3)) for _ in range(30))
    kinds = {"xa": ["the", "ing", "and"], "xb": ["sch", "ein", "über"]}
    rows = [(i, line(kinds[lang], i), lang) for i in range(80) for lang in kinds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(docs.filter("doc_id < 40"))
    found = docs.filter("doc_id >= 40").select("lang", profiles.column("text")["lang_pred"].alias("p"))
    assert found.filter("lang = p").count() == 80


def test_short_texts_of_a_known_language_stay(spark):
    """Single words stay though they say little; as long as the others, random letters go."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=4))
    words = [word() for _ in range(1500)]
    rows = [(i, " ".join(draw.choices(words, k=300)), "xa") for i in range(300)]
    rows += [(300 + i, words[i], "xa") for i in range(30)]
    rows += [(400, " ".join("".join(draw.choices("αβγδεζηθικλμνξοπρστυφχψω", k=4)) for _ in range(300)), "xa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {row["doc_id"] for row in keep_known_languages(spark, docs, "").collect()}
    assert kept == set(range(330))


def test_profiles_hold_every_text(spark):
    """The prototype and the usual cosines equal those computed from all rows in one place."""
    rows = [(i, prose(i, 3), "xa") for i in range(4500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    profiles = learn_profiles(docs)
    encoder = Encoder(profiles.prototypes.shape[1], profiles.seed)
    prototype = unit(sum(encoder.encode(text).astype(float) for _, text, _ in rows))
    assert profiles.prototypes[0] == pytest.approx(prototype, abs=1e-6)
    spaced = [letters(text) for _, text, _ in rows]
    for size, least in zip(LENGTHS[:3], profiles.least):
        cosines = [prototype @ encoder.bundle(text[:size + 2]) for text in spaced if len(text) >= size + 2]
        low, high = np.quantile(cosines, [0.25, 0.75], method="inverted_cdf")
        assert least == pytest.approx(max(0, low - 3 * (high - low)), abs=1e-5)


def test_remembering_few_trigrams_changes_nothing():
    few, many = Encoder(64, 1, remembered=256), Encoder(64, 1)
    for seed in range(20):
        text = prose(seed, 200) + "".join(map(chr, range(0x4E00 + 400 * seed, 0x5000 + 400 * seed)))
        assert few.encode(text) == pytest.approx(many.encode(text), abs=1e-6)


def test_number_signs_are_no_letters():
    assert letters("½ ² Ⅷ 12 ٣ a1b É") == " a b é "
    assert not letters("½ ²").strip()


def test_profiles_on_odd_rows(odd_docs, no_docs):
    column = learn_profiles(odd_docs).column("text")
    found = {row[0]: row[1] for row in odd_docs.select("doc_id", column.alias("p")).collect()}
    assert [i for i in found if found[i]["lang_pred"] == "und"] and found[1]["score"] == 0
    assert {i for i, p in found.items() if p["lang_pred"] == "und"} == {1, 2, 3, 5}
    assert all(0 <= p["score"] <= 1 for p in found.values())
    nothing = learn_profiles(no_docs).column("text")["lang_pred"]
    assert {row[0] for row in odd_docs.select(nothing).collect()} == {"und"}


def test_network_learns_marks(spark):
    """Half of the made-up texts carry marks, wherever in the text."""
    rows = [(i, prose(i, 40) + " ### $$ " * (i % 2) + prose(-i, 200), 1 - i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = train_classifier(docs, docs.filter("doc_id < 200"), epochs=20)
    scores = docs.filter("doc_id >= 200").select("quality", net.column("text")).collect()
    assert np.mean([(score >= 0.5) == bool(label) for label, score in scores]) > 0.95


def test_network_gradients():
    """Slopes agree with differences of the loss."""
    net, text = ByteConvNet.random(4, 1), b"some bytes to score " * 20
    slopes = net.gradients(text, 1)
    for part, slope in zip(net.parts(), slopes):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (-1e-2, 1e-2):
            part[place] += step
            losses.append(-np.log(net.score(text)))
            part[place] -= step
        assert (losses[1] - losses[0]) / 2e-2 == pytest.approx(slope[place], rel=0.05)


def test_network_on_odd_rows(odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    for net in (train_classifier(odd_docs, labels), train_classifier(no_docs, labels.limit(0))):
        scores = [row[0] for row in odd_docs.select(net.column("text")).collect()]
        assert len(scores) == 11 and all(0 <= score <= 1 for score in scores)


def test_url_rules_match_a_plain_search(spark):
    rules = [("net", "/", "block"), ("a.net", "/x/", "allow"), ("b.a.net", "/", "block"),
             ("a.net", "/x/y", "block"), ("org", "/fr/", "allow"), ("b-a.net", "/x/", "allow")]
    hosts = ["net", "a.net", "b.a.net", "c.b.a.net", "b-a.net", "xnet", "A.NET", "w.org", "a.com", ""]
    paths = ["", "/", "/x/", "/x/y", "/x/yz?q=/fr/", "/fr/1#top", "?x", "#/x/"]
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "") for host in hosts for path in paths]
    rows = [*enumerate(urls), (len(urls), None), (0, urls[0])] + [(1000 + i, "http://a.net/x/") for i in range(500)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")

    def expected(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    found = sorted(map(tuple, judge_urls(pages, table, ranges=5).collect()), key=lambda x: x[0])
    assert found == sorted(((i, *expected(url)) for i, url in rows), key=lambda x: x[0])
    assert judge_urls(pages.limit(0), table).count() == 0
    assert judge_urls(pages, table.limit(0)).filter("rule is null").count() == len(rows)


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_distance_equals_dynamic_programming():
    draw = random.Random(2)
    for _ in range(300):
        a, b = ("".join(draw.choices("abc", k=draw.randint(1, 90))) for _ in range(2))
        assert least_distance(letter_masks(a), len(a), b) == plain_distance(a, b)


def test_leaks_equal_comparing_everywhere(spark):
    """Long and short items, copied with up to three edits, twice in some texts."""
    draw = random.Random(8)
    items = [(i, prose(500 + i, draw.choice([1, 2, 4, 9, 12]))) for i in range(40)]
    rows = []
    for i in range(60):
        parts = [prose(i, 6)]
        for _, item in draw.choices(items, k=2):
            for edits in (draw.randrange(4), 0 if i % 3 else 2):
                copy = list(item)
                for place in draw.sample(range(len(copy)), min(edits, len(copy))):
                    copy[place] = draw.choice(["", "q", "zz"])
                parts += ["".join(copy), prose(100 + i, 2)]
        rows.append((i, " ".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", leaked_items("text", table).alias("leaks")).collect()
    for (_, text), row in zip(rows, sorted(found)):
        expected = {}
        for item_id, item in items:
            item = plain(item)
            distance = plain_distance(item, plain(text))
            if distance <= (len(item) * 5 // 100 if len(item) >= 40 else 0):
                expected[item_id] = distance
        assert {leak["item_id"]: leak["distance"] for leak in row["leaks"]} == expected


def test_leaks(spark, odd_docs):
    item = prose(99, 30)
    short = "What is the capital of France?"
    changed = item[:50] + "q" + item[51:100] + item[101:]
    rows = [(1, f"{prose(1, 50)}\n{item.upper()}! {prose(2, 50)}"), (2, f"{prose(3, 50)} {changed} x"),
            (3, prose(4, 500)), (4, item[:len(item) // 2]), (5, None), (6, ""),
            (7, f"so {short.lower()}"), (8, "what is the capital of frances")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "one two"), (None, prose(98, 30)), (10, short),
                                   (11, "?!")],
                                  "item_id long, text string")
    for block in (1, 100):
        found = docs.select("doc_id", leaked_items("text", items, block=block).alias("leaks")).collect()
        assert {row[0]: [tuple(x) for x in row[1]] for row in found} == {
            1: [(7, 0)], 2: [(7, 2)], 3: [], 4: [], 5: [], 6: [], 7: [(10, 0)], 8: []}
    assert odd_docs.filter(F.size(leaked_items("text", items.limit(0))) == 0).count() == 11
