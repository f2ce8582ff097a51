"""Corpus operators against brute force and exact round trips, on small rows made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from starmart.llm import exact_dedup, html_text, imatch, langid, licenses, mixing, packing, quality, simhash, url_filter
from starmart.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, digest string, bits int"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeghilmnorstu") for _ in range(rnd.randint(2, 8)))
    base = [" ".join(word() for _ in range(rnd.randint(1, 300))) for _ in range(40)]
    near = [b + " end" for b in base[:10]]
    odd = [None, "", "  ", "\t\n", "Ünïcode wörds “quoted”, 12ab don't", "x " * 9000, base[0].replace(" ", "\n "), *base[:5]]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows included: nulls, white space, a very long text, copies, and columns named like results."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", "own", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (50, 51)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 140)}, 50: 50, 51: 50}


def test_simhash_bits_by_hand():
    import xxhash
    words = b"One two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 2)
    assert simhash.simhash("One two\n three four") == want
    assert simhash.simhash(None) == simhash.simhash(" \t") == 0


def test_near_links_equal_brute_force(spark):
    rnd = random.Random(5)
    prints = set()
    for size in (400, 1, 1, 5):  # one crowd of near copies and some loners
        centre = rnd.getrandbits(64)
        prints |= {centre ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for _ in range(size)}
    prints = list(enumerate(sorted(prints)))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "node bigint, bits bigint"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    group = {i: i for i, _ in prints}
    for _ in range(12):
        for i, p in prints:
            for j, q in prints:
                if (p ^ q).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: found.get(i, i) for i, _ in prints} == group


def test_exact_groups_equal_brute_force(docs, texts, empty):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    first, size = {}, Counter(plain)
    for i, t in enumerate(plain):
        first.setdefault(t, i)
    got = {r.id: r for r in exact_dedup.exact_groups(docs, digest_all=True).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(plain):
        want = (first[t], size[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].digest) == want
    assert exact_dedup.exact_groups(empty).count() == 0


def test_languages_are_told_apart(spark):
    rnd = random.Random(1)
    words = {"aa": "the of and to that with from this was are".split(), "bb": "der die und nicht ein ist von mit auf das".split()}
    rows = [(" ".join(rnd.choices(words[k], k=30)), k) for k in words for _ in range(30)] + [(None, "aa"), ("the", None)]
    model = langid.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    assert langid.identify("with that and this", model)[0] == "aa"
    assert langid.identify("nicht mit der", model)[0] == "bb"
    assert langid.identify(" ".join(words["aa"] * 9 + words["bb"] * 4), model)[2] == "aa,bb"
    assert langid.identify(None, model) == langid.identify("12 !?", model) == ("und", 0.0, "")
    assert langid.identify("x", langid.train(spark.createDataFrame([], "text string, lang string")))[0] == "und"


def test_packing_is_a_round_trip(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs, path, window=64).collect()
    encoder = packing.WordEncoder(path).tokenizer
    ids = [[*encoder.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    windows, covered = {}, Counter()
    for p in pieces:
        part = ids[p.id][p.start:p.start + p.length]
        assert len(part) == p.length and p.doc_tokens == len(ids[p.id])
        assert zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part)) == p.ids_crc32
        covered[p.id] += p.length
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert covered == {i: len(x) for i, x in enumerate(ids)}
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(empty, path).count() == 0


def test_plan_is_best_fit_decreasing():
    runs = packing.plan({6: 1, 5: 1, 4: 2, 3: 1}, 10)
    assert [(r.length, r.sequence, r.offset) for r in runs.itertuples()] == [
        (6, 0, 0), (5, 1, 0), (4, 0, 6), (4, 1, 5), (3, 2, 0)]


def test_raking_meets_targets(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 100), ("b", "x", 100), ("b", "y", 300)],
                                  "source string, lang string, tokens bigint")
    half = lambda *v: spark.createDataFrame([(x, 0.5) for x in v], "value string, share double")
    fitted = mixing.rake(cells, {"source": half("a", "b"), "lang": half("x", "y")}, 200).toPandas()
    for column in ("source", "lang"):
        assert fitted.groupby(column)["weight"].sum().tolist() == pytest.approx([100, 100], rel=1e-2)
    assert fitted["gap"].max() < 1e-2
    scarce = mixing.rake(cells, {"source": half("a", "b")}, 500).toPandas()  # a holds 200 of the 250 tokens it should give
    assert dict(zip(scarce["source"], scarce["gap"])) == pytest.approx({"a": 0.2, "b": 0.0}, abs=1e-2)


def test_mixing_gives_every_row_a_chance(docs, texts, empty):
    got = mixing.mix(docs, mixing.corpus_columns()).collect()
    assert len(got) == len(texts) and all(0 < r.probability <= 1 for r in got)
    assert mixing.mix(empty, mixing.corpus_columns()).count() == 0


def test_fingerprints_of_edits(docs, texts, empty):
    known = imatch.lexicon(docs, low=0.01, high=0.5)
    got = {r.id: r for r in imatch.edit_resistance(docs, known).collect()}
    order = sorted(range(len(texts)), reverse=True)
    for i, j in zip(order, order[1:] + order[:1]):
        a, b = texts[i] or "", texts[j] or ""
        want = a[:len(a) - len(a) // 2] + b[:len(a) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[0].fingerprint == got[len(texts) - 5].fingerprint  # equal texts
    assert imatch.edit_resistance(empty, {}).count() == 0


def test_licenses_by_hand(spark, empty):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, None), (3, "Released under the MIT License. MIT license!"),
            (4, "GNU Lesser General Public License v2.1"), (5, "Licensed under CC BY-NC 4.0"), (6, "der mit Licht")]
    got = {r.id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1].labels == "apache,apache-2.0" and (got[1].n_base, got[1].first_word, got[1].n_words) == (1, 3, 8)
    assert got[3].labels == "mit" and (got[3].n_base, got[3].first_word, got[3].last_word) == (2, 3, 5)
    assert got[4].labels == "gpl,lgpl-2.1" and got[5].labels == "cc-by-nc" and got[5].n_base == 0
    assert got[2].labels == got[6].labels == "" and got[2].first_word is None and got[2].n_words == 0
    assert licenses.scan_licenses(empty).count() == 0


def spellings(parsed):
    """Texts that a parsed pattern accepts: every branch, and the fewest and one more repeats."""
    out = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            some = [chr(value)]
        elif name == "IN":
            some = [chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0]) if str(value[0][0]) in ("LITERAL", "RANGE") else "x"]
        elif name == "BRANCH":
            some = [s for branch in value[1] for s in spellings(branch)]
        elif name == "SUBPATTERN":
            some = spellings(value[-1])
        else:
            assert name in ("MAX_REPEAT", "MIN_REPEAT"), name
            some = [s * n for s in spellings(value[2]) for n in {value[0], max(1, value[0])}]
        out = [a + b for a in out for b in some]
    return out


def test_keywords_let_every_spelling_of_their_licence_pass():
    for file in ("license_rules.txt", "license_texts.txt", "license_short_names.txt"):
        for label, keyword, pattern in licenses._entries(file):
            assert all(keyword in s for s in spellings(re._parser.parse(pattern))), (label, keyword)
    assert licenses.scan("Weights under CreativeML Open RAIL-M.")[5] == "openrail"
    assert licenses.scan("Data: CC-0 1.0.")[5] == licenses.scan("Data: CC0.")[5] == "cc0-1.0"


def test_main_text_by_hand():
    page = ("<html><head><title>T</title></head><body class='with sidebar'><nav><a href=/>Home</a></nav><header>Site</header>"
            "<div class='cookie-notice'>We use cookies, many of them, for all sorts of reasons.</div>"
            "<article><header><h1>Head &amp; line</h1></header><p>First <b>bo</b>ld,\n text.<br>More<p>Short."
            "<script>var a = '</p>';</script><aside>Aside</aside></article>"
            "<section id=comments><p>Nice article, thank you very much, indeed!</p></section><footer>Foot</footer>")
    assert html_text.main_text(page) == "Head & line\nFirst bold, text. More\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("plain < text") == "plain < text"


def test_main_text_is_whole_whatever_surrounds_it():
    """Pages made up for the test."""
    lines = [f"Paragraph {i} tells, at some length, what happened on that day; and why it did." for i in range(8)]
    body = "".join(f"<p>{x}</p>" for x in lines)
    around = "<nav><a href=/>Home</a></nav>", "<div class=sidebar><p>Most read, this week.</p></div><footer>Foot</footer>"
    for start, end in [("<div class='content has-sidebar'>", "</div>"), ("<form id=aspnetForm>", "</form>"),
                       ("<form><div class='share social'><article>", "</article></div></form>"),
                       ("<main><div class='post comments-open'>", "</div></main>")]:
        assert html_text.main_text(f"<body>{start}{around[0]}{body}{around[1]}{end}") == "\n".join(lines)
    lead = "A lead paragraph, dense as the rest, says what the article is about."
    assert html_text.main_text(f"<body><div><p>{lead}</p><section>{body}</section></div>") == "\n".join([lead, *lines])
    assert html_text.main_text(f"<body><div><p>{lead}</p></div><article>{body}</article>") == "\n".join([lead, *lines])
    comments = f"<div id=comments>{body}</div>"
    assert html_text.main_text(f"<body><article><p>{lead}</p></article>{comments}") == lead
    page = f"<body><div class='content has-sidebar'>{body}</div><div class=cookie>Cookies, yes.</div><div id=comments>{body}{body}</div>"
    assert html_text.main_text(page).startswith("\n".join(lines)) and "Cookies" not in html_text.main_text(page)
    links = "<ul>" + "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(9)) + "</ul>"
    assert html_text.main_text(f"<body><div>{links}</div><section>{body}</section>") == "\n".join(lines)


def test_quality_separates_noise(spark, empty):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdeghilmnorstu") for _ in range(rnd.randint(3, 8)))
    clean = [" ".join(word() for _ in range(80)) + "." for _ in range(60)]
    noisy = [" ".join([word() + "###" for _ in range(60)]) for _ in range(8)] + ["same " * 60] * 8
    rows = list(enumerate([*clean, *noisy, None, ""]))
    got = {r.id: r.kept for r in quality.classify(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(got[i] for i in range(60)) >= 58 and not any(got[i] for i in range(60, 76))
    assert quality.classify(empty).count() == 0


def test_insults_are_learned_from_marked_texts(spark, empty):
    """Words made up for the test: texts marked toxic hold forms of "grobnik" again and again."""
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcdeghilmnorstu") for _ in range(rnd.randint(3, 8)))
    text = lambda insult: " ".join(" ".join(word() for _ in range(20)) + insult * f" grobnik{word()[:2]}" for _ in range(4)) + "."
    rows = [(i, text(i % 4 == 0)) for i in range(200)]
    marks = [(i, int(i % 4 == 0)) for i in range(100)] + [(3, 0), (None, 1), (999, 1), (5, None)]
    docs = spark.createDataFrame([*rows, (200, None), (201, rows[1][1] + " grobnik")], "doc_id bigint, text string")
    labels = spark.createDataFrame(marks, "doc_id bigint, toxic int")
    stems = quality.insulting_stems(docs, labels)
    assert stems == {b"grobn"}
    kept = {r.id for r in quality.classify(docs, stems=stems).where("kept").collect()}
    assert not kept & set(range(0, 200, 4)) and len(kept & {i for i in range(200) if i % 4}) >= 148
    assert 201 in kept  # one such word alone may be chance
    assert quality.insulting_stems(docs, labels.limit(0)) == quality.insulting_stems(empty, labels) == frozenset()


def test_url_lists_by_time(spark):
    entries = spark.createDataFrame([("bad.org", "block", "2024-01-10"), ("bad.org", "drop", "2024-03-01"),
                                     ("ok.bad.org", "allow", "2024-01-20"), ("fine.org/ads", "block", "2024-01-01"),
                                     ("Case.org/News/", "block", "2024-01-01"),
                                     (None, "block", "2024-01-01")], "key string, action string, dated string")
    captures = [(1, "http://www.bad.org/x", "2024-01-09"), (2, "http://WWW.bad.org:80/x", "2024-01-10"),
                (3, "http://bad.org", "2024-03-01"), (4, "https://ok.bad.org/", "2024-02-01"), (5, "http://fine.org/ads/1?q", "2025-06-01"),
                (6, "http://fine.org/adsx", "2025-06-01"), (7, None, "2024-02-01"), (8, "not a url", "2024-02-01"), (9, "http://bad.org", None),
                (10, "http://CASE.org/News/1", "2024-02-01"), (11, "http://case.org/news/1", "2024-02-01"),
                (12, "http://fine.org/ads", "9999-12-31"), (13, "http://fine.org/ads", "0001-01-01")]
    got = url_filter.judge(spark.createDataFrame(captures, "page_id bigint, url string, fetched_at string"), entries)
    assert {r.id: r.blocked for r in got.collect()} == {1: False, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False, 9: False,
                                                            10: True, 11: False, 12: True, 13: False}
    assert url_filter.judge(spark.createDataFrame([], "page_id bigint, url string, fetched_at string"), entries).count() == 0


@pytest.mark.parametrize("text,label", [
    ("Licensed under the GPL.", "gpl"), ("It is MIT licensed.", "mit"), ("Licensed under MIT", "mit"), ("License: Apache-2.0", "apache-2.0"),
    ("MPL-2.0", "mpl-2.0"), ("an LGPL library", "lgpl"), ("under the BSD licence", "bsd"), ("released under CC BY", "cc-by"),
    ("photo: CC BY 4.0", "cc-by"), ("Sent cc by mail to MIT and Apache tribes", ""), ("a boost of zlib speed at MIT", "")])
def test_short_names_of_licences(text, label):
    assert licenses.scan(text)[5] == label
