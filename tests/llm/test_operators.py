"""Corpus operators against plain versions, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import bpe, fingerprints, groups, licences, mixing, pages, quality, repeats, shards, similar, suffixes, tokenfiles
from tests.llm import plain

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["id", "row", "kept", "doc", "place", "version", "of", "bucket", "link", "part"]


def made_texts() -> dict[int, str | None]:
    """Documents with exact and near copies, shared passages, short, empty, null and very long texts."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeilnorstü", k=draw.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    texts: list[str | None] = [prose(draw.randint(60, 300)) for _ in range(30)]
    for k in range(8):
        near = texts[k].split()
        near[len(near) // 2] = "changed"
        texts.append(" ".join(near))
    passage = prose(60)
    texts += [texts[3], texts[3], *(f"{prose(80)}\n{passage}\n{prose(70)}" for _ in range(4))]
    texts += [None, "", " \n\t", "One", "four words are here", "ab " * 200, "x" * 5000, "line one\n" * 40, prose(20_000)]
    texts += [f"{prose(50)} All Rights  reserved, CC-BY and the General Public License. {prose(50)}"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_texts()


def table(spark, texts):
    return spark.createDataFrame([(d, t, "en", f"s{d % 3}", len(t or "")) for d, t in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.no_truncation()
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(3)
    for symbols in (1, 2, 5, 250):
        data = draw.integers(0, symbols, 400).astype(np.uint8)
        raw = data.tobytes()
        order = suffixes.suffix_array(data)
        assert order.tolist() == sorted(range(len(raw)), key=lambda k: raw[k:])
        shared = suffixes.permuted_prefixes(data, order, 20)[order]
        for k in range(1, len(order)):
            assert min(20, shared[k]) == min(20, len(os.path.commonprefix([raw[order[k - 1] :], raw[order[k] :]])))


def test_repeated_passages(docs, texts):
    raw = [(t or "").encode() for t in texts.values()]
    wanted = {d: (len(t), *plain.kept_bytes(t, g)) for d, t, g in zip(texts, raw, plain.repeated_bytes(raw), strict=True)}
    found = {r["row"].doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert found == wanted


def test_anchor_with_many_surroundings(docs, texts, monkeypatch):
    """Dividing an anchor by window gives what sorting its surroundings gives."""
    usual = {r["row"].doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "MANY", 1)
    assert {r["row"].doc_id: bytes(r.kept) for r in repeats.without_repeats(docs).collect()} == usual


def test_quality_counts(docs, texts):
    for r in quality.judge(docs).collect():
        counts = plain.counts(texts[r.doc_id])
        assert tuple(r[c] for c in quality.COUNTS) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)


def test_quality_rejects_outliers_and_keeps_the_rest(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("aeilnorst", k=draw.randint(2, 9))) for _ in range(500)]
    clean = {d: " ".join(draw.choices(words, k=150)) + "." for d in range(200)}
    noisy = {d: " ".join(w + draw.choice(["$$$", "", "%%%"]) for w in draw.choices(words, k=150)) for d in range(200, 215)}
    kept = {r.doc_id for r in quality.judge(table(spark, clean | noisy)).where("kept").collect()}
    assert kept == set(clean)


def test_similar_documents(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.shingle_groups(docs).collect()}
    assert found == plain.similar_groups(texts)


def test_chain_of_near_copies_is_one_group(spark):
    words = [f"w{k}" for k in range(260)]
    chain = {d: " ".join(words[4 * d : 4 * d + 60]) for d in range(50)}
    assert {r.component_id for r in similar.shingle_groups(table(spark, chain)).collect()} == {0}


def test_leaders_of_unlike_size_hide_no_link(spark):
    """One shingle in four sets of 3, 4, 100 and 130: only the first two are similar, whichever is compared first."""
    sets = [["a b c d e f g"], ["a b c d e f g h"], ["a b c d e", *(f"x{k}" for k in range(99))], ["a b c d e", *(f"y{k}" for k in range(129))]]
    rows = table(spark, {k: " ".join(words) for k, words in enumerate(sets)}).repartition(4, "doc_id")
    assert {r.doc_id: r.component_id for r in similar.shingle_groups(rows).collect()} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_texts_with_a_common_passage_are_not_paired(spark, monkeypatch):
    """Texts that share 80 of 100 words are just too unlike for a link; pairs of them are ruled out before they are formed."""
    compared = []
    verified = similar._verified
    monkeypatch.setattr(similar, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    passage = [f"common{k}" for k in range(80)]
    texts = {d: " ".join([*passage, *(f"own{d}x{k}" for k in range(20))]) for d in range(60)}
    texts[60] = texts[7] + " end"
    found = {r.doc_id: r.component_id for r in similar.shingle_groups(table(spark, texts)).collect()}
    assert found == {d: 7 if d == 60 else d for d in texts}
    assert sum(compared) <= 60


def test_groups_within_lists_equal_those_of_all_pairs(spark):
    """Members 0 to 79 are linked when they differ by 40; sizes too far apart are never compared."""
    rows = [(k % 3, i, i % 7 + 10) for k in range(2) for i in range(80)] + [(5, i, i % 7 + 10) for i in range(0, 80, 20)]
    lists = spark.createDataFrame(rows, "list long, id long, size long")
    linked = lambda pairs: pairs.where("b - a = 40")
    found = {r.node: r.root for r in groups.groups_within_lists(lists, linked).collect()}
    assert sorted(found) == list(range(80)) and all(found[k] == found[k + 40] for k in range(40)) and len(set(found.values())) == 40
    alike = groups.groups_within_lists(lists, linked, F.abs(F.col("size") - F.col("other_size")) < 5).count()
    assert alike == 2 * sum(abs(k % 7 - (k + 40) % 7) < 5 for k in range(40))


def test_mixture_shuffles_texts_only_to_their_blocks(spark):
    rows = [(k, "small" if k % 5 == 0 else "large", f"text {k} of its source") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    try:
        plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "SortMergeJoin" not in plan


def test_mixture_keeps_every_document_and_flattens_the_sources(spark):
    rows = [(d, "word " * (1 + d % 7), "en", "large" if d % 10 else "small", 0) for d in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, COLUMNS)).toPandas()
    assert set(mixed.doc_id) == set(range(2000))
    assert not mixed.duplicated(["doc_id", "mix_pass"]).any()
    tokens = mixed.groupby("source").mix_tokens.sum()
    once = mixed[mixed.mix_pass == 1].groupby("source").mix_tokens.sum()
    assert tokens["large"] == once["large"]
    assert 1.8 < tokens["small"] / once["small"] <= mixing.MOST_PASSES + 0.01
    last = mixed[mixed.mix_pass == 2].mix_tokens
    assert len(last) and tokens["small"] - last.max() < mixing.MOST_PASSES * once["small"] <= tokens["small"], "the budget ends inside the last document"
    for _, block in mixed.groupby("mix_block"):
        assert sorted(block.mix_position) == list(range(len(block)))


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(docs, texts):
    file = tokenizer_file("byte_bpe_50k.json")
    for r in bpe.decode(bpe.encode(docs, file), file).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == token_ids("byte_bpe_50k.json", texts[r.doc_id])
        assert r.decoded == (texts[r.doc_id] or "")


def test_packed_ids_round_trip():
    draw = np.random.default_rng(5)
    for top in (2, 300, 50_000, 2**32 - 1, 2**61):
        ids = draw.integers(0, top, 9001).astype(np.int64)
        ids[::97] = top
        words, _, apart = tokenfiles.pack(ids)
        assert tokenfiles.unpack(words, apart).tolist() == ids.tolist()


def test_token_files(spark, docs, texts, tmp_path):
    path = str(tmp_path / "tokens")
    tokenfiles.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    start = 0
    for r in tokenfiles.read_token_files(spark, path).orderBy("start").collect():
        wanted = [*token_ids("word_bpe_49k.json", texts[r.doc_id]), 2]
        assert (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, wanted)
        start += len(wanted)


def test_licence_phrases_and_notices(spark, texts):
    mit = next(text for text, label in licences.TEMPLATES if label == "mit")
    found = {r.doc_id: r for r in licences.find_notices(table(spark, texts | {900: f"Preface here. {mit} The end."})).collect()}
    for d, text in texts.items():
        n_words, places = plain.phrase_places(text)
        assert (found[d].n_words, sorted((p.word, p.label) for p in found[d].phrases)) == (n_words, places)
    assert "mit" in {n.label for n in found[900].notices}
    assert not found[0].notices


def test_notices_of_sibling_licences_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published."
    commons = "This work is licensed under a Creative Commons Attribution{} International License."
    notices = {
        gnu.format(""): {"gpl"},
        gnu.format("Lesser "): {"lgpl"},
        gnu.format("") + " " + gnu.format("Lesser "): {"gpl", "lgpl"},
        "It is licensed under the GNU Lesser General Public License, version 3.": {"lgpl"},
        commons.format(" 4.0"): {"cc-by"},
        commons.format(" 3.0"): {"cc-by"},
        commons.format("-NonCommercial 4.0"): {"cc-by-nc"},
        commons.format("-ShareAlike 4.0"): {"cc-by-sa"},
    }
    cases = [(f"{'word ' * before}{text} The end.", labels) for text, labels in notices.items() for before in range(0, 70, 1 if "Lesser" in text else 23)]
    found = licences.find_notices(table(spark, {d: text for d, (text, _) in enumerate(cases)})).collect()
    assert {r.doc_id: {n.label for n in r.notices} for r in found} == {d: labels for d, (_, labels) in enumerate(cases)}


def test_shards_are_even_and_keep_groups_together(spark):
    rows = [(d, f"group {d // 4}" if d < 400 else f"alone {d}" if d < 900 else "hot") for d in range(1205)]
    placed = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), "text", 10).toPandas()
    assert sorted(placed.doc_id) == list(range(1205))
    assert set(placed.groupby("shard").size()) == {120, 121}
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    groups = placed[placed.doc_id < 400].groupby("text").shard.nunique()
    assert (groups == 1).mean() > 0.9


def test_fingerprints_follow_edits(spark, texts):
    whole = texts[5]
    edited = whole.replace(" ", " so ", 2)
    df = spark.createDataFrame([(0, whole, whole), (1, whole, edited), (2, whole, texts[6])], "doc_id long, text string, other string")
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(df), "other", "second")
    near = {r.doc_id: r.near for r in both.select("doc_id", fingerprints.likeness(both.fingerprint, both.second).alias("near")).collect()}
    assert near[0] == 1.0 and near[1] > 0.6 and near[2] < 0.3


def test_fingerprints_do_not_depend_on_neighbours(texts):
    whole = [t or "" for t in texts.values()]
    assert fingerprints.fingerprints(whole) == [fingerprints.fingerprints([t])[0] for t in whole]


def test_fingerprint_groups_equal_those_of_all_pairs(spark):
    """Texts with a common opening, some of them edited copies of each other."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeilnorst", k=draw.randint(2, 9))) for _ in range(900)]
    opening = " ".join(draw.choices(words, k=12))
    made = []
    for _ in range(12):
        own = draw.choices(words, k=150)
        for edits in (0, 2, 5, 9):
            text = own.copy()
            for k in draw.sample(range(150), edits):
                text[k] = "changed"
            made.append(f"{opening} {' '.join(text)}")
    prints = fingerprints.add_fingerprint(table(spark, dict(enumerate(made)))).select("doc_id", "fingerprint").cache()
    a, b = (prints.select(F.col("doc_id").alias(k), F.col("fingerprint").alias(f"f{k}")) for k in "ab")
    links = a.join(b, F.col("a") < F.col("b")).where(fingerprints.likeness(F.col("fa"), F.col("fb")) >= fingerprints.LIKENESS).collect()
    root: dict[int, int] = {}
    for link in links:
        one, other = (root.get(d, d) for d in (link.a, link.b))
        root |= {d: min(one, other) for d in {link.a, link.b, *(d for d, r in root.items() if r in (one, other))}}
    found: dict[int, set[int]] = {}
    for r in prints.join(fingerprints.fingerprint_groups(prints), "fingerprint").collect():
        found.setdefault(r.root, set()).add(r.doc_id)
    assert links and {d: min(group) for group in found.values() for d in group} == root


def test_only_likely_fingerprints_are_compared(spark, monkeypatch):
    """Unlike texts of about the same length share bands near their ends, but are not compared in full."""
    draw = random.Random(8)
    made = {d: "".join(draw.choices("abcdeilnorst ", k=draw.randint(660, 700))) for d in range(900)}
    prints = fingerprints.add_fingerprint(table(spark, made)).select("fingerprint").cache()
    compared, within = [], fingerprints.groups_within_lists
    counted = lambda linked: lambda pairs: compared.append(pairs.count()) or linked(pairs)
    monkeypatch.setattr(fingerprints, "groups_within_lists", lambda lists, linked, possible: within(lists, counted(linked), possible))
    assert fingerprints.fingerprint_groups(prints).count() == 0
    shared = prints.select(F.explode(fingerprints.bands(F.col("fingerprint")))).groupBy("col").count().where("count > 1").count()
    assert shared > 20 and sum(compared) < 10


def test_main_text_of_a_page():
    html = """<html><head><title>T</title><style>p {}</style></head><body><nav><a href="/">Home</a></nav>
    <div class="article"><h1>A &amp; B</h1><p>The first paragraph, which is long enough,
    has   several marks, and goes on for a while.</p><p>Short one.</p></div>
    <div class="comments"><p>A reader says, at some length, that all of this is wrong, really.</p></div>
    <footer>Imprint</footer><script>var x = "<p>no</p>";</script></body></html>"""
    first = "The first paragraph, which is long enough, has several marks, and goes on for a while."
    assert pages.main_text(html) == f"A & B\n{first}\nShort one."
    assert pages.main_text(None) == pages.main_text("") == ""


PROSE = "<p>The council met on Monday, and after a long debate it agreed on the plan, with some changes.</p>"
SAID = "The council met on Monday, and after a long debate it agreed on the plan, with some changes."


@pytest.mark.parametrize(
    "around",
    [
        '<article class="post category-social">{}</article>',
        '<div class="content-sidebar-wrap">{}</div>',
        '<form action="/page"><div>{}</div></form>',
        '<div class="page comments-open">{}</div>',
        '<main class="menu-open"><section>{}</section></main>',
    ],
)
def test_articles_are_not_left_out_for_a_name_around_them(around):
    advert = '<div class="ad"><p>Buy one, get one, today.</p></div>'
    page = f"<body>{advert}{around.format(2 * PROSE + advert)}<div class='sidebar'><p>Other news, in short.</p></div></body>"
    assert pages.main_text(page) == f"{SAID}\n{SAID}"


def test_short_parts_of_an_article_stay():
    """Tables and lists in a container of their own, beside, between and after the long paragraphs."""
    table = "<div class='facts'><table><tr><td>Cost</td><td>40</td></tr></table></div>"
    steps = "<div class='steps'><ul><li>Plan</li><li>Build</li></ul></div>"
    page = "<body><div class='top'>Town news</div><div class='story'><h1>Plan agreed</h1>{}</div><div class='end'>Imprint</div></body>"
    text = f"<div class='text'>{PROSE}</div>"
    assert pages.main_text(page.format(text + table + text + steps)) == f"Plan agreed\n{SAID}\nCost\n40\n{SAID}\nPlan\nBuild"
    cells = f"<table><tr><td>Agreed</td><td><p>{3 * SAID}</p></td></tr><tr><td>Cost</td><td>40</td></tr></table>"
    assert pages.main_text(page.format(cells)) == f"Plan agreed\nAgreed\n{3 * SAID}\nCost\n40"
    columns = f"<body><table><tr><td>Start</td><td>{2 * PROSE}<p>More soon</p></td></tr></table></body>"
    assert pages.main_text(columns) == f"{SAID}\n{SAID}\nMore soon"


def test_long_discussions_are_left_out():
    """The readers' comments are made up for the test."""
    talk = "<p>I think, as so often, that this is wrong, and I will say so at length, again and again.</p>" * 9
    for discussion in (f'<div id="comments">{talk}</div>', f'<article class="comment">{talk}</article>'):
        assert pages.main_text(f"<body><div><h1>Plan agreed</h1>{PROSE}</div>{discussion}</body>") == f"Plan agreed\n{SAID}"


def _written(df, tmp_path):
    path = str(tmp_path / "files")
    tokenfiles.write_token_files(df, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokenfiles.read_token_files(df.sparkSession, path)


OPERATORS = {
    "repeats": lambda df, _: repeats.without_repeats(df),
    "quality": lambda df, _: quality.judge(df),
    "pages": lambda df, _: pages.add_main_text(df, "text", "main"),
    "encode": lambda df, _: bpe.encode(df, tokenizer_file("byte_bpe_50k.json")),
    "mixing": lambda df, _: mixing.mix_sources(df).where("mix_pass = 1"),
    "licences": lambda df, _: licences.find_notices(df),
    "shards": lambda df, _: shards.assign_shards(df, "text"),
    "similar": lambda df, _: similar.shingle_groups(df),
    "token files": _written,
    "fingerprints": lambda df, _: fingerprints.add_fingerprint(df),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, tmp_path, name):
    """Null and repeated ids, nulls in all columns and clashing column names: one result row for each row."""
    long = " ".join(f"w{k}" for k in range(80))
    rows = [(None, None, None, None, None), (None, long, None, "a", 1), (7, long, "en", None, 2), (7, long, "en", None, 2), (7, "other", "en", "a", 3), (8, "", "", "", 0)]
    schema = COLUMNS + "".join(f", {c} string" for c in CLASHING)
    odd = spark.createDataFrame([(*r, *["x"] * len(CLASHING)) for r in rows], schema)
    assert len(OPERATORS[name](odd, tmp_path / "odd").collect()) == len(rows)
    assert OPERATORS[name](odd.where("doc_id > 100"), tmp_path / "none").collect() == []


def test_pipeline_stages(spark, texts, tmp_path):
    base = str(tmp_path)
    table(spark, texts).write.parquet(f"{base}/documents.parquet")
    done = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in done} >= {0, 1, 2, 10, 20}
    assert not {r.doc_id for r in done} & {30, 38, 39, 44, 45, 46, 47, 48}, "near copies, copies and texts without content go"
    for r in done[:5]:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == token_ids("byte_bpe_50k.json", r.text)
    assert all(re.search(r"\S", r.text) for r in done)
