"""Language model scores, conversation repair and spelling variants against plain versions.

All texts, chat turns and misspellings are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import conversations, ngrams, spelling
from tests.llm import plain

CHAT = "conv_id long, turn long, role string, text string"


def tokens(text: str | None) -> list[str | None]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]


def test_scores_equal_plain_mixture(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(draw.choices(words, [1 / (k + 1) for k in range(60)], k=draw.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n", "Never seen before", texts[3], texts[3], "W1 " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    learn = F.col("doc_id") % 5 != 1
    rows = {r.doc_id: r for r in ngrams.score_texts(docs, learn).collect()}
    weighed = {r.doc_id for r in docs.where(learn & (F.pmod(F.xxhash64("text"), F.lit(ngrams.WEIGHT_SHARE)) == 0)).collect()}
    learned = [d for d in range(len(texts)) if d % 5 != 1]
    parts = [[tokens(texts[d]) for d in learned if (d in weighed) == deleted] for deleted in (False, True)]
    assert all(parts)
    plain_scores = plain.mixture_scores(*parts, [tokens(t) for t in texts], ngrams.ORDER, ngrams.BUCKETS, ngrams.LEAST_GAIN)
    known = Counter(w for d in learned for w in tokens(texts[d]))
    total = sum(known.values())
    for d, text in enumerate(texts):
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in tokens(text))
        assert rows[d].score == pytest.approx(plain_scores[d] / math.log(10), rel=1e-4)
        assert rows[d].base_score == pytest.approx(base)
        assert (rows[d].n_tokens, rows[d].n_known, rows[d].train_tokens) == (len(tokens(text)), sum(known[w] > 0 for w in tokens(text)), total)


def test_scores_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 1), (7, "one two", 2), (7, "one two", 2), (8, "", 3)], "doc_id long, text string, slice int")
    assert len(ngrams.score_texts(docs, F.lit(True)).collect()) == 4
    assert [r.score for r in ngrams.score_texts(docs, F.lit(None).cast("boolean")).collect()] == [0, 0, 0, 0], "nothing to learn from"
    assert ngrams.score_texts(docs.limit(0), F.lit(True)).collect() == []


def made_chats() -> list[tuple]:
    draw = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "It is so. ", "well"]
    roles = ["user", "assistant", "system", "tool", ""]
    chats = [(c, draw.choice([t, t, t, None, 3]), draw.choices(roles, [6, 6, 2, 1, 1])[0], draw.choice(texts)) for c in range(120) for t in range(draw.randint(1, 7))]
    return [*chats, (500, None, None, None), *((501, t, ("user", "assistant")[t % 2], f"Turn {t}" + ".?"[t % 3 : t % 3 + 1]) for t in range(40))]


def test_repairs_are_the_cheapest(spark):
    rows = made_chats()
    table = spark.createDataFrame(rows, CHAT).withColumn("place", F.lit("x")).repartition(3)
    reports = {r.conv_id: r for r in conversations.repair_report(table).collect()}
    repaired = defaultdict(list)
    for r in conversations.repaired_turns(table).orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append(r)
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert reports.keys() == chats.keys()
    for conv, chat in chats.items():
        turns = [t[2:] for t in sorted(chat)]
        numbers = {t[1] for t in chat if t[0]}
        faults = Counter(plain.turn_faults(turns))
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        report = reports[conv]
        assert (report.gaps, report.blank, report.duplicate, report.truncated, report.illegal) == (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal)
        if conv == 501:  # too long to try all repairs: every third turn is cut short
            assert plain.TURN_ORDER.fullmatch("".join(r.role[0] for r in repaired[conv] if r.edit != "D"))
            continue
        cost, edits, kept = plain.cheapest_repair(turns)
        assert (report.cost, report.audit) == (cost, edits)
        assert report.repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert [f"{r.role}:{r.text}" for r in repaired[conv] if r.edit != "D"] == kept
    assert conversations.repair_report(table.limit(0)).collect() == []


def test_stored_costs_do_not_change_a_repair():
    """A long chat read in blocks gets the edits that it gets when it is one block."""
    draw = random.Random(4)
    turns = [(1, draw.choice("suax"), draw.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(900)]
    stored = {b: costs for _, b, costs in conversations._checkpoints((c, int(k**0.5), r, f) for k, (c, r, f) in reversed(list(enumerate(turns))))}
    heads = [(1, b, costs, None, None, None) for b, costs in stored.items()]
    rows = [(1, int(k**0.5), None, r, f, "") for k, (_, r, f) in enumerate(turns)]
    blocks = sorted(heads + rows, key=lambda r: (r[1], r[2] is None))
    assert list(conversations._edits(blocks)) == list(conversations._edits((1, 0, None, *r[3:]) for r in rows))


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 40])
def test_variants_equal_plain_search(spark, monkeypatch, group_words):
    """Also when the words of one beginning are split over several indexes."""
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(500)]
    texts = [" ".join(draw.choices(words, [1 / (k + 1) for k in range(500)], k=400)).upper().replace("É", "é") for _ in range(40)]
    texts += [None, "", "12 ...", "x" * 5000, "naïveté " * 6, "naivété " * 50]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").lower()))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    forms = {}
    near = plain.near_words(list(n))
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 5 * n[w]:
            forms[w] = best
    rows = spelling.spelling_variants(docs).collect()
    assert {r.word for r in rows} == n.keys() and len(rows) == len(n) and forms
    for r in rows:
        root = r.word
        while root in forms:
            root = forms[root]
        assert tuple(r) == (r.word, forms.get(r.word), root, n[r.word], len(near[r.word]), n.get(forms.get(r.word)))
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_words_are_counted_in_little_memory():
    texts = [" ".join(f"word{chr(97 + k % 26)}{chr(97 + j % 26)}" for j in range(1000)) for k in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    list(spelling.count_words([batch.slice(0, 1)]))
    tracemalloc.start()
    try:
        counts = [sum(b.column("n").to_pylist()) for b in spelling.count_words([batch])]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(counts) == 1_000_000
    assert peak < 150 << 20
