"""Repeated lines, periodic passages and spelling variants against brute force, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import linededup, periodicruns, variants

SCHEMA = "doc_id bigint, text string, kept string, runs int, row string"
ODD = [None, "", "\n", " \n\t ", "é" * 3000, "A" * 40_000, "one\r\ntwo\n\n"]


def frame(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def without_earlier_lines(texts):
    first = {}
    for i, text in texts:
        for line in (text or "").split("\n"):
            first[line_key(line)] = min(first.get(line_key(line), i), i)
    return {
        i: "\n".join(x for x in (text or "").split("\n") if len(line_key(x)) < 10 or first[line_key(x)] == i)
        for i, text in texts
    }


def test_lines_of_earlier_documents_go(spark):
    rng = random.Random(4)
    common = "A line that every document holds"
    lines = [f"line number {k} of them" for k in range(40)] + ["short", "É short", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ"]
    texts = ODD + ["\n".join([*rng.choices(lines, k=rng.randint(0, 9)), f" {common.upper()}\t", *rng.choices(lines, k=3)]) for _ in range(300)]
    texts = list(enumerate(texts))
    rng.shuffle(texts)
    rows = frame(spark, [t for _, t in texts], [i for i, _ in texts])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the common line lies in several ranges
    try:
        got = linededup.drop_repeated_lines(rows).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert {r.doc_id: r.kept for r in got} == without_earlier_lines(texts)
    sizes = {i: (text or "").count("\n") + 1 for i, text in texts}
    assert {r.doc_id: r.n_lines for r in got} == sizes
    assert all(r.n_dropped == r.n_lines - (r.kept.count("\n") + 1) or not r.kept for r in got)
    assert got[0].asDict().keys() == {"doc_id", "runs", "row", "n_lines", "n_dropped", "kept"}


def test_lines_of_rows_with_missing_or_shared_ids(spark):
    line = "the same long line"
    rows = frame(spark, [line, line, f"{line}\nb", f"a\n{line}", f"a\n{line}"], [None, 1, 2, 2, 2])
    got = sorted((r.doc_id or 0, r.kept) for r in linededup.drop_repeated_lines(rows).collect())
    assert got == [(0, line), (1, line), (2, "a"), (2, "a"), (2, "b")]
    assert linededup.drop_repeated_lines(rows.limit(0)).count() == 0


def all_runs(words):
    """Every pair of equal words tells a period; a run has no shorter period that fits it."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = "".join("x" if a == b else "-" for a, b in zip(words, words[period:]))
        for stretch in re.finditer("x+", same):
            start, length = stretch.start(), len(stretch[0]) + period
            if length >= max(6, 4 * period):
                inside = words[start : start + length]
                if not any(inside[d:] == inside[:-d] for d in range(1, period)):
                    found.append((start, length, period))
    return sorted(found)


def periodic_texts(rng):
    for _ in range(300):
        letters = rng.choice(["a", "ab", "abc", "aAbé"])
        words = rng.choices(letters, k=rng.randint(0, 30))
        words += (rng.choices(letters, k=rng.randint(1, 8)) * 9)[: rng.randint(0, 50)] + rng.choices(letters, k=rng.randint(0, 5))
        yield rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("tree_words", [50, periodicruns.TREE_WORDS])
def test_runs_match_all_pairs_of_equal_words(spark, monkeypatch, tree_words):
    monkeypatch.setattr(periodicruns, "TREE_WORDS", tree_words)
    texts = [*ODD, *periodic_texts(random.Random(5)), "la " * 5000, "a b c d " * 3 + "a b c"]
    got = {r.doc_id: r for r in periodicruns.find_runs(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = all_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        assert [(r.start, r.length, r.period) for r in got[i].runs] == want
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i].n_words == len(words)


def test_runs_of_no_rows_and_of_rows_without_an_id(spark):
    rows = frame(spark, ["x " * 7, "x " * 7, "y"], [None, None, None])
    assert sorted(r.n_runs for r in periodicruns.run_digests(rows).collect()) == [0, 1, 1]
    assert periodicruns.run_digests(rows.limit(0)).count() == 0


def test_common_extensions_match_comparing_word_by_word():
    rng = np.random.default_rng(6)
    for n in (2, 30, 300):
        words = np.append(np.resize(rng.integers(0, 3, 1 + n // 3), n), 3)
        a, b = rng.integers(0, n, (2, 200))
        a, b = a[a != b], b[a != b]
        want = [next(k for k in range(n + 2) if max(i, j) + k > n or words[i + k] != words[j + k]) for i, j in zip(a, b)]
        assert periodicruns.CommonExtensions(words)(a, b).tolist() == want


def one_letter_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return False
    if len(long) > 99:
        return long == short + "x"
    cuts = [long[:k] + long[k + 1 :] for k in range(len(long))]
    if len(short) == len(long):
        return a != b and any(short[:k] + short[k + 1 :] == cut for k, cut in enumerate(cuts))
    return short in cuts


def test_variants_match_all_pairs_of_words(spark, monkeypatch):
    monkeypatch.setattr(variants, "PLACE_WORDS", 60)
    rng = random.Random(7)
    words = ["".join(rng.choices("abÀ", k=rng.randint(5, 8))) for _ in range(600)] + ["long" * 3000, "long" * 3000 + "x"]
    drawn = [w for w in words for _ in range(int(5 ** rng.uniform(0, 5)))]
    rng.shuffle(drawn)
    texts = ODD + [rng.choice([" ", ", ", "1"]).join(drawn[k : k + 50]).upper().replace("É", "é") for k in range(0, len(drawn), 50)]
    n = Counter()
    for text in texts:
        n.update(re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))
    n = {w: count for w, count in n.items() if len(w) >= 6 and count >= 5}
    near = {w: [v for v in n if one_letter_apart(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in form.items()}
    root = lambda w: root(form[w]) if form[w] else w
    got = variants.group_variants(frame(spark, texts)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {
        w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n
    }
    assert len(got) == len(n) and sum(r.root not in (r.word, r.form) for r in got) > 3


def test_variants_of_no_words(spark):
    assert variants.group_variants(frame(spark, ODD[:4])).count() == 0
    assert variants.group_variants(frame(spark, []).select("text")).count() == 0
