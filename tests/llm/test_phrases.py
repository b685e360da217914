"""Collocations against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm import phrases
from formloom.llm.phrases import collocations, count_phrases
from formloom.llm.queries import document_collocations


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(phrase):
    return tuple(phrase.split(" ")) if phrase else ()


def plain_counts(rows):
    """{lang: Counter of word tuples}, with the number of words under ()."""
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            found["und" if lang is None else lang][()] += len(words)
            for k in range(1, 6):
                found["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    return found


def plain_collocations(rows, minimum, top):
    result = []
    for lang, f in plain_counts(rows).items():
        n, scored = f[()], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= minimum}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        for p, a in candidates.items():
            if inside[p] >= a:
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


def made_up_rows():
    """Random texts with fixed expressions, odd white space, capitals, repeated rows, NULLs, and one long text."""
    rng = np.random.default_rng(5)
    words = "a b c Über d\xa0e f g new york city hall x1".split(" ")
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words, 60))
        text = text.replace(" f ", ". New York  City\thall ").replace(" g ", "!\r\nnew york, ").replace(" x1 ", "\x0b a a a a a ")
        rows.append((["en", "de", None, "und", ""][i % 5], text))
    return [*rows, rows[0], rows[0], ("en", None), ("en", ""), ("en", " . ,"), ("xx", "only"), ("de", "a b " * 40_000)]


@pytest.mark.parametrize("part_words", [1_000, 2_000_000])
def test_collocations_match_plain_counting(spark, part_words):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *r, 7) for i, r in enumerate(rows)], "phrase int, lang string, text string, n int")
    counted = {(r["lang"], split(r["phrase"])): r["n"] for r in count_phrases(docs, 5, 20, part_words).collect()}
    want = {(lang, p): n for lang, f in plain_counts(rows).items() for p, n in f.items() if (n >= 20 or p == ()) and f[()]}
    assert counted == want
    found = sorted(tuple(r) for r in collocations(docs, 20, 15, part_words).collect())
    assert found == plain_collocations(rows, 20, 15)


def test_spilled_and_burst_subtrees_count_the_same(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER_WINDOWS", 3)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 100)
    rows = [("und" if lang is None else lang, text) for lang, text in made_up_rows()[:200]]
    batch = pa.RecordBatch.from_pylist([{"lang": lang, "text": text} for lang, text in rows])
    border = (phrases.xxhash.xxh32_intdigest("en") << 32 | phrases.word_hash(b"new"), phrases.word_hash(b"york") << 32 | 5, 0)
    runs = pa.Table.from_batches(list(phrases.count_windows([batch], 5, [border], budget=500)))
    total = Counter()
    for part in set(runs.column("part").to_pylist()):
        merged = phrases.merge_runs(runs.filter(phrases.pc.equal(runs.column("part"), part)), 5, [border], 10)
        for r in merged.to_pylist():
            total[r["lang"], split(r["phrase"])] += r["n"]
    want = {(lang, p): n for lang, f in plain_counts(rows).items() for p, n in f.items() if n >= 10}
    assert {k: n for k, n in total.items() if n >= 10} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).count() == 0


def test_query_matches_plain_counting(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in document_collocations(spark, folder).collect()) == plain_collocations(rows, 100, 2000)
