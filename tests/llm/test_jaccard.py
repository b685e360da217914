"""Groups of similar documents against a comparison of all pairs."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formloom.llm import jaccard
from formloom.llm.jaccard import jaccard_groups
from formloom.llm.queries import similar_documents


def plain_groups(rows):
    """[(doc_id, number of shingles, smallest reachable id)] by comparing every two documents that share a shingle."""
    sets = []
    for _, text in rows:
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    shared = [defaultdict(int) for _ in rows]
    holders = defaultdict(list)
    for i, grams in enumerate(sets):
        for gram in grams:
            for j in holders[gram]:
                shared[i][j] += 1
            holders[gram].append(i)
    for i, others in enumerate(shared):
        for j, both in others.items():
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                parent[top(i)] = top(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[top(i)] = min(doc_id, smallest.get(top(i), doc_id))
    return [(doc_id, len(sets[i]), smallest.get(top(i))) for i, (doc_id, _) in enumerate(rows)]


def ordered(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("fragment_grams", [500, 2_000_000])
def test_groups_match_all_pairs(spark, fragment_grams):
    """Made-up texts: chains of edits, copies, a common passage, short, empty, NULL and long texts, repeated ids."""
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(200)]
    passage = " ".join(rng.choice(words, 60))
    texts = []
    for group in range(12):
        text = list(rng.choice(words, 40 + 30 * group))
        for _ in range(9):
            texts.append(" ".join(text))
            text[rng.integers(len(text))] = "New"
            if group % 3 == 0:
                text = text[:-1]
    texts += [f"{passage} {' '.join(rng.choice(words, 4 + i % 9))}" for i in range(60)]
    texts += ["one two", "One\tTWO", "one", None, "", " \n ", None, "é ü", "x y z " * 9_000, "x y z " * 9_001, texts[0]]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]
    rows += [rows[0], rows[0], (None, rows[5][1]), (None, "nobody else has this text")]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, n int, key string")
    found = [tuple(r) for r in jaccard_groups(docs, fragment_grams=fragment_grams).collect()]
    assert ordered(found) == ordered(plain_groups(rows))


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_matches_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert ordered(tuple(r) for r in similar_documents(spark, folder).collect()) == ordered(plain_groups(rows))


def test_loose_group_is_not_paired_in_full(spark, monkeypatch):
    """Made-up texts with two of 40 edits each: only pairs with a common edit, a tenth of all, are similar."""
    words = [f"w{i}" for i in range(170)]
    texts = [" ".join("New" if i in (4 * a + 3, 4 * b + 3) else w for i, w in enumerate(words)) for a, b in combinations(range(40), 2)]
    compared = []

    def counted(df, purpose, stored=jaccard.stored):
        table = stored(df, purpose)
        if purpose == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard, "stored", counted)
    found = jaccard_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert max(compared) < 4 * len(texts)


def test_fragments_give_few_rows():
    """A fragment's n-grams leave it in one row for each part, however many sets it holds."""
    keys, grams = np.arange(500), np.tile(np.arange(3), 500)
    octets = grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : jaccard.GRAM_BITS // 8].tobytes()
    packed = {"fragment": [0], "keys": [keys.tobytes()], "lengths": [np.full(500, 3, "<u4").tobytes()], "grams": [octets]}
    rows = jaccard.shared_grams(pa.table(packed), 4)
    assert rows.num_rows == 4
    sets = jaccard.whole_sets(rows)
    assert sorted(sets.column("key").to_pylist()) == keys.tolist()
    assert {len(g) for g in sets.column("grams").to_pylist()} == {3}
