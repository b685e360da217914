"""Merkle proofs against a plain version that builds the whole tree in memory."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from formloom.llm.merkle import document_leaves, merkle_proofs
from formloom.llm.queries import document_proofs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels_of(nodes):
    """All levels from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha(*last[i : i + 8]) for i in range(0, len(last), 8)])
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        first = place - place % 8
        found += [x for i, x in enumerate(level[first : first + 8], first) if i != place]
        place //= 8
    return found


def plain_proofs(rows):
    """{doc_id: [(leaf, subroot, root, siblings)]} of (doc_id, text, lang, source, n_chars) rows."""
    groups = {}
    for doc_id, text, lang, source, n_chars in rows:
        leaf = sha(*map(field, (doc_id, source, lang, n_chars, text)))
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0, leaf), doc_id, leaf))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: levels_of([leaf for *_, leaf in sorted(groups[x], key=lambda r: r[0])]) for x in langs}
    forest = levels_of([trees[x][-1][0] for x in langs])
    found = {}
    for n, lang in enumerate(langs):
        for place, (_, doc_id, leaf) in enumerate(sorted(groups[lang], key=lambda r: r[0])):
            proof = siblings(trees[lang], place) + siblings(forest, n)
            found.setdefault(doc_id, []).append((leaf, trees[lang][-1][0], forest[-1][0], "".join(proof)))
    return found


def made_up_rows():
    """Made-up documents: groups of one, 8, 9 and 600 rows, repeated and NULL ids, NULL, empty and long texts."""
    sizes = {None: 3, "": 1, "de": 8, "en": 600, "fr": 9, "zz": 65, "é": 2, "a": 1, "b": 1, "c": 1}
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 1009, f"Text {n} Ärger" if n % 5 else None, lang, "s" if n % 3 else None, n))
    rows += [rows[50], rows[50], (None, "", "en", None, None), (5000, "Word " * 30_000, "en", "s", 1)]
    return rows


@pytest.mark.parametrize("broadcast_nodes", [0, 2, 32_768])
def test_proofs_match_a_tree_in_memory(spark, broadcast_nodes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS)
    leaves = document_leaves(docs, F.col("doc_id") % 2 == 0)
    got = {}
    for r in merkle_proofs(leaves, "lang", ["doc_id"], broadcast_nodes).collect():
        leaf, subroot, root, proof, folded = (r[c].hex() for c in ("leaf", "subroot", "root", "siblings", "folded_root"))
        got.setdefault(r["doc_id"], []).append((leaf, subroot, root, proof))
        changed = r["now"] is not None and r["now"] != r["leaf"]
        assert (folded != root) == changed
    want = plain_proofs(rows)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "A", "en", None, None, "", 0)], DOCS)
    (row,) = merkle_proofs(document_leaves(one, F.lit(True)), "lang", ["doc_id"]).collect()
    assert row["root"] == row["subroot"] == row["leaf"] and row["siblings"] == b""
    assert row["folded_root"] == row["now"] != row["leaf"]
    assert merkle_proofs(document_leaves(one.limit(0), F.lit(True)), "lang", ["doc_id"]).count() == 0


def test_query_folds_the_changed_text(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = plain_proofs([(d["doc_id"], d["text"], d["lang"], d["source"], d["n_chars"]) for d in docs.values()])
    found = document_proofs(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        ((leaf, subroot, root, proof),) = want[r["doc_id"]]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (leaf, subroot, root, sha(proof))
        text = docs[r["doc_id"]]["text"] or ""
        changed = zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert r["verified"] == (not changed) == (r["folded_root"] == root)
