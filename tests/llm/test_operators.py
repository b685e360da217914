"""Text operations against brute-force versions, exact round trips and made-up odd rows."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from formloom.llm.chunks import chunk_fingerprints, containment
from formloom.llm.components import connected_components
from formloom.llm.decontamination import find_passages, remove_contaminated
from formloom.llm.html_text import extract_pages, main_text
from formloom.llm.language_id import fit_languages, identify_languages
from formloom.llm.linear import labelled_sample
from formloom.llm.licenses import TEMPLATES, scan_licenses
from formloom.llm.packing import pack_documents, plan_windows
from formloom.llm.quality import fit_indicators, fit_quality, score_quality
from formloom.llm.queries import document_languages, document_quality
from formloom.llm.sharding import shard_documents
from formloom.llm.simhash import fingerprint_links, group_bits, near_duplicate_groups
from formloom.llm.tables import numbered
from formloom.llm.warc import read_warc, write_warc
from formloom.session import new_workspace

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"
WORDS = {
    "en": "the and of that with this for were which their house water people".split(),
    "de": "der und die das nicht mit eine wurde welche haus wasser leute schön".split(),
    "fr": "le les des que dans une était avec pour maison eau gens où".split(),
    "es": "el los una que con para estaba casa agua gente niño donde".split(),
}


def made_up_text(lang, seed, count=30):
    """Random words of one language; the text is made up for the test."""
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], count))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: four languages, copies, repeated rows, NULLs, an empty, a blank and a long text."""
    rows = [(i, made_up_text(lang, i), lang, "s", 1, "x", "y") for i, lang in enumerate(list(WORDS) * 12)]
    rows += [(100 + i, rows[0][1], "en", "s", 1, None, None) for i in range(20)]
    odd = [None, "", "   ", "1234 !!", made_up_text("en", 99, 20_000), "x" * 50_000, "one"]
    rows += [(200 + i, t, None, None, None, None, None) for i, t in enumerate(odd)]
    rows += [rows[-1], (None, "no id here at all", None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_languages(docs):
    found = identify_languages(docs, fit_languages(docs)).collect()
    assert len(found) == docs.count() and "source" in found[0]
    for r in found:
        assert 0 <= r["score"] <= 1
        if r["lang"]:
            assert r["lang_pred"] == r["lang"]
        if not re.search(r"[^\W\d_]", r["text"] or ""):
            assert (r["lang_pred"], r["score"]) == ("und", 0.0)
    nothing = fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_fitting_leaves_the_sample_in_tasks(spark):
    """Made-up texts of many different letter sequences: the calling process gets weights, no text features."""
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), 20_000)) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, ("en", "fr")[i % 2], i % 2) for i, t in enumerate(texts)], "doc_id long, text string, lang string, quality int")
    docs = docs.repartition(4).localCheckpoint()
    for fit in (lambda: fit_languages(docs), lambda: fit_quality(docs, docs)):
        tracemalloc.start()
        fit()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 6_000_000


def test_quality(spark, docs):
    shouted = docs.withColumn("text", F.upper(F.regexp_replace("text", " ", "!! ")))
    labelled = docs.withColumn("quality", F.lit(1)).unionByName(shouted.withColumn("quality", F.lit(0)))
    labelled = labelled.withColumn("key", F.struct("doc_id", "quality"))
    known = labelled.where("doc_id < 30")
    model = fit_quality(labelled, known, key="key")
    found = score_quality(labelled.where("doc_id BETWEEN 30 AND 47"), model).collect()
    assert all(r["predicted"] == r["quality"] for r in found)
    assert score_quality(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert fit_quality(labelled, known.limit(0), key="key").score("a") == 0.5
    copies = labelled.where("doc_id < 3").crossJoin(spark.range(200)).withColumn("key", F.struct("key", "id"))
    assert fit_quality(copies, copies, key="key").weights.tolist() == fit_quality(labelled, known.where("doc_id < 3"), key="key").weights.tolist()


def test_samples_keep_every_label(spark):
    """Made-up labels, more than a thousand, one of which holds most rows."""
    rows = spark.range(4000).select(
        F.col("id").alias("text_hash"), F.when(F.col("id") % 2 == 0, "big").otherwise((F.col("id") % 2501).cast("string")).alias("label")
    )
    counts = {r["label"]: r["count"] for r in labelled_sample(rows, "label", 100).groupBy("label").count().collect()}
    assert len(counts) == rows.select("label").distinct().count() > 1000 and 50 < counts["big"] < 200


def test_held_out_accuracy(spark, data_root):
    """The queries' own rule: a fifth of the documents is not learned from, and predicted well."""
    folder = f"{data_root}/sf0.01"
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 5 == 0}
    languages = document_languages(spark, folder).collect()
    assert {r["doc_id"] for r in languages if r["held_out"]} == held and len(languages) == len(docs)
    judged = [r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in languages if r["held_out"] and docs[r["doc_id"]]["lang"]]
    assert sum(judged) >= 0.97 * len(judged)
    scored = {r["doc_id"]: r for r in document_quality(spark, folder).collect()}
    assert all(r["held_out"] == (i in held) and r["predicted"] == (r["score"] >= 0.3) for i, r in scored.items())
    judged = [scored[i]["predicted"] == q for i, q in quality.items() if i in held and q is not None]
    assert sum(judged) >= 0.93 * len(judged)


def test_near_duplicates_match_all_pairs(spark):
    base = [int(x) for x in np.random.default_rng(3).integers(0, 2**62, 40)]
    near = [b ^ (1 << i % 60) ^ (1 << (i * 7 + k) % 60) for i, b in enumerate(base) for k in range(6)]
    prints = sorted({*base, *near, 0, 1})
    for distance in (1, 2, 3):
        links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), distance)
        found = {r["node"]: r["component"] for r in connected_components(links).collect()}
        group = {p: p for p in prints}
        for _ in prints:  # the smallest fingerprint in reach, by repeated comparison of all pairs
            new = {a: min(group[b] for b in prints if (a ^ b).bit_count() <= distance) for a in prints}
            if new == group:
                break
            group = new
        assert {p: found.get(p, p) for p in prints} == group


def test_fingerprints_and_groups_of_documents(docs):
    def simhash(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = near_duplicate_groups(docs).collect()
    assert Counter(r["fp"] & (2**64 - 1) for r in found) == Counter(simhash(r["text"]) for r in docs.collect())
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert all(groups[i] == 0 for i in range(100, 120))
    assert groups[200] == groups[201] == groups[202] == 200
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_passages(spark, docs):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda my"
    bench = spark.createDataFrame(
        [("a", passage), ("b", "Short item"), ("c", None), ("d", "?!"), ("e", passage)], "item_id string, text string"
    )
    texts = [f"x {passage.upper()}, y", "a short-item", "alpha beta gamma delta epsilon zeta eta theta iota", None, passage[6:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: {(m["item"], m["start"], m["length"]) for m in r["matches"]} for r in find_passages(rows, bench).collect()}
    assert found[0] == {("a", 1, 12), ("e", 1, 12)}
    assert found[1] == {("b", 1, 2)}
    assert found[2] == found[3] == set()
    assert found[4] == {("a", 0, 11), ("e", 0, 11)}
    assert [r["doc_id"] for r in remove_contaminated(rows, bench).collect()] == [2, 3]
    assert remove_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_separate_passages_are_not_joined(spark):
    # A made-up item, two passages of which stand side by side in the document.
    words = [f"w{i}" for i in range(40)]
    bench = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    doc = spark.createDataFrame([(" ".join(words[20:30] + words[:11]),)], "text string")
    found = find_passages(doc, bench).first()["matches"]
    assert [(m["start"], m["length"]) for m in found] == [(0, 10), (10, 11)]


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", window=256).toPandas()
    tokens = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokens.encode_special_tokens = True
    expected = Counter()
    for r in docs.collect():
        expected[len(tokens.encode(r["text"] or "", add_special_tokens=False).ids) + 1] += 1
    assert pieces.length.sum() == sum(n * k for n, k in expected.items())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    long = docs.where("doc_id = 204").first()["text"]
    ids = np.array([*tokens.encode(long, add_special_tokens=False).ids, 1], "<u4")
    for p in pieces[pieces.doc_id == 204].itertuples():
        assert zlib.crc32(ids[p.start : p.start + p.length]) == p.ids_crc32
    assert pack_documents(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_window_plans_use_no_class_too_often():
    counts = {3: 5, 100: 70, 128: 11, 156: 60, 200: 9, 256: 2}
    used = Counter()
    for classes, times in plan_windows(counts):
        assert sum(classes) <= 256 and times > 0
        used.update({k: n * times for k, n in Counter(classes).items()})
    assert all(used[k] <= counts[k] for k in used) and used[156] >= 60


def test_shards(docs):
    found = shard_documents(docs.where("doc_id < 200"), shards=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert shard_documents(docs).count() == docs.count()
    assert shard_documents(docs.limit(0)).count() == 0


def test_numbering_is_gapless_over_groups(spark, monkeypatch):
    monkeypatch.setattr("formloom.llm.tables.GROUP_ROWS", 7)
    rows = spark.range(100).withColumn("key", F.when(F.col("id") > 20, F.lit("hot")))
    found = numbered(rows, ["key"], ["id"], "n").toPandas()
    assert sorted(found[found.key == "hot"].n) == list(range(79))
    assert sorted(found[found.key != "hot"].n) == list(range(21))


def test_chunk_fingerprints(spark):
    one = made_up_text("en", 1, 400)
    rows = [(one, one), (one, "Inserted. " + one), (one, made_up_text("de", 2, 400)), (None, ""), ("", one)]
    prints = spark.createDataFrame(rows, "a string, b string").withColumn("p", chunk_fingerprints(F.col("a"), F.col("b")))
    alike = [r[0] for r in prints.select(containment(F.col("p")[0], F.col("p")[1])).collect()]
    assert alike[0] == alike[3] == 1 and alike[1] > 0.95 and alike[2] < 0.1 and alike[4] == 0


def test_warc_round_trip(spark):
    body = "<p>" + "ü" * 80
    rows = [(5, "u", body), (3, "v\r\nInjected: x", body), (3, "v", body), (None, None, body), (7, "s", "x"), (8, "s", "x"), (1, None, None)]
    folder = new_workspace(spark, "test-warc")
    manifest = write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, file_bytes=600)
    assert manifest.count() > 1
    found = read_warc(folder, manifest).collect()
    digests = Counter((r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in found)
    raw = [(i, (h or "").encode()) for i, _, h in rows]
    assert digests == Counter((i, len(b), hashlib.sha256(b).hexdigest()) for i, b in raw)
    assert Counter((r["page_id"], r["refers_to"]) for r in found if r["record_type"] == "revisit") == Counter([(5, 3), (3, 3), (None, 3)])


def test_page_texts(spark):
    # Made-up pages: unclosed tags, a script with markup, a repeated teaser and a repeated passage.
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav><ul><li>A<li>B</ul></nav>"
        "<div>Read more from us</div><article><header><h1>Title {0}</h1></header><p>One &amp; <b>two<br>lines {0}<p>Common words."
        "<div><a href=x>Buy this</a></div></article><div class='reader comments'>Nice</div><footer>F</footer>"
    )
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(12)] + [(20, None, None), (21, "", ""), (22, "x", "plain text")]
    found = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nOne & two lines 3\nCommon words."
    assert (found[20], found[21], found[22]) == ("", "", "plain text")
    no_article = [(i, "http://g.example", f"<body><div>Welcome back</div><p>Story {i}</p>") for i in range(12)]
    found = extract_pages(spark.createDataFrame(no_article, "page_id long, url string, html string"))
    assert {r["text"] for r in found.collect()} == {f"Story {i}" for i in range(12)}


def test_parts_around_an_article_do_not_hide_it():
    # Made-up pages.
    story = "<h1>Title</h1><p>A story of some length about a town.</p>"
    parts = "<div class='site-footer'>Imprint</div><div class='social-links'>Follow</div>"
    pages = [
        f"<body><form id='aspnetForm' class='search'><nav>Menu</nav><article>{story}</article></form>{parts}",
        f"<body class='has-sidebar'><article>{story}{parts}</article>",
        f"<body class='sidebar'>{story}{parts}",
        f"<body><article class='post category-social-media'>{story}{parts}</article>",
        f"<body><article class='post social'>{story}</article><div class='comments'>{'Long reply. ' * 20}</div>",
        f"<body><article>{story}<div class='comments'>{'Long reply. ' * 20}</div></article>",
        f"<body><article><form>{story}</form></article>",
        f"<head><title>T</title><body>{story}<aside><article>Teaser</article></aside>",
    ]
    assert [main_text(p) for p in pages] == ["Title\nA story of some length about a town."] * len(pages)


def test_all_content_elements_are_read():
    # Made-up pages.
    parts = ["<h1 class='entry-title'>Title</h1>", "<div class='entry-content'><p>A story.</p></div>", "<div class='post'>Another one.</div>"]
    text = "Title\nA story.\nAnother one."
    assert main_text(f"<body><div>Menu</div>{''.join(parts)}") == text
    assert main_text("<body>" + "".join(f"<article>{p}</article>" for p in parts)) == text
    assert main_text(f"<body>{parts[0]}<main>{parts[1]}</main>{parts[2]}") == text
    assert main_text(f"<body>{parts[0]}<p>The story is in no marked element.</p>") == "Title\nThe story is in no marked element."


def test_only_what_most_pages_of_a_host_repeat_is_template(spark):
    # Made-up pages: facts and paragraphs that articles share, and the menus of a large and a small host.
    facts = "<table><tr><td>Open<td>Yes</table><ul><li>Free entry</ul><div>Bring a coat.</div>"
    menu = "<div><a href=/>Home</a> <a href=/a>About</a></div>"
    rows = [("http://a.example", f"<article>{menu}<h1>Town {i}</h1>{facts}</article>", f"Town {i}\nOpen\nYes\nFree entry\nBring a coat.") for i in range(12)]
    copy = "<p>The same story.</p><div><p>And its end.</p></div><table><tr><td>Yes</table>"
    rows += [("http://b.example", f"<body>{menu}<h1>Copy {i}</h1>{copy}", f"Copy {i}\nThe same story.\nAnd its end.\nYes") for i in range(12)]
    rows += [("http://c.example", f"<body><div>Welcome</div><p>Story {i}</p>", f"Story {i}") for i in range(4)]
    rare = "<div>Seen on some pages</div>"
    rows += [("http://d.example", f"<body>{rare if i < 12 else ''}<p>Story {i}</p>", f"{'Seen on some pages' if i < 12 else ''}\nStory {i}".strip()) for i in range(40)]
    found = extract_pages(spark.createDataFrame(rows, "url string, html string, expected string")).collect()
    assert len(found) == len(rows) and all(r["text"] == r["expected"] for r in found)


def test_odd_markup_has_text(spark):
    # Made-up markup: very deep nesting, marked sections, and tags cut off at the end.
    pages = ["<div>" * 5000 + "deep", "<![if x]>a<![foo[ b ]]>c", "<p>d<![ x", "<p>e<a href='", "<![CDATA[f"]
    rows = [(i, "http://h.example", html) for i, html in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[0], found[1]) == ("deep", "ac")
    assert found[2].startswith("d") and found[3].startswith("e") and len(found) == 5


def test_correlated_bits_share_a_group():
    bits = np.random.default_rng(5).integers(0, 2, (500, 32)).repeat(2, axis=1)  # bits 2k and 2k + 1 are equal
    for groups in (1, 2, 4):
        made = group_bits(500, bits.T @ bits, groups)
        assert sorted(sum(made, [])) == list(range(64)) and {len(g) for g in made} == {64 // groups}
        assert all(bit ^ 1 in group for group in made for bit in group)


def test_licenses(spark):
    mit = "Permission is hereby granted"
    rows = ["Text.\nReleased under the MIT License.\nMore", "the MIT of it", None, "", mit, "licensed under  CC BY-NC 4.0"]
    found = scan_licenses(spark.createDataFrame([(r,) for r in rows], "text string")).collect()
    assert [[m["license"] for m in r["licenses"]] for r in found] == [["MIT"], [], [], [], [], ["CC-BY-NC-4.0"]]


def test_licenses_inside_longer_texts(spark):
    # Made-up texts: a notice in a sentence, one over a line break, and a whole licence in paragraphs between other text.
    body = next(b for name, b in TEMPLATES if name == "MIT" and len(b) > 500)
    spaced = body.replace(" The above", "\n\nThe above").replace(" THE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    other = made_up_text("en", 7, 3000)
    rows = [
        "This project was started in 2015 and is released under the MIT License.",
        f"{other} It is licensed under\nthe MIT License, as said. {other}",
        f"{other}\n\nCopyright (c) 2015 A. Person\n\n{spaced}\n\n{other}",
        f"{other} under the law {other} a license",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(rows)), "i int, text string")).orderBy("i").collect()
    assert [[(m["license"], m["dice"]) for m in r["licenses"]] for r in found] == [[("MIT", 1.0)]] * 3 + [[]]
    assert found[0]["licenses"][0]["passage"] == "released under the MIT License."
    assert found[2]["licenses"][0]["passage"] == spaced


def test_license_windows_equal_brute_force(spark):
    # Made-up texts: a licence with words lost, repeated and put in, without line breaks that would set it apart.
    rng = random.Random(3)
    words = re.findall(r"\w+", next(body for name, body in TEMPLATES if name == "ISC").lower())
    template = set(zip(words, words[1:], strict=False))
    texts = []
    for n in range(12):
        edited = [w for w in words if rng.random() > 0.01 * n] + words[: 3 * n]
        noise = [f"n{rng.randrange(50)}" for _ in range(30)]
        texts.append(noise + edited + noise)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string")
    found = scan_licenses(rows, templates=[t for t in TEMPLATES if t[0] == "ISC"]).orderBy("i").collect()
    for row, text in zip(found, texts, strict=True):
        pairs = list(zip(text, text[1:], strict=False))
        best = 0.0
        for start in range(len(pairs)):
            seen = set()
            for pair in pairs[start : start + int((len(words) - 1) * 1.5)]:
                seen.add(pair)
                best = max(best, 2 * len(seen & template) / (len(seen) + len(template)))
        assert [round(m["dice"], 9) for m in row["licenses"]] == ([round(best, 9)] if best >= 0.8 else [])


def test_a_text_may_hold_a_thousand_licenses(spark):
    mit = next(body for name, body in TEMPLATES if name == "MIT" and len(body) > 200)
    edited = mit.replace("sublicense", "share").replace("Software", "Program", 1)
    text = "\n\n".join(f"Part {i}\n{edited}" for i in range(1000))
    found = scan_licenses(spark.createDataFrame([(text,)], "text string")).first()["licenses"]
    assert found[0]["license"] == "MIT" and 0.9 < found[0]["dice"] < 1


def test_quality_fit_takes_less_memory_than_its_features():
    rng = np.random.default_rng(1)
    ids = [np.sort(rng.choice(1 << 18, 20_000, replace=False)).astype("<i4").tobytes() for _ in range(200)]
    features = pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array([b""] * 200, pa.binary())], ["ids", "counts"])
    examples = pa.table({"text_hash": range(200), "label": [i % 2 for i in range(200)], "features": features})
    shuffled = examples.take(rng.permutation(200))
    tracemalloc.start()
    try:
        model = fit_indicators(shuffled, 1.0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < features.nbytes
    assert model.weights.any() and (model.weights == fit_indicators(examples, 1.0).weights).all()
