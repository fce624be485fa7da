"""Page extraction on held-out layouts, and hash trees and ranked search against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.dataset_manifest import verify_documents
from ledgerloom.llm.html_blocks import leaf_blocks
from ledgerloom.llm.html_extraction import block_features, extract_main_text, fit_chain, main_text
from ledgerloom.llm.lexical_search import ranked_documents
from ledgerloom.llm.page_layouts import labelled_pages


@pytest.fixture(scope="module")
def chain():
    return fit_chain(labelled_pages(600))


def test_held_out_layouts_are_labelled_right(chain):
    right = blocks = 0
    for page in labelled_pages(200, seed=1234):
        found = leaf_blocks(page)
        labels = chain.label(block_features(found))
        right += sum(bool(block.element.main) == label for block, label in zip(found, labels, strict=True))
        blocks += len(found)
    assert right / blocks > 0.99


@pytest.mark.parametrize(("html", "text"), [
    ("", ""),
    ("<article><p>One <b>b", "One b"),
    ("<article>A&am<b>p; x</b>y&ampz", "A&amp; xy&z"),
    ("<article><h1>T</h1><p>a < b &lt;i&gt;<p>c<br>d\n\t e&nbsp;f</p><!-- <p>x --><script>'</p>'</script></article><foot", "T a < b <i> c d e f"),
    ('<nav><ul><li><a href="a>b">Home<li><a href=/>News</a></ul></nav><article><h1>Title</h1><p>Some words, and more.</p>'
     '<div class="ad">Buy this now.</div><p>The end.</p><section id="comments"><p>Nice article, thank you.</p></section></article>'
     "<footer>&copy; A site</footer>", "Title Some words, and more. The end."),
])
def test_markup_and_parts(chain, html, text):
    """Pages made up for this test: cut-off tags, references, and parts around an article."""
    assert main_text(html, chain) == text


def test_every_page_row_is_returned(spark):
    rows = [(1, "u", "<article><p>Some words.</p></article>", "x"), (1, "u", "<article><p>Some words.</p></article>", "x"),
            (None, None, None, None), (2, "v", "<p>" * 3000 + "deep", "x"), (3, "w", "word " * 200_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.url, r.text[:11], r.n_chars) for r in extract_main_text(pages, labelled_pages(100)).collect())
    assert len(got) == 5
    assert got[0] == (0, None, "", 0)
    assert got[1] == got[2] == (1, "u", "Some words.", 11)
    assert extract_main_text(pages.limit(0), labelled_pages(100)).count() == 0


# Hash trees ---------------------------------------------------------------------------------

def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grow(hashes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the hashes before and after it on every level."""
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for leaf, node in enumerate(at):
            run = hashes[node // 3 * 3 : node // 3 * 3 + 3]
            paths[leaf].append((run[: node % 3], run[node % 3 + 1 :]))
            at[leaf] = node // 3
        hashes = [sha("".join(hashes[k : k + 3])) for k in range(0, len(hashes), 3)]
    return hashes[0], paths


def brute_force_manifest(rows: list[dict]) -> list[tuple]:
    def leaf(row: dict, text: str | None) -> str:
        values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append((row["doc_id"], leaf(row, row["text"]), leaf(row, row["received"])))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append(grow([leaf for _, leaf, _ in by_source[source]]))
    root, above = grow([subroot for subroot, _ in trees])
    out = []
    for source, (subroot, paths), top in zip(sources, trees, above, strict=True):
        for (doc_id, leaf, folded), path in zip(by_source[source], paths, strict=True):
            for before, after in path + top:
                folded = sha("".join(before) + folded + "".join(after))
            proof = "".join("".join(before + after) for before, after in path + top)
            out.append((doc_id, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def manifest(documents) -> list[tuple]:
    done = verify_documents(documents, "received").withColumn("proof", F.lower(F.hex("proof")))
    return sorted(map(tuple, done.collect()), key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, level int, node string"


def test_manifest_equals_brute_force(spark):
    # Made up: one source over several blocks, a lone leaf, an empty and a missing source, repeats and missing ids.
    rows = [(k, "big", "en", k % 7, f"text {k}", f"text {k}" if k % 3 else "changed", 1, "n") for k in range(2300)]
    rows += [(5, "one", None, None, None, None, 1, "n"), (6, "", "en", 1, "ä\n", "ä", 1, "n"), (7, None, "en", 1, "", "", 1, "n")]
    rows += [(9, "twice", "en", 1, "same", "same", 1, "n")] * 2 + [(None, "twice", "en", 1, "b", "c", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert manifest(documents) == brute_force_manifest([r.asDict() for r in documents.collect()])


def test_manifest_of_one_and_of_no_documents(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", "x", 1, "n")], SCHEMA)
    assert manifest(one) == brute_force_manifest([one.first().asDict()])
    assert manifest(one.limit(0)) == []


# Ranked search ------------------------------------------------------------------------------

def brute_force_ranks(documents: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    def terms(text: str | None) -> list[str]:
        small = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)

    counted = [(doc_id, c) for doc_id, text in documents if (c := Counter(terms(text)))]
    total = sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            length = 25 + 75 * c.total() * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def test_search_equals_brute_force_however_items_are_split(spark):
    texts = ["Apple pie, apple!", "apple-pie", "ÄPPLE äpple pie’s", "", None, "pie " * 50_000 + "apple", "x1 X1 x-1", "apple pie", "apple pie", "!?"]
    documents = [*enumerate(texts * 3), (None, "apple pie"), (3, "apple pie")]
    items = [(1, "Apple pie apple"), (2, "x1, 1"), (3, None), (4, ""), (5, "nothing here"), (None, "Äpple PIE"), (1, "x")]
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int")
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    want = brute_force_ranks(documents, items, 4)
    for size in (8_000_000, 6):
        assert sorted(map(tuple, ranked_documents(frame, asked, 4, size).collect()), key=str) == want
    assert ranked_documents(frame.limit(0), asked).count() == ranked_documents(frame, asked.limit(0)).count() == 0
