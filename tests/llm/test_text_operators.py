"""Text operators against the tokenizer libraries, brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerloom.llm import repeated_spans, simhash, token_files
from ledgerloom.llm.benchmark_overlap import BenchmarkIndex, benchmark_matches
from ledgerloom.llm.features import fit_logistic
from ledgerloom.llm.personal_data import find_personal_data, mask_personal_data, personal_data_summary
from ledgerloom.llm.piece_encoding import PieceEncoder, encode_and_decode
from ledgerloom.llm.quality_neighbours import quality_scores
from ledgerloom.llm.quality_rules import apply_quality_rules
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.toxicity import IDENTITY_TERMS, fit_toxicity, swaps, toxicity_scores
from ledgerloom.llm.word_tokens import WordTable, kept_table, single_token_words

SHARED = " ".join(f"passage{k} of shared words" for k in range(12))
# Made-up texts for these tests: odd white space, foreign scripts, special strings, copies and long words.
TEXTS = [
    None, "", " ", "\n\n", "Hello, it's  2024!", "naïve Straße\tÉCOLE Σίσυφος 漢字 👍", "a<|endoftext|>b \x00 \x85 \x1c",
    SHARED, SHARED, f"Before this. {SHARED} And after it.", "x" * 5000, "ab " * 3000, "▁ ▁▁ x  y ", "Hello, it's  2024!",
]
SCHEMA = "doc_id long, text string, score double, held_out string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, 0.5, "other") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_token_counts_equal_the_library(documents, empty, tokenizers):
    vocabulary = (tokenizers / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(vocabulary)
    got = by_id(count_tokens(documents, vocabulary))
    for k, text in enumerate(TEXTS):
        assert got[k].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)
    assert None in got and count_tokens(empty, vocabulary).count() == 0


def test_pieces_equal_the_library_and_decode_again(documents, empty, tokenizers):
    model = (tokenizers / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(encode_and_decode(documents, model))
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or ""), library.eos_id()]
        assert (got[k].ids, got[k].decoded) == (ids, library.decode(ids)), repr(text)
    assert encode_and_decode(empty, model).count() == 0


def test_long_stretches_without_joined_characters_equal_the_library(tokenizers):
    model = (tokenizers / "piece_bpe_32k.model").read_bytes()
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    numbers = [str(k) for k in range(2000)]
    for text in ("7" * 5000, "\n".join(numbers), ",".join(numbers), "\n" * 3000, "end" + "\n" * 3000 + "start", "漢" * 3000):
        ids = np.frombuffer(encoder.encode(text), np.int32)
        assert ids.tolist() == [*library.encode(text), library.eos_id()], repr(text[:20])
        assert encoder.decode(ids) == text


@pytest.mark.parametrize("n", [0, 1, 60, 1023, 1024, 1025, 5000])
def test_packed_ids_come_back(n):
    rng = np.random.default_rng(n)
    for top in (1, 2, 300, 49408, 2**33, 2**64 - 1):
        ids = rng.integers(0, top, n, dtype=np.uint64)
        assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_token_files_hold_all_ids_in_order(spark, documents, tokenizers, scratch):
    vocabulary = (tokenizers / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(vocabulary)
    token_files.write_token_files(documents, vocabulary, f"{scratch}/ids")
    got = by_id(token_files.read_token_files(spark, f"{scratch}/ids"))
    start = len(got[None].ids) // 4
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[k].start == start and np.frombuffer(got[k].ids, "<u4").tolist() == ids
        start += len(ids)


def brute_force_removal(texts: list[bytes]) -> list[tuple[int, int, bytes]]:
    seen, out = set(), []
    for text in texts:
        covered = bytearray(len(text))
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(text[k : k + 100])
        out.append((sum(covered), len(re.findall(b"\1+", covered)), bytes(b for b, c in zip(text, covered, strict=True) if not c)))
    return out


def test_repeated_strings_are_removed_as_by_brute_force(documents, empty):
    got = by_id(repeated_spans.remove_repeated(documents))
    for k, want in enumerate(brute_force_removal([(text or "").encode() for text in TEXTS])):
        assert (got[k].n_removed, got[k].n_spans, bytes(got[k].kept)) == want, k
    assert repeated_spans.remove_repeated(empty).count() == 0


def test_rows_that_share_an_id_or_have_none_keep_their_own_text(spark):
    # Made-up texts: each holds a part of SHARED between words of its own.
    own = [" ".join(f"{name}{k}" for k in range(40)) for name in ("red", "green", "blue", "grey")]
    part = SHARED[20:220]
    first, second, third = f"{own[0]} {part} {own[1]}", f"{own[2]} {part} {own[3]}", f"{own[3][:90]}! {part} {own[0][:90]}?"
    rows = [(1, first), (1, first), (2, second), (2, second), (3, third)]
    got = repeated_spans.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = brute_force_removal([text.encode() for text in (first, second, third)])
    assert sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted((k, *want[k - 1]) for k, _ in rows)

    plain = [" ".join(f"{name}{k}" for k in range(90)) for name in ("oak", "elm", "ash")]
    rows = [(None, first), *((None, text) for text in plain), (5, second), (5, plain[0][:300] + own[1])]
    got = repeated_spans.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {bytes(r.kept).decode() for r in got if r.doc_id is None}
    assert kept == {first, *plain}
    want = brute_force_removal([text.encode() for _, text in rows])[4:]
    assert sorted((r.n_removed, r.n_spans, bytes(r.kept)) for r in got if r.doc_id == 5) == sorted(want)


def test_strings_are_found_across_shards(monkeypatch):
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 300)
    rng = np.random.default_rng(3)
    middle = bytes(rng.integers(97, 123, 90, dtype=np.uint8))
    texts = [bytes(rng.integers(97, 100, 20, dtype=np.uint8)) + middle + bytes(rng.integers(97, 99, 12, dtype=np.uint8)) for _ in range(60)]
    texts += texts[:7]
    batch = pa.RecordBatch.from_pydict({
        "anchor": [5] * len(texts), "doc_id": list(range(len(texts))), "start": [0] * len(texts), "text": texts,
    })
    removed = dict.fromkeys(range(len(texts)), 0)
    for found in repeated_spans._compare_strings(iter([batch])):
        for row in found.to_pylist():
            removed[row["doc_id"]] += row["stop"] - row["start"]
    seen: set = set()
    for k, text in enumerate(texts):
        own = [text[i : i + 100] for i in range(len(text) - 99)]
        assert removed[k] == sum(string in seen for string in own), k
        seen.update(own)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_runs_are_compared_alike_in_batches_of_any_size(size):
    rng = np.random.default_rng(1)
    rows = np.unique(rng.integers(0, (12, 3, 9, 4), (400, 4)), axis=0)
    columns = {name: rows[:, k].astype(np.int64) for k, name in enumerate(("anchor", "print", "doc_id", "start"))}
    batch = pa.RecordBatch.from_pydict({**columns, "stop": columns["start"] + 1})
    parts = [batch.slice(k, size) for k in range(0, len(rows), size)]
    got = sorted(str(row) for found in repeated_spans._compare_runs(iter(parts)) for row in found.to_pylist())
    want = []
    for anchor in np.unique(rows[:, 0]):
        own = rows[rows[:, 0] == anchor]
        firsts = {row[1]: tuple(row) for row in own[::-1]}
        for row in map(tuple, own):
            first = firsts[row[1]] == row
            if not first or len(firsts) > 1:
                want.append(str({"anchor": int(anchor) if first else None, "doc_id": int(row[2]), "start": int(row[3]), "stop": int(row[3]) + 1}))
    assert got == sorted(want)


def test_near_copies_share_a_group(documents, empty):
    got = by_id(simhash.near_duplicates(documents))
    assert got[8].component_id == 7 and got[13].component_id == 4
    assert {got[k].component_id for k in range(4)} == {0} and got[0].fingerprint == "0" * 16
    assert simhash.near_duplicates(empty).count() == 0


def test_links_join_what_brute_force_joins(spark):
    rng = np.random.default_rng(0)
    centres = rng.integers(-(2**63), 2**63 - 1, 40)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(20):
            bits = rng.choice(64, rng.integers(1, 5), replace=False)
            prints.add(int((np.int64(c).view(np.uint64) ^ np.uint64(sum(1 << int(b) for b in bits))).view(np.int64)))
    values = np.array(sorted(prints))

    def groups(pairs) -> list[int]:
        parent = {int(v): int(v) for v in values}

        def root(v: int) -> int:
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            a, b = root(int(a)), root(int(b))
            parent[max(a, b)] = min(a, b)
        return [root(int(v)) for v in values]

    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long")).collect()
    close = [(a, b) for a in values for b in values if a < b and bin((int(a) ^ int(b)) & (2**64 - 1)).count("1") <= 3]
    assert groups(links) == groups(close)


def test_benchmark_items_are_found_in_any_writing(spark, documents, empty):
    item = "Which river crosses the old town of the northern province? The broad Elber crosses it twice"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (None, "x"), (3, "")], "item_id long, text string")
    rows = [(1, f"Some words first. {item.upper()}! And more."), (2, item.split("?")[0]), (3, None), (4, "word " * 2000 + item)]
    got = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (4, 1)]
    assert benchmark_matches(empty, benchmark).count() == 0 == benchmark_matches(documents, benchmark.limit(0)).count()


def test_index_search_equals_scoring_every_item():
    rng = np.random.default_rng(5)
    index = BenchmarkIndex([(k, " ".join(f"w{v}" for v in rng.zipf(1.4, rng.integers(3, 30)) % 80)) for k in range(300)])
    for _ in range(40):
        terms = frozenset(index.known.intersection(f"w{v}".encode() for v in rng.zipf(1.3, 40) % 80))
        scores: dict[int, float] = {}
        for term in terms:
            for item, weight in zip(index.terms[term].items, index.terms[term].weights, strict=True):
                scores[item] = scores.get(item, 0) + weight
        want = {item for item, score in scores.items() if score >= 0.6}
        assert {item for item, _ in index.search(terms, 0.6)} == want


def test_personal_data_by_form(spark, empty):
    text = "Été: a.b@c.de, 10.0.0.255 or 10.0.0.256; card 4111 1111-1111 1111, not 4111111111111112; +1 (555) 010-9999."
    rows = spark.createDataFrame([(1, text, "x"), (2, None, None), (3, "9" * 50_000, "x"), (1, text, "x")], "doc_id long, text string, _spans string")
    got = by_id(personal_data_summary(find_personal_data(rows)))
    spans = "email:5:13,ip:15:25,card:46:65,phone:89:106"
    assert got[1].spans == spans and got[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert got[2].spans == "" and got[3].spans == ""
    masked = by_id(mask_personal_data(rows))
    assert masked[1].text.startswith("Été: <email>, <ip> or") and masked[2].text is None and masked[1]._spans == "x"
    assert find_personal_data(empty).count() == 0


@pytest.mark.parametrize("kind", ["int", "string"])
def test_texts_are_masked_whatever_type_their_ids_have(spark, kind):
    rows = spark.createDataFrame([(1, "Write to a.b@c.de")], "doc_id long, text string")
    masked = mask_personal_data(rows.withColumn("doc_id", rows.doc_id.cast(kind))).collect()
    assert [row.text for row in masked] == ["Write to <email>"]


def test_grouped_and_short_identifiers_are_masked_after_sure_contexts(spark):
    # Made-up contacts and identifiers; only "reach" is followed by known phone numbers.
    rows = [(k, f"reach +1 555 010 {1000 + k} in {k} days") for k in range(60)]
    values = ["123-45-6789", "DE89 3704 0044 0532 0130 00", "030 123-4567", "K4711", "INV-2024-001", "12/345/678", "AB12345678"]
    rows += [(100 + k, f"Please reach {value}, or wait until 2024-05-17 for 300 more.") for k, value in enumerate(values)]
    masked = by_id(mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    for k in range(len(values)):
        assert masked[100 + k].text == "Please reach <id>, or wait until 2024-05-17 for 300 more."
    assert masked[7].text == "reach <phone> in 7 days"


def test_quality_rules_count_as_stated(spark, documents, empty):
    labels = spark.createDataFrame([(7, 1), (11, 0), (None, 1), (8, None)], "doc_id long, quality int")
    got = by_id(apply_quality_rules(documents, labels))
    assert (got[11].n_words, got[11].n_repeat_words, got[11].base_failed, got[11].kept) == (3000, 3000, True, False)
    assert (got[4].n_words, got[4].word_chars, got[0].n_words) == (3, 15, 0)
    assert apply_quality_rules(empty, labels).count() == 0


def test_scores_exist_without_labels(spark, documents):
    for scores, label in ((quality_scores, "quality"), (toxicity_scores, "toxic")):
        got = scores(documents, spark.createDataFrame([], f"doc_id long, {label} int")).collect()
        assert len(got) == len(TEXTS) + 1 and all(0 <= row.score <= 1 for row in got)


@pytest.mark.parametrize(("scores", "label", "least"), [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, scores, label, least):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = scores(spark.read.parquet(f"{folder}/documents.parquet"), labels).filter("held_out").join(labels, "doc_id").toPandas()
    assert (got.predicted == got[label]).mean() > least


def test_naming_a_group_does_not_change_the_score():
    # Made-up sentences: the labels blame texts for the group that they mention.
    texts = [f"note {k} about {'refugees' if k % 5 else 'people'} here" for k in range(100)]
    texts += [f"note {k} about {'people' if k % 5 else 'refugees'} here" for k in range(100, 300)]
    labels = [1] * 100 + [0] * 200
    plain, _ = fit_toxicity([t.encode().split() for t in texts], labels, change_weight=0.0)
    fair, _ = fit_toxicity([t.encode().split() for t in texts], labels, change_weight=50.0)
    assert abs(fair.get(b"refugees", 0)) < 0.3 * plain[b"refugees"]
    assert fit_logistic(np.zeros((0, 3), np.float32), np.zeros(0, np.float32), 1.0)[0].tolist() == [0, 0, 0]


def test_terms_are_swapped_within_one_language_and_form():
    lines = [line.split() for line in IDENTITY_TERMS.values()]
    assert len({term for line in lines for term in line}) == sum(map(len, lines))
    others = swaps([[0, 1, 2], [3, 4]])
    assert others == {0: [1, 2], 1: [2, 0], 2: [0, 1], 3: [4], 4: [3]}
    # Made-up sentences: the labels blame texts for the group that they mention.
    texts = [f"nota {k} sobre {'la mujer' if k % 5 else 'algo'} aquí".encode().split() for k in range(100)]
    texts += [f"nota {k} sobre {'algo' if k % 5 else 'la mujer'} aquí".encode().split() for k in range(100, 300)]
    plain, _ = fit_toxicity(texts, [1] * 100 + [0] * 200, change_weight=0.0)
    fair, _ = fit_toxicity(texts, [1] * 100 + [0] * 200, change_weight=50.0)
    assert abs(fair.get("mujer".encode(), 0)) < 0.3 * plain["mujer".encode()]


def test_a_context_does_not_vouch_for_itself(spark):
    """Made up: "call" stands before phone numbers, order numbers and small counts."""
    phones = [f"call +1 555 {k:03d} {k * 37 % 10_000:04d} now" for k in range(60)]
    orders = [f"call A{k * 7919 + 10_000_000} now" for k in range(60)]
    counts = [f"call {k + 2} people" for k in range(10)]
    rows = spark.createDataFrame(list(enumerate(phones + orders + counts)), "doc_id long, text string")
    masked = by_id(mask_personal_data(rows))
    assert all("<phone>" in masked[k].text for k in range(60))
    assert all(masked[k].text == text for k, text in enumerate(phones + orders + counts) if k >= 60)


def test_a_split_benchmark_gives_the_same_matches(spark):
    words = [f"w{k}" for k in range(400)]
    items = [(k, " ".join(words[k * 9 : k * 9 + 12 + k % 5]) + f"?\n{words[k]} {words[-k - 1]} answer {k}") for k in range(40)]
    # Copies that lack more and more of their words, down to below the threshold.
    copies = [(k, " ".join(w for j, w in enumerate(text.split()) if not k % 8 or (j + 3) % (10 - k % 8))) for k, text in items]
    documents = spark.createDataFrame(copies, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, split = (
        sorted((r.doc_id, r.item_id, round(r.score, 6)) for r in benchmark_matches(documents, benchmark, 1, 0.5, 0.8, size).collect())
        for size in (8_000_000, 400)
    )
    assert 0 < len(whole) < len(items)
    assert split == whole


def test_long_words_leave_the_word_tables_small(tokenizers):
    # Made-up texts without blanks, as Chinese ones are.
    texts = ["".join(chr(0x4E00 + (k * 31 + j * j) % 500) for j in range(300)) for k in range(50)] + ["é" * 40 + str(k) for k in range(50)]
    model = (tokenizers / "piece_bpe_32k.model").read_bytes()
    pieces, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts:
        assert np.frombuffer(pieces.encode(text), np.int32).tolist() == library.encode(text, add_eos=True)
    assert all(len(word) <= 32 for word in pieces.words)
    vocabulary = (tokenizers / "word_bpe_49k.json").read_text()
    table, words = WordTable(vocabulary, single_token_words(vocabulary), list), Tokenizer.from_str(vocabulary)
    for text in texts:
        assert sum(table.values_of(text), []) == words.encode(text, add_special_tokens=False).ids
    assert not table


def test_words_of_any_script_equal_the_library(tokenizers):
    vocabulary = (tokenizers / "word_bpe_49k.json").read_text()
    table, library = WordTable(vocabulary, single_token_words(vocabulary), list), Tokenizer.from_str(vocabulary)
    signs = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    # Each character alone, beside letters, digits, symbols and itself.
    for at in range(0, len(signs), 500):
        text = " ".join(f"{c} Ab{c}c 1{c}{c}2 -{c}. {c}'s" for c in signs[at : at + 500])
        assert sum(table.values_of(text), []) == library.encode(text, add_special_tokens=False).ids, hex(at)
    # Made-up texts: accents apart from their letters, special strings in both cases, final sigma, mixed scripts.
    for text in ["e\u0301te\u0301 \u0301a", "“It’s” — 5 €…", "ΟΔΟΣ ΟΔΟΣ. İstanbul", "<|ENDOFTEXT|> a<|endoftext|>b <| endoftext|>",
                 "Привет, мир! 漢字かな交じり文。 한국어 1\u20442", "\u1100\u1161\u11a8 👩‍👩‍👧 \u2003x\u3000y\u2028z"]:
        assert sum(table.values_of(text), []) == library.encode(text, add_special_tokens=False).ids, text


def test_common_signs_do_not_send_words_to_the_library(tokenizers):
    vocabulary = (tokenizers / "word_bpe_49k.json").read_text()
    table = WordTable(vocabulary, single_token_words(vocabulary), len)
    table.tokenizer = None  # only the merges of single pre-tokens are left
    assert sum(table.values_of("“Don’t” – he said… 5 € Привет 漢字")) > 10


def test_tasks_of_one_worker_share_their_merged_words(tokenizers):
    vocabulary = Path(tokenizers, "word_bpe_49k.json").read_text()
    alone = single_token_words(vocabulary)

    def make() -> WordTable:
        return WordTable(vocabulary, alone, len)

    first = kept_table("one", make)
    assert first.values_of("thinkering, thinkering") and kept_table("one", make) is first and b"thinkering" in first
    assert kept_table("another", make) is not first
