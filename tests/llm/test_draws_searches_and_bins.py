"""Best-fit packing, term search and resampling against plain single-process versions."""

import bisect
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import DOCUMENTS, by_id, data_folder, read_rows, write_table
from tokenizers import Tokenizer

from wardbook.llm import bestfit, resampling, termsearch
from wardbook.llm.words import split_words

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ITEMS = "item_id long, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture
def with_items(request, spark, documents):
    """A folder with documents and the items to compare them with."""
    if not os.path.exists(f"{documents}/benchmark.parquet"):
        texts = [r["text"] for r in read_rows(documents, "documents")]
        items = [texts[5], texts[20], texts[20], texts[21] + " " + texts[20], "ABCDE", "", None, "!?"]  # made up for the test
        write_table(spark, documents, "benchmark", list(enumerate(items)), ITEMS)
    return documents


@given(st.text(alphabet="aZ0 é漢 -_`{@\x00\nİ", max_size=60))
def test_words_are_runs_of_letters_digits_and_others(text):
    assert [w.decode() for w in split_words(text.encode())] == terms(text)


def test_words_of_a_long_text():
    rng = random.Random(1)
    text = "".join(rng.choice("abé  ") for _ in range(3_000_000))
    assert [w.decode() for w in split_words(text.encode())] == terms(text)


def best_fit(lengths, size):
    """Sequences that best fit opens when it places one document after another."""
    room, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(room, length)
        if at == len(room):
            opened += 1
            left = size - length
        else:
            left = room.pop(at) - length
        bisect.insort(room, left)
    return opened


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 37), max_size=150))
def test_plan_equals_placing_one_by_one(lengths):
    counts = Counter(lengths)
    used = defaultdict(dict)
    runs = defaultdict(list)
    for run in bestfit.plan_runs(dict(counts), 37):
        runs[run.length].append(run)
    for length, n in counts.items():
        for rank in range(n):
            run = max((r for r in runs[length] if r.rank <= rank), key=lambda r: r.rank)
            nth = rank - run.rank
            used[run.sequence + nth // run.each][run.offset + nth % run.each * length] = length
    assert sorted(used) == list(range(best_fit(lengths, 37)))
    for pieces in used.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += pieces[offset]
        assert at <= 37


def test_whole_documents_in_few_sequences(spark, documents):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = defaultdict(list)
    places = defaultdict(list)
    for r in bestfit.pack_documents_whole(spark, documents).collect():
        found[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    rows = read_rows(documents, "documents")
    assert set(found) == {r["doc_id"] for r in rows}
    lengths = []
    for row in rows:
        ids = [*model.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        pieces = sorted(found[row["doc_id"]], key=lambda r: r["piece"])
        assert [(p["piece"], p["start"]) for p in pieces] == [(i, s) for i, s in enumerate(range(0, len(ids), 4096))]
        for p in pieces:
            part = ids[p["start"] : p["start"] + 4096]
            assert (p["length"], p["ids_crc32"]) == (len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
            lengths.append(len(part))
    for taken in places.values():
        taken.sort()
        assert [o for o, _ in taken] == [0, *np.cumsum([n for _, n in taken])[:-1]]
        assert sum(n for _, n in taken) <= 4096
    assert len(places) == best_fit(lengths, 4096)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aB'stllre|<>endoftx ,.9"), st.characters(max_codepoint=0x350), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_parts_are_encoded_as_the_library_encodes_texts(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        ours = bestfit.tokenizer_of(file.read())
    shown = [text, f"{text}<|endoftext|>", "made up"]
    assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode(shown)] == [ours.tokenizer.encode(x, add_special_tokens=False).ids for x in shown]


def test_odd_texts_and_ids_of_pieces(spark):
    """Invented texts: names of added tokens, rare white space, combining marks, and a column name that clashes."""
    texts = ["see<|endoftext|> here", "a b c\x1cd\x0be", "é ́x", "ΣΣ I'LL can't 42", "", None, "İ\t\r\n"] * 2
    df = spark.createDataFrame([(t, "x", i) for i, t in enumerate(texts)], "text string, key string, length long")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    got = {r["length"]: list(r["ids"]) for r in bestfit.pack_whole(df.select("text", "key", "length"), "length", "text", path).toDF("length", *"abcdef", "ids").collect()}
    assert got == {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_search_finds_what_scoring_every_document_finds(spark, with_items):
    docs = {r["doc_id"]: Counter(terms(r["text"])) for r in read_rows(with_items, "documents")}
    n, length = sum(map(bool, docs.values())), sum(c.total() for c in docs.values())
    holding = Counter(t for c in docs.values() for t in c)
    want = []
    for item in read_rows(with_items, "benchmark"):
        scores = []
        for doc, counts in docs.items():
            m = 100 - 90 + 90 * counts.total() * n // length
            score = 0
            for term in set(terms(item["text"])) & counts.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        want += [(item["item_id"], i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, termsearch.search_benchmark(spark, with_items).collect())) == sorted(want)


def test_search_in_blocks_of_items(spark, with_items, monkeypatch):
    once = sorted(map(tuple, termsearch.search_benchmark(spark, with_items).collect()))
    monkeypatch.setattr(termsearch, "BLOCK", 3 if len(once) < 100 else 70)
    assert sorted(map(tuple, termsearch.search_benchmark(spark, with_items).collect())) == once


@given(st.lists(st.sets(st.sampled_from([bytes([c]) for c in b"abcdefg"])), max_size=12))
@settings(deadline=None)
def test_shared_sums_equal_single_sums(queries):
    shared = termsearch.share(queries)
    values = np.array([[t[0] ** 2, t[0]] for t in shared.terms], np.int64).reshape(-1, 2)
    want = [[sum(t[0] ** 2 for t in q), sum(t[0] for t in q)] for q in queries]
    assert termsearch.combine(shared, values, len(queries)).tolist() == want


def features(text):
    words = terms(text)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_equals_plain_resampling(spark, with_items):
    rows = {r["doc_id"]: r["text"] for r in read_rows(with_items, "documents")}
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    source = Counter(bucket(f) for t in rows.values() for f in features(t))
    target = Counter(bucket(f) for r in read_rows(with_items, "benchmark") for f in features(r["text"]))
    s_all, t_all = source.total() + 10_000, target.total() + 10_000
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in source}
    want = {}
    for doc, text in rows.items():
        found = features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        want[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    enough = sorted((d for d in rows if len(terms(rows[d])) >= 20), key=lambda d: (-want[d][2], d))
    for rank, doc in enumerate(enough[: 5 * len(enough) // 100], 1):
        want[doc][3] = rank
    got = by_id(resampling.resample_documents(spark, with_items))
    assert {d: [r["n_features"], r["weight"], r["score"], r["rank"]] for d, r in got.items()} == want


JOBS = [bestfit.pack_documents_whole, resampling.resample_documents, termsearch.search_benchmark]


@pytest.mark.parametrize("job", JOBS)
def test_empty_table(spark, no_documents, job):
    write_table(spark, no_documents, "benchmark", [(1, "made up words")], ITEMS)
    assert job(spark, no_documents).collect() == []


@pytest.mark.parametrize("job", JOBS[:2])
def test_repeated_rows_and_nulls(spark, job):
    rows = read_rows(data_folder("odd"), "documents")
    found = job(spark, data_folder("odd")).collect()
    assert {r["doc_id"] for r in found} == {r["doc_id"] for r in rows}
    assert len(found) >= len(rows)


def test_clashing_columns_and_missing_keys(spark):
    """Documents made up for the test, with columns named like those that the jobs make."""
    docs = spark.createDataFrame([(1, "red fox " * 12, 5, 6), (None, "red fox", 7, 8), (2, None, 9, 1)], "score long, rank string, weight long, query long")
    items = spark.createDataFrame([(3, "Fox")], "query long, doc string")
    found = termsearch.search_terms(docs, "score", "rank", items, "query", "doc").toDF("item", "place", "doc", "points").collect()
    assert [(r["item"], r["place"], r["doc"]) for r in found] == [(3, 1, 1)]
    drawn = resampling.resample(docs, "query", "rank", items, "doc", percent=100).collect()
    assert sorted((r["query"], r["n_features"], r["rank"]) for r in drawn if r["rank"]) == [(6, 69, 1)]
    assert len(drawn) == 3
