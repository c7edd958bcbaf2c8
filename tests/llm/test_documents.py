"""Each job over all documents against a plain single-process version."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from samples import DOCUMENTS, by_id, data_folder, read_rows, words, write_table
from tokenizers import Tokenizer

from wardbook.llm import factoring, fingerprints, mixing, nearcopies, packing, sharding, suffixes

JOBS = [
    sharding.shard_documents,
    mixing.mix_documents,
    suffixes.drop_repeated_strings,
    packing.pack_documents,
    factoring.drop_repeated_phrases,
    fingerprints.fingerprint_documents,
    nearcopies.group_near_copies,
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_table(spark, no_documents, job):
    assert job(spark, no_documents).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_repeated_rows_and_nulls(spark, job):
    """Every row has its result, also where ids repeat or are null."""
    ids = [r["doc_id"] for r in read_rows(data_folder("odd"), "documents")]
    found = {r["doc_id"] for r in job(spark, data_folder("odd")).collect()}
    assert found - {None} == set(ids) - {None}


def test_shards(spark, documents):
    found = by_id(sharding.shard_documents(spark, documents))
    rows = read_rows(documents, "documents")
    assert len(found) == len(rows)
    slots = defaultdict(list)
    for row in rows:
        got, text = found[row["doc_id"]], (row["text"] or "").encode()
        assert (got["size"], got["text_crc32"], got["law"]) == (len(text) + 1, zlib.crc32(text), "key")
        assert got["grown_shard"] in (got["shard"], 8)
        slots[got["shard"]].append(got["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(8))


def test_mix(spark, documents):
    rows = read_rows(documents, "documents")
    found = by_id(mixing.mix_documents(spark, documents))
    sizes = defaultdict(int)
    for row in rows:
        sizes[row["source"]] += len(words(row["text"]))
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    targets, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            targets |= {s: level * weights[s] for s in open_}
            break
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    taken = defaultdict(int)
    for row in rows:
        got, size = found[row["doc_id"]], len(words(row["text"]))
        assert (got["size"], got["source_size"]) == (size, sizes[row["source"]])
        assert got["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= got["taken"] <= 2 * size
        taken[row["source"]] += got["taken"]
    assert all(taken[s] == pytest.approx(targets[s], abs=1) for s in names)
    again = by_id(mixing.mix_documents(spark, documents))
    assert {k: v["draws"] for k, v in again.items()} == {k: v["draws"] for k, v in found.items()}


def test_repeated_strings(spark, documents):
    found = by_id(suffixes.drop_repeated_strings(spark, documents))
    seen = set()
    for row in sorted(read_rows(documents, "documents"), key=lambda r: r["doc_id"]):
        text = (row["text"] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            window = hashlib.blake2b(text[i : i + 100], digest_size=12).digest()
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        got = found[row["doc_id"]]
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        assert (got["n_bytes"], got["n_removed"], got["n_spans"], got["kept_sha256"]) == (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_repeated_phrases(spark, documents):
    found = by_id(factoring.drop_repeated_phrases(spark, documents))
    seen = set()
    for row in sorted(read_rows(documents, "documents"), key=lambda r: r["doc_id"]):
        text = words(row["text"])
        phrases = [tuple(text[i : i + 13]) for i in range(len(text) - 12)]
        gone = {j for i, p in enumerate(phrases) if p in seen for j in range(i, i + 13)}
        seen.update(phrases)
        kept = " ".join(w for i, w in enumerate(text) if i not in gone)
        got = found[row["doc_id"]]
        assert (got["n_words"], got["n_removed"], got["kept_sha256"]) == (len(text), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_packing(spark, documents):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for piece in packing.pack_documents(spark, documents).collect():
        pieces[piece["doc_id"]].append(piece)
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for row in read_rows(documents, "documents"):
        ids = [*plain.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        at = 0
        for piece in sorted(pieces.pop(row["doc_id"]), key=lambda p: p["start"]):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + piece["length"]])
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += piece["length"]
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 2048


def test_names_of_added_tokens():
    """Made-up texts that contain the vocabulary's end-of-text mark."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        encode = packing.ByteTokenizer(file.read())
    mark = "<|endoftext|>"
    assert encode(f"see {mark} here") == [3826, 220, 50256, 994]
    for text in (mark, mark * 2, f"a  {mark}  b\n\n{mark}", f"{mark[:-1]} {mark.upper()}", f" {mark}\n x"):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_fingerprints(spark, documents):
    rows = sorted(read_rows(documents, "documents"), key=lambda r: r["doc_id"])
    found = by_id(fingerprints.fingerprint_documents(spark, documents))
    prints = {}
    better = 0
    for row, following in zip(rows, [*rows[1:], rows[0]], strict=True):
        text, other, got = row["text"] or "", following["text"] or "", found[row["doc_id"]]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + other[:quarter]
        assert (got["n_chars"], got["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, got["fingerprint"]) == got["fingerprint"]
        assert 0 <= got["near_edited"] <= 1 and 0 <= got["near_next"] <= 1
        assert (edited != text) or got["near_edited"] == 1 and got["fingerprint"] == got["edited_fingerprint"]
        better += got["near_edited"] > got["near_next"]
    assert better >= 0.75 * len(rows)


def test_edits_of_text_without_white_space():
    """Made-up paragraphs of Chinese characters and of an encoded string: three quarters stay alike after an edit."""
    rng = random.Random(5)
    for letters in ([chr(i) for i in range(0x4E00, 0x5200)], "ABCDEFGHabcdefgh0123456789+/"):
        text, other = ("".join(rng.choices(letters, k=3000)) for _ in range(2))
        a, b, c = (fingerprints.passage_digests([t]) for t in (text, fingerprints.edited(text, other), other))
        assert 0.45 < fingerprints.likeness(a, b, 1)[0] < 0.75
        assert fingerprints.likeness(a, c, 1)[0] == 0


def test_near_copies(spark, documents):
    found = by_id(nearcopies.group_near_copies(spark, documents))
    lower = {i: i + 32 for i in range(65, 91)}
    sets, homes, parent = {}, defaultdict(list), {}
    for row in read_rows(documents, "documents"):
        text = words((row["text"] or "").translate(lower))
        sets[row["doc_id"]] = {tuple(text[i : i + 4]) for i in range(max(1, len(text) - 3))} if text else set()
        parent[row["doc_id"]] = row["doc_id"]
    for key, mine in sets.items():
        for shingle in mine:
            homes[shingle].append(key)

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for key, mine in sets.items():
        shared = defaultdict(int)
        for shingle in mine:
            for other in homes[shingle]:
                shared[other] += 1
        for other, both in shared.items():
            if 100 * both >= 80 * (len(mine) + len(sets[other]) - both):
                a, b = sorted((root(key), root(other)))
                parent[b] = a
    for key, mine in sets.items():
        got = found[key]
        assert (got["n_shingles"], got["component_id"], got["kept"]) == (len(mine), root(key), root(key) == key)


def test_near_copies_without_id(spark, scratch):
    rows = [(None, "a b c d e", None, None, 9), (None, None, None, None, None), (3, "a b c d e", None, None, 9)]
    found = nearcopies.group_near_copies(spark, write_table(spark, scratch, "documents", rows, DOCUMENTS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, None, True), (None, 0, None, True), (3, 2, 3, True)], key=str)


def test_signatures_rule_out_no_link():
    """Of 20,000 pairs of random sets that share 8 of 10 shingles, none looks too unlike to be compared."""
    rng, pairs = np.random.default_rng(6), 20_000
    shingles = rng.integers(0, 2**64, (pairs, 10), np.uint64)
    sets = np.stack((shingles[:, :9], shingles[:, 1:]), axis=1).reshape(2 * pairs, 9)
    packed, _ = nearcopies.signatures(np.repeat(np.arange(2 * pairs), 9), sets.ravel())
    packed = np.ascontiguousarray(packed).view(np.uint64)
    assert nearcopies.estimate(packed[::2], packed[1::2]).min() >= 0.8 - nearcopies.MARGIN > 0.5


# Names that the operators might use for columns of their own.
CLASHING = ["_part", "_order", "_one", "_size", "_start", "_g", "_total", "_source", "_row", "_name", "quota", "bounds", "block_words", "rank", "weight"]


@pytest.mark.parametrize("operator", ["shards", "mix"])
def test_columns_of_any_name_come_back(spark, operator):
    plain = spark.range(40).selectExpr("id AS key", "IF(id % 7 = 0, NULL, concat('s', id % 3)) AS source", "id % 9 AS size")
    rows = plain.selectExpr("*", *[f"concat('{name}', key) AS {name}" for name in CLASHING])

    def apply(df):
        if operator == "shards":
            return sharding.assign_shards(df, "key", [1.0, 2.0, 1.0], [1.0, 2.0, 1.0, 1.0])
        return mixing.mix_sources(df, "key", "source", "size", mixing.rotating_weight())

    found, want = apply(rows), apply(plain)
    assert found.columns == [*rows.columns, *want.columns[3:]]
    assert sorted(found.select(*want.columns).collect(), key=lambda r: r["key"]) == sorted(want.collect(), key=lambda r: r["key"])
    assert all(r[name] == f"{name}{r['key']}" for r in found.collect() for name in CLASHING)
