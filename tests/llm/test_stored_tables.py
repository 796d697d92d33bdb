"""Every digest and count of the document jobs against plain Python, over the tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cadence.llm import chat, decontamination, exact_dedup, packing, pii, simhash, substring_dedup
from cadence.sources.tables import read_table

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_documents_without_repeats(spark, odd_dir, texts):
    found = {r.doc_id: tuple(r)[1:4] for r in substring_dedup.documents_without_repeats(spark, odd_dir).collect()}
    first, expected = {}, {}
    for doc_id in sorted(texts):
        words, gone = words_of(texts[doc_id]), set()
        for at in range(len(words) - 49):
            if first.setdefault(hash(tuple(words[at : at + 50])), doc_id) < doc_id:
                gone.update(range(at, at + 50))
        expected[doc_id] = (len(words), len(gone), sha(" ".join(w for at, w in enumerate(words) if at not in gone)))
    assert found == expected and any(removed for _, removed, _ in found.values())


def test_benchmark_overlap(spark, odd_dir, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    holders = defaultdict(set)
    for item in read_table(spark, odd_dir, "benchmark").collect():
        words = word.findall((item.text or "").translate(A_TO_Z))
        for at in range(max(1, len(words) - 9) if words else 0):
            holders[tuple(words[at : at + 10])].add(str(item.item_id))
    expected = {}
    for doc_id, text in texts.items():
        words, hit, items = word.findall(text.translate(A_TO_Z)), set(), set()
        for size in {len(window) for window in holders}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in holders:
                    hit.update(range(at, at + size))
                    items |= holders[tuple(words[at : at + size])]
        expected[doc_id] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    found = {r.doc_id: tuple(r)[1:6] for r in decontamination.document_benchmark_overlap(spark, odd_dir).collect()}
    assert found == expected and any(r[4] for r in found.values())


def test_packing(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.document_packing(spark, odd_dir).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, (piece, start, length, crc) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start, crc) == (number, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 2048 or number == 0
            at += length
        assert at == len(ids) and len(pieces[doc_id]) == -(-len(ids) // 2048)
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_fingerprints(spark, odd_dir, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = words_of(text.translate(A_TO_Z))
        parts = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(part.encode(), 42) for part in parts], np.uint64)
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    smallest = {}
    for doc_id in sorted(prints):
        smallest.setdefault(prints[doc_id], doc_id)
    changed = True
    while changed:
        changed = False
        for a in smallest:
            least = min(smallest[b] for b in smallest if (a ^ b).bit_count() <= 2)
            changed, smallest[a] = changed or least < smallest[a], least
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_near_duplicates(spark, odd_dir).collect()}
    assert found == {doc_id: (f"{bits:016x}", smallest[bits]) for doc_id, bits in prints.items()}


def plain_spans(text):
    """The patterns as plain expressions, each match then checked."""

    def luhn(digits):
        return sum(int(d) if at % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for at, d in enumerate(reversed(digits))) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(expression, text) if check(m[0])] for kind, (expression, check) in checks.items()}


def test_personal_data(spark, odd_dir, texts):
    for r in pii.document_personal_data(spark, odd_dir).collect():
        spans = plain_spans(texts[r.doc_id])
        assert tuple(r)[1:5] == tuple(map(len, spans.values()))
        flat = [span for of_kind in spans.values() for span in of_kind]
        assert r.base_sha256 == sha(",".join(flat)) and set(flat) <= set(r.spans.split(",") if r.spans else [])


def test_copies(spark, odd_dir, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    expected = {i: (max(groups[text]), len(groups[text]), i == max(groups[text]), sha(text)) for i, text in texts.items()}
    assert {r.doc_id: tuple(r)[1:5] for r in exact_dedup.document_copies(spark, odd_dir).collect()} == expected


def test_conversations(spark, odd_dir):
    turns = defaultdict(list)
    table = read_table(spark, odd_dir, "conversations")
    for r in table.collect():
        turns[r.conv_id].append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(table).collect()}
    expected = {}
    for conv_id, rows in turns.items():
        rows.sort()
        learned = "".join(text for *_, role, text in rows if role == "assistant")
        expected[conv_id] = (len(rows), sha("".join(f"{role}\n{text}\n" for *_, role, text in rows)), len(learned), sha(learned))
    assert found == expected
