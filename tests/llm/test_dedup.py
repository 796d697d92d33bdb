"""Duplicate and overlap operators against brute force, on made-up texts with odd rows."""

import hashlib
import random

import pytest
import xxhash

from cadence.llm import decontamination, exact_dedup, simhash, substring_dedup

SCHEMA = "doc_id long, text string, keep_id string, count int"


def made_up(words: int, seed: int, choices: int = 500) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(choices)}" for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long, shared = made_up(400, 1), made_up(70, 2)
    found = {1: " ".join(long), 2: " ".join(long), 3: " ".join(long[:-1] + ["changed"]), 4: None, 5: "", 6: " \n\t "}
    found |= {7: " ".join(made_up(60, 3) + shared + made_up(9, 4)), 8: "\n".join(shared + made_up(30, 5)), 9: " ".join(shared[:49])}
    return found | {10: "same " * 300, 11: "same " * 120, 12: "Öl ÉTÉ x", 13: "Hello hello"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "clash", 1) for i, text in texts.items()], SCHEMA).repartition(5)


def test_exact_copies(docs, texts):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.copy_groups(docs, keep="largest").collect()}
    for doc_id, text in texts.items():
        group = [i for i, other in texts.items() if (other or "") == (text or "")]
        assert got[doc_id] == (max(group), len(group), max(group) == doc_id, hashlib.sha256((text or "").encode()).hexdigest())
    left = exact_dedup.without_copies(docs.unionAll(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 6, 7, 8, 9, 10, 11, 12, 13]


def test_repeated_passages(docs, texts):
    width, first, expected = 50, {}, {}
    words = {i: (text or "").encode().split() for i, text in texts.items()}
    for doc_id in sorted(words):
        own = words[doc_id]
        gone = set()
        for at in range(len(own) - width + 1):
            if first.setdefault(tuple(own[at : at + width]), doc_id) < doc_id:
                gone.update(range(at, at + width))
        if gone:
            expected[doc_id] = (len(gone), b" ".join(w for at, w in enumerate(own) if at not in gone).decode())
    got = {r.doc_id: (r.n_removed, r.kept_text) for r in substring_dedup.repeated_passages(docs, width).collect()}
    assert got == expected
    assert set(got) == {2, 3, 8, 11}


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in texts.items()}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], component[i]) for i in prints}


@pytest.mark.parametrize("crowd", [0, 200])
def test_close_pairs_connect_the_same_values_in_crowds(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    centre = rng.getrandbits(62)
    values = sorted({centre} | {centre ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(60)})
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "bits long"), 2)
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links.collect())
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            root[a] = min(root[b] for b in values if (a ^ b).bit_count() <= 2)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == root


def test_benchmark_windows(spark):
    item = made_up(14, 7)
    items = spark.createDataFrame([(1, " ".join(item)), (2, ", ".join(item[2:13])), (3, "rare-PAIR!"), (4, None), (5, "?!")], "item_id long, text string")
    texts = {1: " ".join(["x", *item[3:14], "y"]), 2: " ".join(item[:9]), 3: "a RARE pair, rare pairs", 4: None, 5: "--", 6: " ".join(item[:9] + ["no"] + item[9:])}
    docs = spark.createDataFrame([(i, text, "clash") for i, text in texts.items()], "doc_id long, text string, word string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_hits(docs, items).collect()}
    assert got == {1: (13, 11, ["1", "2"]), 2: (9, 0, []), 3: (5, 2, ["3"]), 4: (0, 0, []), 5: (0, 0, []), 6: (15, 0, [])}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, items).collect()) == [2, 4, 5, 6]


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_benchmark_windows_against_comparing_all(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    rng, width = random.Random(11), 4
    items = {i: [rng.choice("aAbBcdé") for _ in range(rng.choice([0, 1, 3, 4, 5, 9]))] for i in range(25)}
    texts = {i: [rng.choice("aAbBcdéxyz") for _ in range(rng.choice([0, 1, 4, 30, 90]))] for i in range(60)}
    expected = {}
    for doc_id, text in texts.items():
        own, hit, held = [w.replace("A", "a").replace("B", "b") for w in text], set(), set()
        for item_id, item in items.items():
            item = [w.replace("A", "a").replace("B", "b") for w in item]
            for at in range(max(1, len(item) - width + 1) if item else 0):
                window = item[at : at + width]
                for start in range(len(own) - len(window) + 1):
                    if own[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        held.add(str(item_id))
        expected[doc_id] = (len(own), len(hit), sorted(held))
    docs = spark.createDataFrame([(i, " ".join(text), "clash", 1) for i, text in texts.items()], "doc_id long, text string, items string, at int")
    benchmark = spark.createDataFrame([(i, "-".join(item), 2) for i, item in items.items()], "item_id long, text string, word int")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_hits(docs, benchmark, width).collect()}
    assert got == expected


def test_filters_judge_rows_without_an_id_each_by_its_text(spark):
    item = made_up(12, 8)
    texts = [" ".join(item), " ".join(made_up(80, 9)), " ".join(made_up(80, 10)), None]
    docs = spark.createDataFrame([(None, text, "clash") for text in texts] + [(7, texts[1], "clash"), (7, texts[0], "clash")], "doc_id long, text string, word string")
    items = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    clean = decontamination.without_benchmark(docs, items)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in clean.collect()) == sorted([(0, texts[1]), (0, texts[2]), (0, ""), (7, texts[1])])
    left = simhash.without_near_duplicates(clean)
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(0, texts[2]), (0, ""), (7, texts[1])])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.copy_groups(none).count() == exact_dedup.without_copies(none).count() == 0
    assert substring_dedup.repeated_passages(none).count() == simhash.near_duplicates(none).count() == 0
    assert decontamination.benchmark_hits(none, items).count() == 0
    assert decontamination.benchmark_hits(docs, items).where("n_hit > 0").count() == 0
