"""Near duplicates, components and code search against brute force on small made-up rows."""

import random

import numpy as np
import xxhash

from ticketry.llm import hamming_search, simhash
from ticketry.llm.components import connected_components


def components_by_search(nodes, edges):
    near = {n: set() for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for n in sorted(nodes):
        stack = [n] if n not in found else []
        while stack:
            at = stack.pop()
            if at not in found:
                found[at] = n
                stack += near[at]
    return found


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(5)
    edges = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(200, 240)] + [(7, 7), (999, 999)]
    edges += [(draw.randint(300, 400), draw.randint(300, 400)) for _ in range(60)] + [(0, 1)]
    draw.shuffle(edges)
    rows = connected_components(spark.createDataFrame(edges + [(None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == components_by_search({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def plain_fingerprint(text, size):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[n:n + size]) for n in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_links_connect_what_all_pairs_connect(monkeypatch, spark):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:5]:
        for _ in range(40):
            start ^= 1 << draw.randrange(64)
            start ^= 1 << draw.randrange(64)
            prints.add(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    expected = components_by_search(signed, pairs)
    assert components_by_search(signed, simhash.links_within(np.array(signed), 3)) == expected
    # Small blocks: crowded cells are dealt out.
    monkeypatch.setattr(simhash, "CELL_BLOCK", 4)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "simhash long"), 3).collect()
    assert components_by_search(signed, [(r.a, r.b) for r in links]) == expected


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    prints = {n: plain_fingerprint(t, 3) for n, t in texts.items()}
    assert {r.doc_id: r.simhash % 2**64 for r in rows} == prints
    links = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in rows} == components_by_search(texts, links)
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})
    assert simhash.near_duplicates(no_docs).count() == 0


def test_missing_and_shared_ids_lose_no_text(spark):
    # Made-up texts: two without an id, two unrelated ones under one id, one of which copies an earlier document.
    draw = random.Random(3)
    first, second, third, fourth = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(None, first), (None, second), (None, first), (1, third), (2, third), (2, fourth), (None, fourth)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, first), (0, second), (1, third), (2, fourth)])


def test_nearest_codes_equal_brute_force(spark):
    draw = random.Random(2)
    codes = {n: draw.getrandbits(63) for n in range(120)}
    codes |= {n: codes[n % 7] ^ (1 << n % 50) for n in range(120, 200)} | {n: codes[3] for n in range(200, 230)}
    table = spark.createDataFrame([*codes.items(), (None, 5), (500, None)], "id long, code long")
    rows = hamming_search.nearest_codes(table.where("id % 10 = 0"), table, k=5).collect()
    for query in range(0, 230, 10):
        expected = sorted(((codes[n] ^ codes[query]).bit_count(), n) for n in codes if n != query)[:5]
        assert sorted((r.distance, r.neighbour_id) for r in rows if r.query_id == query) == expected
    few = table.where("id < 3")
    assert hamming_search.nearest_codes(few, few, k=5).count() == 6
    assert hamming_search.nearest_codes(few.limit(0), few).count() == 0
