"""SimHash groups and connected components, against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from lakestrata.llm.graph import connected_components, pairs_in_groups, spanning_links
from lakestrata.llm.simhash import close_fingerprints, fingerprint, finer_masks, near_duplicates, signed


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def slow_fingerprint(text, width):
    words = text.translate({c: c + 32 for c in range(65, 91)}).replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    runs = [words[i:i + width] for i in range(len(words) - width + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_its_definition():
    texts = ["", " \n", "one", "One two", "A b\tc d\x0be", "ÀB c d e É f", "x y z " * 500]
    assert [fingerprint(t, 3) for t in texts] == [slow_fingerprint(t, 3) for t in texts]
    assert fingerprint(None, 3) == 0


def test_shingle_hash_is_that_of_spark(spark):
    spark_hash = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert fingerprint("a b c", 3) == spark_hash % (1 << 64)


def test_close_pairs_share_a_mask():
    chooser = random.Random(1)
    masks = [f for m in finer_masks(0, 4) for f in finer_masks(m, 4)]
    for _ in range(2000):
        flips = sum(1 << bit for bit in chooser.sample(range(64), 3))
        assert any(not flips & mask for mask in masks)


def test_crowded_groups_lose_no_link(spark):
    chooser = random.Random(2)
    prints = {0, (1 << 64) - 1} | {chooser.getrandbits(64) for _ in range(50)}
    for centre in list(prints)[:4]:
        prints |= {centre ^ sum(1 << b for b in chooser.sample(range(64), chooser.randint(1, 5))) for _ in range(60)}
    prints = sorted(prints)
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    nodes = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "node long, fingerprint long")
    found = close_fingerprints(nodes, max_bits=3, group_rows=24).collect()
    assert components(range(len(prints)), found) == components(range(len(prints)), links)


def test_near_duplicates_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long, "a"), (3, long + " more", "a"), (9, "short text", None), (4, "short  TEXT", "b"), (7, None, "c"),
            (6, "", "c"), (6, "", "c"), (None, "short text", "d"), (None, "nothing like it", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = near_duplicates(docs, 3, 3)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [
        (0, 0), (0, 4), (3, 3), (4, 4), (5, 3), (6, 6), (6, 6), (7, 6), (9, 4)]
    assert near_duplicates(docs.where("false"), 3, 3).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chooser = random.Random(3)
    names = chooser.sample(range(10_000), 400)
    links = list(zip(names[:60], names[1:61])) + [(names[100], n) for n in names[101:200]] + [(names[300], names[300])]
    links += [tuple(chooser.sample(names[200:300], 2)) for _ in range(60)]
    chooser.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = components(names, links)
    assert found == {n: wanted[n] for pair in links if pair[0] != pair[1] for n in pair}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_spanning_links_connect_what_all_pairs_do():
    keys = np.array([[1], [1], [1], [2], [3], [3]])
    pairs = [np.concatenate(side) for side in zip(*pairs_in_groups(keys))]
    assert sorted(zip(*map(list, pairs))) == [(0, 1), (0, 2), (1, 2), (4, 5)]
    a, b = spanning_links(6, *pairs)
    assert list(zip(a, b)) == [(1, 0), (2, 0), (5, 4)]
