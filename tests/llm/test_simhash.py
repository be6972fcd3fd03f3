import random

import xxhash

from reelhouse.llm.simhash import fingerprint_links, keep_one_of_each_group, simhash_groups, text_fingerprint


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest id reachable, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "one", "One two", "a b c d", "É É é", "x y z\tw\nv " * 3, "w " * 40_000):
        assert text_fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(50)]
    rows = [(None, "row without an id", "x"), (1, None, "x"), (2, "", "x"), (3, "", None), (3, "", None)]
    for base in range(10, 90, 8):
        words = rng.choices(vocabulary, k=120)
        for copy in range(8):
            rows.append((base + copy, " ".join(words), "x"))
            words[rng.randrange(120)] = "changed"
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = simhash_groups(docs).collect()
    assert len(got) == len(rows)
    want = plain_groups({i: plain_fingerprint(t) for i, t, _ in rows if i is not None}, 3)
    assert {r.doc_id: r.component_id for r in got} == want | {None: None}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))


def test_kept_rows_do_not_depend_on_file_splits(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(40)]
    rows = [(i, texts[i % 40]) for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8).write.parquet(f"{tmp_path}/docs")
    kept = keep_one_of_each_group(spark.read.parquet(f"{tmp_path}/docs"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_crowded_block_is_compared_in_parts(spark):
    rng = random.Random(5)
    prints = {i: sum(1 << b for b in rng.sample(range(16), 4)) for i in range(300)}
    table = spark.createDataFrame([(p, min(i for i in prints if prints[i] == p)) for p in set(prints.values())], "print long, id long")
    whole = {frozenset(r) for r in fingerprint_links(table, group_rows=20).collect()}
    for a, b in whole:
        assert (prints[a] ^ prints[b]).bit_count() <= 3
    ids = {r.id: prints[r.id] for r in table.collect()}
    group = {i: i for i in ids}
    for _ in range(20):
        for a, b in whole:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(ids, 3)


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
