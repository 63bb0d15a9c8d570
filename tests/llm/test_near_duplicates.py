import random
import uuid
from collections import Counter

import numpy as np

from therapy_analytics.llm import near_duplicates as nd
from therapy_analytics.llm.components import connected_components

from .conftest import made_up_text


def brute_force(texts):
    """Component of each id by comparing all pairs of window sets."""
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    low = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and low[i] != low[j]:
                    low[i] = low[j] = min(low[i], low[j])
                    changed = True
    return low


def edited_copies(seed, n_groups=6, copies=8):
    rng = random.Random(seed)
    texts = {}
    for group in range(n_groups):
        words = made_up_text(100 * seed + group, 200).split()
        for _ in range(copies):
            own = words[:]
            for _ in range(rng.randint(0, 8)):
                own[rng.randrange(len(own))] = f"edit{rng.random()}"
            texts[len(texts)] = " ".join(own)
    return texts


def components(spark, texts):
    rows = nd.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    return {r.doc_id: r.component_id for r in rows}


def test_groups_equal_those_of_all_pairs(spark):
    texts = edited_copies(1)
    assert components(spark, texts) == brute_force(texts)


def test_large_groups_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(nd, "REGION_ROWS", 8)
    texts = {i: made_up_text(5, 300) + f" end{i}" for i in range(60)} | {100 + i: t for i, t in edited_copies(2, 2, 4).items()}
    assert components(spark, texts) == brute_force(texts)


def nearly_linked_pairs(n_group, n_pairs):
    """A group of near copies, and pairs that resemble it too little to be linked with it."""
    base = made_up_text(9, 300).split()
    texts = {i: " ".join([*base, f"end{i}"]) for i in range(n_group)}
    for pair in range(n_pairs):
        own = base[:]
        own[12 * pair : 12 * pair + 34] = made_up_text(900 + pair, 34).split()
        for end in ("a", "b"):
            texts[len(texts)] = " ".join([*own, end])
    return texts


def test_pairs_beside_a_divided_group_stay_linked(spark, monkeypatch):
    monkeypatch.setattr(nd, "REGION_ROWS", 8)
    texts = nearly_linked_pairs(40, 20)
    want = brute_force(texts)
    assert len(set(want.values())) == 21
    assert components(spark, texts) == want


def test_clusters_of_long_texts_are_divided_by_their_length(spark, monkeypatch):
    monkeypatch.setattr(nd, "HELD_SHINGLES", 3000)
    texts = nearly_linked_pairs(20, 10)
    assert components(spark, texts) == brute_force(texts)


def test_no_task_holds_a_cluster_of_unlinked_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(nd, "REGION_ROWS", 16)
    find = nd._similar_sets

    def noted(percent):
        inner = find(percent)

        def counted(batches):
            blocks = Counter()

            def passed():
                for batch in batches:
                    blocks.update(batch.column("block").to_pylist())
                    yield batch

            yield from inner(passed())
            (tmp_path / uuid.uuid4().hex).write_text(str(max(blocks.values(), default=0)))

        return counted

    monkeypatch.setattr(nd, "_similar_sets", noted)
    base = made_up_text(9, 300).split()
    texts = {}
    for page in range(150):
        own = base[:]
        own[page : page + 40] = made_up_text(900 + page, 40).split()
        texts[page] = " ".join(own)
    texts |= {200 + i: texts[i] + " end" for i in range(0, 150, 10)}
    assert components(spark, texts) == brute_force(texts)
    assert 0 < max(int(p.read_text()) for p in tmp_path.iterdir()) < 64


def test_pairs_that_fall_apart_in_a_crowded_region_are_linked(spark, monkeypatch):
    monkeypatch.setattr(nd, "REGION_ROWS", 3)
    base = made_up_text(9, 300).split()
    texts = {}
    for pair in range(60):
        own = [*base[:230], *made_up_text(900 + pair, 70).split()]
        texts[2 * pair] = " ".join(own)
        texts[2 * pair + 1] = " ".join([*own[:-20], *made_up_text(2000 + pair, 20).split()])
    want = brute_force(texts)
    assert len(set(want.values())) == 60
    assert components(spark, texts) == want


def test_crowded_regions_are_searched_by_longer_prefixes():
    rng = np.random.default_rng(4)
    signs = rng.integers(0, 3, (300, 12), dtype=np.uint8)
    signs[:40] = 1
    signs = signs[np.lexsort(signs.T[::-1])]
    groups = list(nd.prefix_groups(signs, 20))
    assert sorted(i for group in groups for i in group) == list(range(300))
    for group in groups:
        own = signs[group]
        shared = next((k for k in range(12) if len(set(own[:, k])) > 1), 12)
        assert len(group) <= 20 or shared == 12
        if len(group) > 1 and shared < 12:  # no shorter prefix would have done
            depth = next(d for d in range(13) if (signs[:, :d] == own[0, :d]).all(axis=1).sum() <= 20)
            assert len(group) == (signs[:, :depth] == own[0, :depth]).all(axis=1).sum()
    shuffled = list(nd.prefix_groups(signs[rng.permutation(300)], 20))
    assert max(map(len, shuffled)) < max(map(len, groups))


def test_near_copies_without_a_long_common_prefix_are_linked(spark, monkeypatch):
    monkeypatch.setattr(nd, "NEIGHBOURS", 3)
    texts = nearly_linked_pairs(40, 20) | {100 + i: t for i, t in edited_copies(3, 3, 12).items()}
    assert components(spark, texts) == brute_force(texts)


def test_odd_rows(odd_docs, no_docs):
    rows = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in nd.near_duplicates(odd_docs).collect()}
    assert rows[1, 116] == (1, True) and rows[2, 117] == (1, False)
    assert rows[3, 0] == (3, True) and rows[4, 0] == (4, True) and rows[5, 0] == (5, True)
    assert rows[None, 46] == (None, True)
    assert rows[8, 1] == (8, True) and rows[9, 1] == (8, False)
    assert nd.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 50: 50, 51: 50}
