import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    sorted_rows,
    random_words,
)
from trailcast.llm.minhash import JaccardSimilarity, TensoredBanding
from trailcast.llm.near_dedup import drop_near_duplicates, near_duplicates
from trailcast.llm.prefix_filter import prefix_candidates


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def brute_force_near_duplicates(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingle_set(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        sizes = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if (
            2 * sizes[0] >= sizes[1]
            and j not in components[i]
            and is_similar(shingle_sets[i], shingle_sets[j], threshold_pct)
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        edited[i] = random_words(rng, 1)[0]
    return edited


def make_near_duplicate_texts() -> list[str]:
    """Generate copies above and below the threshold, a transitive chain, a shared passage and a pair at exactly 0.85."""
    rng = random.Random(0)
    base = random_words(rng, 150)
    stream = random_words(rng, 400)
    passage = random_words(rng, 80)
    boundary = random_words(rng, 24)
    texts = [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(220)]
    texts += [stream[i : i + 100] for i in range(0, 300, 6)]
    texts += [passage + random_words(rng, rng.randint(5, 30)) for _ in range(60)]
    texts += [boundary, boundary[:21], boundary[4:]]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_connected_components_match_brute_force(spark, act_large):
    act_large()
    rng = random.Random(1)
    long_doc = random_words(rng, 60_000)
    rows = list(enumerate(make_near_duplicate_texts())) + [
        (1_000 + i, "Hot  COPY\tof words") for i in range(150)
    ]
    rows += [(-1, None), (-2, ""), (-3, " \n"), (-4, "hot copy of words")]
    rows += [(-5, "É"), (-6, "é"), (-7, "a\xa0b"), (-8, "a b")]
    rows += [
        (None, rows[0][1] + " more"),
        (None, "no id"),
        rows[5],
        (5, "the same id but another text"),
    ]
    rows += [
        (2_000, " ".join(long_doc)),
        (2_001, " ".join(apply_random_edits(rng, long_doc, 300))),
    ]
    expected = brute_force_near_duplicates(rows, 85)
    assert 100 < sum(is_retained for *_, is_retained in expected) < 250
    assert sorted_rows(
        near_duplicates(make_documents(spark, rows), JaccardSimilarity(0.85))
    ) == sorted_rows(expected)


def test_keeps_one_document_per_component(spark):
    base = random_words(random.Random(2), 24)
    rows = [
        (3, " ".join(base)),
        (7, " ".join(base[:20])),
        (1, " ".join(base[5:])),
        (2, None),
        (4, ""),
    ]
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted_rows(
        deduped_df.select("doc_id")
    ) == [(1,), (2,), (3,), (4,)]
    assert_extra_columns_preserved(deduped_df)


def test_prefix_filter_has_no_false_negatives_and_prunes_partial_overlaps(spark):
    texts = make_near_duplicate_texts()
    similarity = JaccardSimilarity(0.85)
    rows = [
        (i, i // 3, similarity.shingles(text.encode()).tolist())
        for i, text in enumerate(texts)
    ]
    shingles_df = spark.createDataFrame(
        rows, "node bigint, label bigint, shingles array<bigint>"
    )
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in prefix_candidates(shingles_df, similarity).collect()
    }
    shingle_sets = list(map(shingle_set, texts))
    cross_label_pairs = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if a // 3 != b // 3
    ]
    similar_pairs = {
        (a, b)
        for a, b in cross_label_pairs
        if is_similar(shingle_sets[a], shingle_sets[b], 85)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert all(a // 3 != b // 3 for a, b in candidate_pairs)
    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    prunable_nodes = {
        i
        for i, shingles in enumerate(shingle_sets)
        if sum(doc_freq[shingle] == 1 for shingle in shingles) > 0.15 * len(shingles)
    }
    assert len(prunable_nodes) > 20 and prunable_nodes.isdisjoint(
        node for pair in candidate_pairs for node in pair
    )


def test_half_key_collision_rate_matches_theoretical_probability():
    rng = random.Random(3)
    banding = TensoredBanding(JaccardSimilarity(0.8), 1e-6)
    collision_rates = []
    for _ in range(400):
        base = random_words(rng, 104)
        left_keys, right_keys = (
            banding.sketch(" ".join(text).encode())[2] for text in (base, base[:84])
        )
        collision_rates.append((left_keys == right_keys).reshape(2, -1).mean(axis=1))
    assert (
        sum(map(sum, collision_rates)) / 800 == pytest.approx(0.8**3, abs=0.02)
        and min(map(min, collision_rates)) > 0
    )
    assert 2 * (1 - 0.8**3) ** banding.collection_size <= 1e-6


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []
