import random
from collections import Counter, defaultdict
from itertools import combinations, compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filinglake.llm import jaccard
from filinglake.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from filinglake.llm.jobs import near_duplicate_classes
from filinglake.llm.token_groups import TokenGroup
from tests.llm.corpora import (
    ODD_TEXTS,
    ascii_lower,
    replace_random_words,
    extra_columns_preserved,
    random_text,
    split,
    with_extra_columns,
)


def reference_jaccard_clusters(rows, width=5, threshold_pct=75):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_idx, (doc_id, text) in enumerate(rows):
        words = split(ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(row_idx)

    neighbours, degrees = defaultdict(set), []
    for row_idx, ((doc_id, _), shingles) in enumerate(zip(rows, shingle_sets)):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != row_idx
        )
        linked = [
            other
            for other, n in overlaps.items()
            if 100 * n >= threshold_pct * len(shingles | shingle_sets[other])
        ]
        linked = [] if doc_id is None else linked
        neighbours[doc_id] |= {rows[other][0] for other in linked}
        degrees.append(len(linked))

    def find_component_id(doc_id):
        visited = {doc_id}
        while (
            frontier := set().union(*(neighbours[node] for node in visited)) - visited
        ):
            visited |= frontier
        return min(visited)

    return Counter(
        (row[0], len(shingles), find_component_id(row[0]), n)
        for row, shingles, n in zip(rows, shingle_sets, degrees)
    )


def make_near_duplicate_corpus(seed):
    """Generate near-duplicate clusters, an edit chain, texts sharing a passage, and exact duplicates, with random IDs."""
    rng, texts = random.Random(seed), list(ODD_TEXTS)
    for cluster_size, n_words in [(40, 100), (8, 300), (3, 30), (3, 12_000)]:
        original = random_text(rng, n_words)
        texts += [
            replace_random_words(rng, original, rng.randrange(n_words // 30 + 2))
            for _ in range(cluster_size)
        ]
    texts.append(random_text(rng, 100))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    passage = random_text(rng, 60)
    texts += [f"{random_text(rng, rng.randrange(25))} {passage}" for _ in range(30)]
    texts += [random_text(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)]
    texts += rng.choices(texts, k=25)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 55, group_sets=4, group_tokens=2000)],
)
def test_join_matches_brute_force(frame, similarity):
    rows = make_near_duplicate_corpus(similarity.width)
    rows += [
        rows[20],
        (None, rows[20][1]),
        (None, None),
        (900, rows[52][1]),
        (900, rows[70][1]),
    ]
    documents = with_extra_columns(
        frame(rows).repartition(3), "set_id", "root", "n_shingles"
    )
    expected = reference_jaccard_clusters(
        rows, similarity.width, similarity.threshold_pct
    )
    assert (
        Counter(map(tuple, jaccard_join(documents, similarity).collect())) == expected
    )


def test_components_are_unchanged_without_link_counts(frame):
    rows = make_near_duplicate_corpus(11)
    actual = jaccard_join(
        frame(rows), SimilarityConfig(group_sets=4), count_links=False
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[:3] for row in reference_jaccard_clusters(rows)
    )


@pytest.fixture
def pairs(monkeypatch):
    """Capture the DataFrames of candidate group pairs generated during a join."""
    captured = []
    find_pairs = jaccard._candidate_pairs
    monkeypatch.setattr(
        jaccard,
        "_candidate_pairs",
        lambda *args: captured.append(find_pairs(*args)) or captured[-1],
    )
    return captured


def test_connected_cluster_avoids_all_pairs_group_comparison(frame, pairs):
    rng = random.Random(12)
    original = random_text(rng, 200)
    documents = frame([replace_random_words(rng, original, 1) for _ in range(800)])
    rows = jaccard_join(
        documents, SimilarityConfig(group_sets=8), count_links=False
    ).collect()
    assert {row.component_id for row in rows} == {0}
    assert sum(pairs_df.count() for pairs_df in pairs) < 500


def test_candidate_pairs_scale_near_linearly_for_loosely_similar_documents(
    frame, pairs
):
    rng, pair_counts = random.Random(14), []
    original = random_text(rng, 200)
    for n_copies in (4000, 16_000):
        documents = frame(
            [replace_random_words(rng, original, 3) for _ in range(n_copies)]
        )
        rows = jaccard_join(documents, count_links=False).collect()
        assert {row.component_id for row in rows} == {0}
        pair_counts.append(
            n_copies // SimilarityConfig.group_sets
            + sum(pairs_df.count() for pairs_df in pairs)
        )
        pairs.clear()
    assert pair_counts[1] <= 5 * pair_counts[0]


def test_counts_links_of_highly_similar_documents_without_pairwise_comparison(
    frame, pairs
):
    rng = random.Random(13)
    original = random_text(rng, 100)
    texts = [replace_random_words(rng, original, 1) for _ in range(400)] + [
        replace_random_words(rng, original, 2),
        original,
        original,
    ]
    rows = [*enumerate(texts), (5, texts[400])]
    actual = jaccard_join(frame(rows), SimilarityConfig(group_sets=4)).collect()
    assert Counter(map(tuple, actual)) == reference_jaccard_clusters(rows)
    # An all-pairs comparison of the cluster's 100 groups would produce about 5,000 pairs.
    assert sum(pairs_df.count() for pairs_df in pairs) < 500


@given(
    st.lists(st.sets(st.integers(0, 29), max_size=8), min_size=2, max_size=8),
    st.integers(1, 100),
)
def test_sets_close_to_centre_meet_pairwise_threshold(differences, threshold_pct):
    token_sets = [set(range(20)) ^ difference for difference in differences]
    indices = range(len(differences))
    group = TokenGroup.of(
        indices, indices, indices, [np.array(sorted(tokens)) for tokens in token_sets]
    )
    for left, right in combinations(
        compress(token_sets, group.close_to(np.arange(20), threshold_pct)), 2
    ):
        assert 100 * len(left & right) >= threshold_pct * len(left | right)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(frame):
    words = [f"w{n}" for n in range(44)]
    other_words = [f"v{n}" for n in range(45)]
    rows = [
        (5, " ".join(words)),
        (2, " ".join(words[:34])),
        (7, " ".join(other_words)),
        (6, " ".join(other_words[:34])),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (9, "TWICE"),
        (10, None),
        (11, None),
        (None, "twice"),
    ]
    deduplicated = drop_near_duplicates(
        with_extra_columns(frame(rows), "rows", "row", "leads")
    ).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        10,
        11,
        2,
        6,
        7,
        8,
        None,
    ]
    assert extra_columns_preserved(deduplicated, "rows", "row", "leads")


def test_empty_table(frame):
    assert jaccard_join(frame([])).isEmpty()


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    expected = reference_jaccard_clusters(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert (
        Counter(
            map(
                tuple,
                near_duplicate_classes(spark, sample_dir, count_links=True).collect(),
            )
        )
        == expected
    )
    assert sorted(near_duplicate_classes(spark, sample_dir).collect()) == sorted(
        row[:3] for row in expected.elements()
    )
