from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meteoseries.llm import near_duplicates, queries
from meteoseries.llm.components import connected_components
from meteoseries.llm.minhash import MinHash
from meteoseries.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from meteoseries.llm.scratch import ScratchDirectory
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    read_sample_rows,
    with_edge_case_rows,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def brute_force_near_duplicates(rows, shingle_size):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    inverted_index, labels = defaultdict(list), {doc_id: doc_id for doc_id in ids}
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set if ids[i] is not None else ():
            inverted_index[shingle].append(i)
    for left, right in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((labels[ids[left]], labels[ids[right]]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingle_set in zip(ids, shingle_sets)
    ]


def test_query_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample)]
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample),
        brute_force_near_duplicates(rows, 4),
    )


@pytest.mark.parametrize("slices_worth_tiling", [1, 100])
def test_finds_all_near_duplicates_in_oversized_buckets(
    spark, monkeypatch, slices_worth_tiling
):
    monkeypatch.setattr(near_duplicates, "_SLICES_WORTH_TILING", slices_worth_tiling)
    base = prose(150, 1)
    passage = prose(100, 2)
    chain = [prose(120, 3)]
    for step in range(12):
        chain.append(replace_words(chain[-1], 2, step))
    variants = [replace_words(base, 1 + seed % 4, seed) for seed in range(60)]
    shared_passage_texts = [
        f"{passage} {prose(15, seed // 2)} {seed}" for seed in range(60)
    ]
    texts = [*chain, *variants, *shared_passage_texts]
    Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), cell_weight=6),
        brute_force_near_duplicates(rows, 5),
    )


def test_documents_sharing_only_a_passage_are_not_tiled(spark, monkeypatch):
    tiled_doc_counts = []
    original_tiles = near_duplicates._ComponentBuilder._tiles

    def tiles_spy(builder, groups, slices):
        tiled_doc_counts.append(groups.select("doc_id").distinct().count())
        return original_tiles(builder, groups, slices)

    monkeypatch.setattr(near_duplicates._ComponentBuilder, "_tiles", tiles_spy)
    monkeypatch.setattr(near_duplicates, "_SLICES_WORTH_TILING", 1)
    docs_df = documents(
        spark,
        [(seed, f"{prose(100, -1)} {prose(15, seed + 2)}") for seed in range(200)],
    )
    assert find_near_duplicates(docs_df, cell_weight=10).filter("kept").count() == 200
    assert tiled_doc_counts == [0]


def test_handles_edge_case_rows_and_similarity_threshold_boundary(spark):
    words = [f"w{i}" for i in range(14)]
    long_text = prose(60_000, 4)
    boundary_rows = [
        (7, " ".join(words)),
        (8, " ".join(words[:12])),
        (9, " ".join(words[3:])),
    ]
    case_and_length_rows = [
        (10, "Two\tWORDS"),
        (11, "two words"),
        (12, "É"),
        (13, "é"),
        (14, ""),
        (15, long_text),
        (16, f"{long_text} end"),
    ]
    rows = with_edge_case_rows(
        [(5, prose(60, 5)), (6, prose(60, 6)), *boundary_rows, *case_and_length_rows]
    )
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert_rows_equal(actual, brute_force_near_duplicates(rows, 5))
    assert {row.doc_id for row in actual if not row.kept} == {6, 8, 11, 16}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(100, 1)
    expected_rows = [(1, text), (3, prose(100, 2)), (4, None), (None, text)]
    docs_df = documents(
        spark, [*expected_rows, (1, text), (2, replace_words(text, 1, 1))]
    )
    assert_rows_equal(drop_near_duplicates(docs_df), documents(spark, expected_rows))


def test_sequential_test_prunes_only_dissimilar_candidates():
    minhash, base = MinHash(), prose(400, 1)
    sets = minhash.shingle_sets(
        pa.array(
            [base, *(replace_words(base, 1 + seed % 40, seed) for seed in range(400))]
        )
    )
    sketches = minhash.sign(sets)[1]
    sizes = np.array(list(map(len, sets)))
    single_bucket = np.zeros((len(sets), 1), int)
    pairs = minhash.likely_pairs(single_bucket, sketches, sizes, np.arange(len(sets)))
    candidates = {i for left, right in pairs for i in right[left == 0]}
    jaccard = dict(
        enumerate(
            len(np.intersect1d(sets[0], other)) / len(np.union1d(sets[0], other))
            for other in sets
        )
    )
    assert {
        i for i, similarity in jaccard.items() if i and similarity >= 0.8
    } <= candidates
    assert min(jaccard.values()) < 0.5 < min(jaccard[i] for i in candidates)


def test_pruning_bounds_match_beta_posterior():
    minhash = MinHash(miss_probability=1e-3)
    rates = np.linspace(0, 1, 200_001)

    def tail_probability(matches, trials):
        density = rates**matches * (1 - rates) ** (trials - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    for stage, min_matches in enumerate(minhash.least_matches(), start=1):
        assert (
            tail_probability(min_matches - 1, 32 * stage)
            < 1e-3 / 8
            <= tail_probability(min_matches, 32 * stage)
        )
    assert (
        MinHash.tuned(5, 0.8) == MinHash()
        and MinHash.tuned(5, 0.5).band_miss_probability() < 1e-5
    )
    with pytest.raises(ValueError):
        MinHash(bands=100)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(150, 160)),
        (7, 7),
        (300, 300),
    ]
    with ScratchDirectory(spark) as scratch:
        actual_df = connected_components(
            spark.createDataFrame(edges, "one long, other long"), scratch
        )
        assert_rows_equal(
            actual_df,
            [(node, 0) for node in range(1, 100)]
            + [(node, 150) for node in (*range(151, 160), 200)],
        )
