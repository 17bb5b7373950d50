"""Arrow batch processing, Bloom filtering by id and connected components."""

import random
from itertools import pairwise

import pytest

from matchlake.llm.stars import contract_to_stars
from matchlake.llm.steps import map_batches, split_by_bloom_filter
from tests.compare import collect_sorted_rows


def test_map_batches_limits_batch_size_without_truncating_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield [[sum(map(len, batch["text"].to_pylist()))]]

    docs_df = spark.range(0, 300, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    sizes = [
        row.size
        for row in map_batches(docs_df, measure_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) == 30_000_000
    assert max(sizes) < 5_000_000


@pytest.mark.parametrize("named_ids", [[], [7, 7], list(range(-5000, 5000, 3))])
def test_bloom_filter_split_is_lossless_with_few_false_positives(spark, named_ids):
    docs_df = spark.range(-5000, 5000).selectExpr("id AS doc_id", "string(id) AS text")
    ids_df = spark.createDataFrame([(n,) for n in named_ids], "doc_id long")
    candidates, unmatched = split_by_bloom_filter(docs_df, ids_df)
    assert candidates.columns == unmatched.columns == docs_df.columns
    candidates, unmatched = (
        [row.doc_id for row in df.collect()] for df in (candidates, unmatched)
    )
    assert sorted(candidates + unmatched) == list(range(-5000, 5000))
    assert set(named_ids) <= set(candidates)
    assert len(candidates) <= len(named_ids) + 10


def test_chains_hubs_and_cycles_contract_to_stars_rooted_at_min_id(spark):
    chain = random.Random(0).sample(range(-10, 10), 20)
    edges = [tuple(sorted(pair)) for pair in pairwise(chain)]
    edges += [(n, 150) for n in range(100, 150)]
    edges += [(200, 201), (200, 201), (201, 202), (200, 202)]
    stars_df = contract_to_stars(spark.createDataFrame(edges, "low long, high long"))
    components = [range(-10, 10), range(100, 151), range(200, 203)]
    assert sorted(collect_sorted_rows(stars_df)) == [
        (ids[0], n) for ids in components for n in ids[1:]
    ]


def test_star_contraction_handles_empty_graph(spark):
    assert contract_to_stars(spark.createDataFrame([], "low long, high long")).isEmpty()
