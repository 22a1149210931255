"""Test that the Bloom filter has no false negatives and few false positives."""

from tillwatch.llm.sieve import apply_bloom_filter


def test_keeps_each_matching_row_once_with_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_200
