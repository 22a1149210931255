"""Test that Arrow batch sizes are capped and an explicit session setting is respected."""

import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.columns import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    use_small_arrow_batches,
)


def measure_batch_sizes(session, num_rows, length):
    def sum_text_bytes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts_df = session.range(0, num_rows, 1, 1).selectExpr(
        "id doc_id", f"repeat('x', {length}) text"
    )
    use_small_arrow_batches(session)
    return [
        row.size for row in texts_df.mapInArrow(sum_text_bytes, "size long").collect()
    ]


def test_batch_size_is_capped_without_data_loss(spark):
    sizes = measure_batch_sizes(spark.newSession(), 200, 100_000)
    assert sum(sizes) == 200 * 100_000
    assert max(sizes) <= ARROW_BATCH_BYTES + 100_000


def test_text_exceeding_batch_limit_is_not_split(spark):
    assert measure_batch_sizes(spark.newSession(), 1, ARROW_BATCH_BYTES + 9) == [
        ARROW_BATCH_BYTES + 9
    ]


def test_explicit_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "32m")
    assert measure_batch_sizes(session, 200, 100_000) == [200 * 100_000]
