import pyarrow as pa
import pytest

from lanewise.llm.tasks import (
    SLICE_BYTES,
    rebatch,
    iter_slices,
    small_batches,
    use_small_batches,
)

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_iter_slices_preserves_rows_and_isolates_oversized_row():
    texts = ["a" * 10] * 50 + ["b" * 1000] + ["c" * 10] * 50
    chunks = list(iter_slices(pa.array(texts), 100))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


@pytest.mark.parametrize("rows_per_batch", [1, 7, 500])
def test_rebatch_preserves_rows_and_fills_batches(rows_per_batch):
    table = pa.table({"text": [f"{i:06d}" for i in range(200)] + ["b" * 1000, "c"]})
    batches = list(rebatch(table.to_batches(rows_per_batch), 500))
    assert pa.Table.from_batches(batches) == table
    assert all(batch.nbytes <= 500 or len(batch) == 1 for batch in batches)
    assert len(batches) <= 9
    assert list(rebatch([], 500)) == []


@pytest.mark.parametrize("own", [None, "12345"])
def test_small_batches_restores_session_config_on_exit(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(ARROW_BATCH_BYTES_KEY, own)
    with pytest.raises(KeyError), small_batches(session):
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == (own or str(2 * SLICE_BYTES))
        raise KeyError
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) == own


def test_use_small_batches_does_not_override_configured_batch_size(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(ARROW_BATCH_BYTES_KEY, "12345")
    for session in (default_session, configured_session):
        use_small_batches(session)
    assert default_session.conf.get(ARROW_BATCH_BYTES_KEY) == str(2 * SLICE_BYTES)
    assert configured_session.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"
