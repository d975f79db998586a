"""Tests for spooling, which buffers a task's output until its input is fully consumed."""

import pyarrow as pa
import pytest

from loglantern.plans.spooling import spooled


@pytest.mark.parametrize("bytes_in_memory", [1, 1 << 20])
def test_yields_all_batches_only_after_input_is_exhausted(monkeypatch, bytes_in_memory):
    monkeypatch.setattr("loglantern.plans.spooling._BYTES_IN_MEMORY", bytes_in_memory)
    batches = [pa.record_batch({"term": [f"term {n}", None]}) for n in range(5)]
    input_iter = iter(batches)
    output_iter = spooled(iter)(input_iter)
    first_batch = next(output_iter)
    assert next(input_iter, None) is None
    assert [first_batch, *output_iter] == batches


def test_empty_input_yields_no_batches():
    assert not list(spooled(iter)(iter([])))
