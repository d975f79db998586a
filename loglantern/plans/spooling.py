"""Output spooling that avoids large writes to the JVM while a task is still receiving input from it."""

import tempfile
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BYTES_IN_MEMORY = 16 << 20


def spooled(func: BatchFunction) -> BatchFunction:
    """Wrap a `mapInArrow` function to buffer its output until it has consumed its input.

    Input and output share one socket, which can deadlock when it is full in both directions. Output
    larger than the in-memory limit spills to an anonymous per-task temporary file.
    """

    def spool_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        if (first_batch := next(results, None)) is None:
            return
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with tempfile.SpooledTemporaryFile(_BYTES_IN_MEMORY) as spool:
            with pa.ipc.new_stream(
                spool, first_batch.schema, options=options
            ) as writer:
                for batch in chain([first_batch], results):
                    writer.write_batch(batch)
            spool.seek(0)
            yield from pa.ipc.open_stream(
                spool, options=pa.ipc.IpcReadOptions(use_threads=False)
            )

    return spool_output
