"""Multi-row state per key in Spark's state store, which built-in streaming aggregations cannot hold."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Changelog column: 1 for the rows of a key's new state, -1 for the retracted rows of its previous state.
SIGN_COLUMN = "sign"
# Spark limits the batches it exchanges with Python by row count, and here one row holds a key's entire state.
# Start streams that use `fold_by_key` with this Arrow batch size instead of Spark's default of 10,000.
STATES_PER_BATCH = 128
# Deserialized rows are processed in batches of about this size.
TARGET_BATCH_BYTES = 4 << 20
# Larger payloads are compressed. Uncompressed ones are detected by the marker that starts every Arrow IPC message.
MAX_UNCOMPRESSED_BYTES = 4096
_ARROW_MARKER = b"\xff\xff\xff\xff"


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    buffer = rows.serialize()
    return (
        buffer.to_pybytes()
        if buffer.size <= MAX_UNCOMPRESSED_BYTES
        else pa.compress(buffer, "zstd", asbytes=True)
    )


def _rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches, flushing as soon as they reach `TARGET_BATCH_BYTES`. Never yields an empty batch."""
    buffered, buffered_bytes = [], 0
    for batch in (batch for batch in batches if batch.num_rows):
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def fold_by_key(
    stream: DataFrame,
    key: str,
    combine: Callable[[pa.Table], pa.Table],
    retract: bool = False,
) -> DataFrame:
    """Maintain a running `combine` of all rows per non-null `key`, and emit it whenever the key receives new rows.

    `combine` reduces rows of any number of keys to fewer rows with the same schema, and must be associative and
    commutative. It also runs map-side before the shuffle, so a hot key shuffles only partial aggregates.
    With `retract`, the rows of the previous state are also emitted as retractions. The output mode is `update`.
    """
    arrow_schema = pa.schema(
        {field.name: field.type for field in to_arrow_schema(stream.schema)}
    )

    def combine_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = (
            combine(pa.Table.from_batches(batches))
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )
        return pa.concat_batches(rows.to_batches())

    def deserialize_rows(payload: bytes) -> pa.RecordBatch:
        if not payload.startswith(_ARROW_MARKER):
            payload = pa.input_stream(pa.py_buffer(payload), "zstd").read()
        return pa.ipc.read_record_batch(pa.py_buffer(payload), arrow_schema)

    def combine_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            combine_batches([batch]).sort_by(key) for batch in _rebatch_by_size(batches)
        ):
            key_runs = pc.run_end_encode(rows[key])
            payloads = [
                _serialize_rows(rows[start:end])
                for start, end in pairwise([0, *key_runs.run_ends.tolist()])
            ]
            yield pa.record_batch({key: key_runs.values, "packed": payloads})

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        payloads = [bytes(state.get[0])] if state.exists else []
        retractions = [(payload, -1) for payload in payloads if retract]
        for pdf in pdfs:
            payloads = [
                _serialize_rows(
                    combine_batches(
                        [
                            deserialize_rows(payload)
                            for payload in (*payloads, *pdf["packed"])
                        ]
                    )
                )
            ]
        state.update(tuple(payloads))
        yield pd.DataFrame(
            [*retractions, (payloads[0], 1)], columns=["packed", SIGN_COLUMN]
        )

    def deserialize_with_sign(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, sign in zip(batch["packed"], batch[SIGN_COLUMN]):
                rows = deserialize_rows(payload.as_py())
                yield rows.append_column(SIGN_COLUMN, pa.repeat(sign, rows.num_rows))

    def deserialize_and_rebatch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _rebatch_by_size(deserialize_with_sign(batches))

    serialized_df = stream.mapInArrow(
        combine_and_serialize, f"{stream.select(key).schema.toDDL()}, packed binary"
    )
    updates_df = serialized_df.groupBy(key).applyInPandasWithState(
        update_state,
        f"packed binary, {SIGN_COLUMN} int",
        "packed binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates_df.mapInArrow(
        deserialize_and_rebatch,
        from_arrow_schema(arrow_schema).add(SIGN_COLUMN, "integer"),
    )
