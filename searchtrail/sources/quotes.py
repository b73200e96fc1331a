"""Quote state tracking for multiline fields within the splits of a CSV file.

This is a prefix scan over a task's rows. A window function would shuffle the text, so an Arrow UDF
runs the scan within the partition. The UDF receives three scalars per line, never the text itself.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE_STATE_SCHEMA = "struct<ends_open: boolean, record_start: bigint>"


def track_quote_state(split_id: Column, opens: Column, stays_open: Column) -> Column:
    """Return each line's ``index`` in its split and its quote state for both initial states.

    The ``outside`` and ``inside`` states assume the split begins outside or inside a quoted field.
    ``opens`` and ``stays_open`` indicate whether a line ends inside quotes when it starts outside
    or inside them, respectively. Each state holds ``ends_open`` and ``record_start``, the index of
    the record's first line, or -1 if the record starts before the split.
    """
    return_type = f"struct<index: bigint, outside: {_QUOTE_STATE_SCHEMA}, inside: {_QUOTE_STATE_SCHEMA}>"
    return arrow_udf(_track_quote_state_batches, return_type).asNondeterministic()(
        split_id, opens, stays_open
    )


def _track_quote_state_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    as_struct = pa.StructArray.from_arrays
    current_split, line_count, states = None, 0, []
    for batch in batches:
        split_ids, opens, stays_open = map(np.asarray, batch)
        chunks = []
        for rows in np.split(
            np.arange(len(split_ids)),
            np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
        ):
            if split_ids[rows[0]] != current_split:
                current_split, line_count, states = (
                    split_ids[rows[0]],
                    0,
                    [(False, -1), (True, -1)],
                )
            line_indices = line_count + np.arange(len(rows))
            line_states = [
                _propagate_quote_state(
                    line_indices, opens[rows], stays_open[rows], *state
                )
                for state in states
            ]
            line_count, states = line_count + len(rows), [
                (ends_open[-1], starts[-1]) for ends_open, starts in line_states
            ]
            state_structs = [
                as_struct(arrays, ["ends_open", "record_start"])
                for arrays in line_states
            ]
            chunks.append(
                as_struct(
                    [line_indices, *state_structs], ["index", "outside", "inside"]
                )
            )
        yield pa.concat_arrays(chunks)


def _propagate_quote_state(
    line_indices: np.ndarray,
    opens: np.ndarray,
    stays_open: np.ndarray,
    was_open: bool,
    record_start: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``ends_open`` and ``record_start`` for each line from the given initial state.

    A line preserves the quote state, toggles it or resets it to a fixed value. Its final state is
    therefore that of the last reset (or the initial state), inverted once per subsequent toggle.
    """
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(line_indices)), -1)
    )
    ends_open = (
        np.where(last_reset >= 0, (opens ^ toggle_parity)[last_reset], was_open)
        ^ toggle_parity
    )
    starts_open = np.append(was_open, ends_open[:-1])
    return ends_open, np.maximum.accumulate(
        np.where(starts_open, record_start, line_indices)
    )
