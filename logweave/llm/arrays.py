"""Build the Arrow arrays that the operators' vectorised functions return."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def struct_lists(rows_of_each: Iterable[list[tuple] | None], fields: dict[str, pa.DataType]) -> pa.Array:
    """An array with one list of structs per input row, from the rows' tuples."""
    flat: list[tuple] = []
    ends = [0]
    for rows in rows_of_each:
        flat.extend(rows or ())
        ends.append(len(flat))
    columns = list(zip(*flat)) if flat else [()] * len(fields)
    values = [pa.array(c, type=t) for c, t in zip(columns, fields.values())]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.StructArray.from_arrays(values, names=list(fields)))


def signed(values: Iterable[int]) -> list[int]:
    """Unsigned 64-bit values as the signed ones that a long column holds."""
    return np.fromiter(values, np.uint64).view(np.int64).tolist()
