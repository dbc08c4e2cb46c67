"""Row functions written in Python, applied in Arrow batches.

For logic that built-in expressions cannot state, ``apply_rows`` wraps a
plain function of one row (a dict of column values) into a vectorised Arrow
UDF over a struct of the named columns. Prefer built-in expressions where
they exist: they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_rows(fn: Callable[[dict], object], cols: Sequence[str],
               return_type: DataType) -> Column:
    """A column computed by ``fn(row_dict)`` for every row, in Arrow batches.

    Each value has the Python type of its column, whatever other rows hold; NULL is
    None. An error in ``fn`` ends the job.
    """
    kind = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def _apply(batch: pa.Array) -> pa.Array:
        return pa.array([fn(row) for row in batch.to_pylist()], kind)

    return _apply(F.struct(*[F.col(c) for c in cols]))
