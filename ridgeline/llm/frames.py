"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ridgeline.session import fresh_path, remove_created_path


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], Sequence], fields: str,
              keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """Run ``compute`` on the whole texts of each Arrow batch, inside the tasks.

    It gets the text column and returns one array for each of ``fields`` (a DDL
    list). The columns named in ``keep`` (default: all) come back inside the
    struct column ``row``, so no column of ``docs`` can clash with a result.
    """
    added = T.StructType.fromDDL(fields)
    kept = F.struct(*[docs[c] for c in (docs.columns if keep is None else keep)])
    source = docs.select(kept.alias("row"), docs[text].cast("string").alias("text"))
    kinds = [to_arrow_type(field.dataType) for field in added.fields]
    schema = T.StructType([source.schema["row"], *added.fields])

    def run(batches):
        for batch in batches:
            results = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                       for x, kind in zip(compute(batch.column(1)), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *results],
                                             names=["row", *added.names])

    return source.mapInArrow(run, schema)


_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and read them back, which cuts their lineage."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    found = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _STORED[found] = path
    return found


def discard(*tables: DataFrame) -> None:
    """Delete the files of stored tables that no later step reads."""
    for table in tables:
        remove_created_path(table.sparkSession, _STORED.pop(table))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that models never learn from, by a hash of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def bounded_sample(rows: DataFrame, count: int, bound: int, key: str) -> DataFrame:
    """About ``bound`` of ``count`` rows (all, if fewer), chosen by a hash of ``key``."""
    share = min(1.0, bound / max(count, 1))
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))
