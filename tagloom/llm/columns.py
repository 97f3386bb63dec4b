"""Adding columns that Python tasks compute from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tagloom.session import ship_package


def add_columns(
    df: DataFrame,
    added: str,
    task: Callable[[], Callable[[pa.RecordBatch], list]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed in tasks.

    ``task`` runs once per task and returns a function from a batch to one
    list (or Arrow array) per added column. ``keep`` names the input columns
    to carry over (all of them by default). An input column whose name equals
    an added one, in any case, is replaced.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([df.schema[c] for c in kept] + list(new.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new.fields]
        compute = task()
        for batch in batches:
            values = compute(batch)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            arrays += [
                v.cast(t) if isinstance(v, pa.Array) else pa.array(v, type=t)
                for v, t in zip(values, types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=kept + new.names)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str | None]:
    """The values of a text column of a batch."""
    return batch.column(batch.schema.get_field_index(column)).to_pylist()
