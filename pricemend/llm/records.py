"""Row-at-a-time processing of sorted partitions, using Arrow batches for data transfer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricemend.llm.batches import Batches

Records = Iterator[tuple]

_RECORDS_PER_BATCH = 2048


def map_records(
    df: DataFrame, func: Callable[[Records], Records], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, which yields tuples matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        results = func(
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
