"""Distributed prefix sums over a global sort order."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcarbon.llm.scratch import Store
from fleetcarbon.llm.workers import Batches, map_batches


def compute_exclusive_prefix_sums(
    df: DataFrame,
    sort_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    values: Mapping[str, Column],
    store: Store,
) -> tuple[DataFrame, dict[str, int]]:
    """Return `passthrough_cols` with the exclusive prefix sum of each non-negative value, plus the grand totals.

    Rows are range-partitioned and sorted once, then summed within each partition. Only per-partition totals are
    collected, to offset later partitions. `sort_cols` should be nearly unique, since equal keys share a partition.
    """
    names = list(values)
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ordered = ordered.select(
        *passthrough_cols,
        *[value.cast("bigint").alias(name) for name, value in values.items()],
    )

    def add_running_totals(batches: Batches) -> Batches:
        running_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                cumsum = running_totals[name] + np.cumsum(batch[name].to_numpy())
                batch, running_totals[name] = (
                    batch.append_column(f"{name}_through", pa.array(cumsum)),
                    cumsum[-1],
                )
            yield batch.append_column(
                "part",
                pa.array(np.full(batch.num_rows, TaskContext.get().partitionId())),
            )

    sums_ddl = "".join(f", {name}_through bigint" for name in names)
    local_sums = store(
        map_batches(
            ordered,
            add_running_totals,
            f"{ordered.schema.toNullable().toDDL()}{sums_ddl}, part bigint",
        )
    )
    totals = (
        local_sums.groupBy("part")
        .agg(*[F.max(f"{name}_through").alias(name) for name in names])
        .toArrow()
    )
    totals = {
        name: column.to_numpy()
        for name, column in zip(totals.column_names, totals.sort_by("part").columns)
    }
    offsets = {
        f"{name}_offset": np.cumsum(totals[name]) - totals[name] for name in names
    }
    partition_offsets = df.sparkSession.createDataFrame(
        pa.table({"part": totals["part"], **offsets})
    )
    prefix_sums = [
        (F.col(f"{name}_offset") + F.col(f"{name}_through") - F.col(name)).alias(name)
        for name in names
    ]
    result = local_sums.join(F.broadcast(partition_offsets), "part").select(
        *passthrough_cols, *prefix_sums
    )
    return result, {name: int(totals[name].sum()) for name in names}
