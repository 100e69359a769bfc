"""Running sums in a global order, without putting a whole group in one task.

A window ``partitionBy(group).orderBy(...)`` streams each group through one
task; a group that grows with the data (all SKUs of a large site) then
lands on one executor.  ``ordered_running_sum`` spreads the work instead:

1. range-partition the rows by (group, order) into blocks; a large group
   spans several blocks, and the sample-based bounds keep blocks balanced;
2. sort each block and take running sums per group inside it (one
   vectorised pass over the block's Arrow batches);
3. checkpoint, which pins each row to its block (on the cluster's shared
   checkpoint folder, so lost executors do not lose it);
4. per group, offset each block by the totals of the group's earlier blocks
   (a window over one row per block of the group) and add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import ensure_checkpoint_dir


def _make_block_sums(group: list[str], value: str):
    """Per-block running sums as a closure (shipped to executors by value)."""
    def block_sums(batches):
        import pandas as pd
        from pyspark import TaskContext

        block = TaskContext.get().partitionId()
        carry: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group].astype(object).where(pdf[group].notna(), None)
            key_tuples = list(map(tuple, keys.to_numpy()))
            vals = pdf[value].fillna(0).astype("int64").to_numpy()
            local = pd.Series(vals).groupby(pd.Series(key_tuples, dtype=object),
                                            sort=False).cumsum().to_numpy()
            start = pd.Series([carry.get(k, 0) for k in key_tuples], dtype="int64").to_numpy()
            out = pdf.copy()
            out["_block"] = block
            out["_local"] = local + start
            last = pd.DataFrame({"k": key_tuples, "v": out["_local"].to_numpy()})
            for k, v in last.groupby("k", sort=False)["v"].last().items():
                carry[k] = int(v)
            yield out

    return block_sums


def ordered_running_sum(df: DataFrame, group: list[str], order: list[Column], value: str,
                        out: str = "running", blocks: int | None = None) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` over the group's rows up to this row in ``order``.

    ``order`` must make rows unique within a group (add a key column as the
    last tie-breaker); ``value`` is a 64-bit integer column.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = blocks or max(spark.sparkContext.defaultParallelism, 1)
    keys = [F.col(g) for g in group]
    ranged = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    schema = T.StructType(df.schema.fields + [T.StructField("_block", T.IntegerType()),
                                              T.StructField("_local", T.LongType())])
    rows = ranged.mapInPandas(_make_block_sums(group, value), schema).checkpoint(eager=True)
    totals = rows.groupBy("_block", *group).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_block_total"))
    earlier = (Window.partitionBy(*group).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_block", *group,
                            F.coalesce(F.sum("_block_total").over(earlier), F.lit(0))
                            .alias("_offset"))
    r, o = rows.alias("_r"), offsets.alias("_o")
    cond = [F.col("_r._block") == F.col("_o._block")] + [
        F.col(f"_r.`{g}`").eqNullSafe(F.col(f"_o.`{g}`")) for g in group]
    return (r.join(o, cond)
            .select(*[F.col(f"_r.`{c}`") for c in df.columns],
                    (F.col("_r._local") + F.col("_o._offset")).alias(out)))
