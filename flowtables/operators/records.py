"""Record routing: send each row to one exclusive output and to every
matching extra output, in a single pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, cases: Mapping[str, Column], default: str,
          copies: Mapping[str, Column] | None = None, col: str = "route") -> DataFrame:
    """One row per (row, output): the first matching case (else ``default``)
    plus each matching copy. A NULL predicate counts as false.

    Writing the result partitioned by ``col`` delivers every output from one
    scan instead of one filter and scan per output.
    """
    main = F.lit(default)
    for name, pred in reversed(list(cases.items())):
        main = F.when(F.coalesce(pred, F.lit(False)), F.lit(name)).otherwise(main)
    extras = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in (copies or {}).items()]
    return df.withColumn(col, F.explode(F.array_compact(F.array(main, *extras))))
