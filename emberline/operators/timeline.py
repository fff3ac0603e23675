"""Next-timestamp lookup for data already reduced to one row per key and time step.

No sampling is needed to handle key skew: a slab (a time bucket of SLAB_STEPS steps) holds at most
that many rows per key. Window functions run within each slab, then again over the boundary rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, lead

from emberline.functions.times import window_start

SLAB = "_slab"
SLAB_STEPS = 2048


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, step: int, name: str
) -> DataFrame:
    """Add the key's next timestamp as `name`, regardless of the gap; null for its last row."""
    slab_window = Window.partitionBy(
        *keys, window_start(time_col, step * SLAB_STEPS)
    ).orderBy(time_col)
    with_lead = df.withColumns(
        {
            name: lead(time_col).over(slab_window),
            "_slab_first": first(time_col).over(slab_window),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    boundary_rows = with_lead.filter(col(name).isNull()).withColumn(
        name, lead("_slab_first").over(key_window)
    )
    return (
        with_lead.filter(col(name).isNotNull())
        .unionByName(boundary_rows)
        .drop("_slab_first")
    )
