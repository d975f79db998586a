"""A skew-tolerant lag that pairs each request with the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglantern.functions.times import HOUR, slot_number
from loglantern.operators.skew import HOT_KEY_ROWS, hot_keys


def with_previous(
    logs: DataFrame, key: str, columns: Sequence[str], block_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row, ordered by `logged_at` and `log_id`.

    The lag is computed within blocks of one key and hour. Only each block's first and last rows enter
    the key-level window, which fills in values across block boundaries. Blocks with more than `block_rows`
    rows are split further by timestamp and ID range, so even heavily duplicated rows are spread across tasks.
    """
    df = logs.withColumns({"_hour": slot_number(HOUR), "_piece": F.lit(0)})
    if (hot_blocks := hot_keys(df, [key, "_hour"], block_rows)) is not None:
        sub_block = F.struct(
            "logged_at", F.call_function("div", F.col("log_id"), F.lit(block_rows))
        )
        df = df.join(hot_blocks, [key, "_hour"], "left").withColumn(
            "_piece", F.when(F.col("_pieces") > 1, sub_block)
        )

    previous_row = F.lag(F.struct(*columns))
    block_window = Window.partitionBy(key, "_hour", "_piece").orderBy(
        "logged_at", "log_id"
    )
    lagged_df = df.select(
        *logs.columns,
        previous_row.over(block_window).alias("previous"),
        F.lead("log_id").over(block_window).isNull().alias("_closes"),
    )
    is_block_start = F.col("previous").isNull()
    block_starts = (
        lagged_df.filter(is_block_start | F.col("_closes"))
        .withColumn(
            "_across",
            previous_row.over(Window.partitionBy(key).orderBy("logged_at", "log_id")),
        )
        .filter(is_block_start)
        .select(*logs.columns, F.col("_across").alias("previous"))
    )
    return lagged_df.filter(~is_block_start).drop("_closes").unionByName(block_starts)
