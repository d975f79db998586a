"""Partition pairwise comparisons within arbitrarily large cells into tasks of bounded size.

Each member has a `cell`, a zero-based `kind`, and a `load`, its size as a fraction of block capacity. Cells
larger than one block are split into blocks by kind, and each pair of blocks forms a tile. `comparable_kinds`
lists the kinds that each kind must be compared with; no tiles are generated for other combinations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.operators.skew import join_lookup

TILE_COLUMNS = ["cell", "low", "high"]


def count_blocks(
    members: DataFrame, comparable_kinds: Sequence[Sequence[int]]
) -> DataFrame:
    """Return the cells that exceed one block, with their block count per kind in `blocks`."""
    loads_by_kind = [
        F.sum(F.when(F.col("kind") == kind, F.col("load")).otherwise(0.0))
        for kind in range(len(comparable_kinds))
    ]
    cells = members.groupBy("cell").agg(
        F.array(*map(F.ceil, loads_by_kind)).alias("blocks"),
        F.sum("load").alias("load"),
    )
    return cells.filter("load > 1").drop("load")


def replicate_to_tiles(
    members: DataFrame,
    block_counts: DataFrame,
    comparable_kinds: Sequence[Sequence[int]],
    member_key: str,
) -> DataFrame:
    """Assign each member to a `block` and replicate it to every `(low, high)` tile that includes that block."""
    num_kinds = len(comparable_kinds)
    kind = F.col("kind")
    blocks_per_kind = F.col("blocks")

    def get_partner_blocks(other_kind: int) -> Column:
        should_compare = kind.isin(*comparable_kinds[other_kind]) & (
            blocks_per_kind[other_kind] > 0
        )
        return F.when(
            should_compare,
            F.sequence(
                F.lit(other_kind),
                blocks_per_kind[other_kind] * num_kinds - 1,
                F.lit(num_kinds),
            ),
        ).otherwise(F.array())

    block_id = F.coalesce(
        kind
        + num_kinds * F.pmod(F.xxhash64("cell", member_key), blocks_per_kind[kind]),
        F.lit(0),
    )
    partner_blocks = F.when(blocks_per_kind.isNull(), F.array(F.lit(0))).otherwise(
        F.concat(*map(get_partner_blocks, range(num_kinds)))
    )
    return (
        join_lookup(members, block_counts, ["cell"], salt_from=member_key, how="left")
        .select(
            *members.columns,
            block_id.alias("block"),
            F.explode(partner_blocks).alias("partner")
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("kind", "load", "partner")
    )
