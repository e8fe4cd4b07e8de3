"""An extendible hashing directory, planned from a histogram of hash addresses and stored as a table.

An address is a hash of ``ADDRESS_BITS`` bits. A bucket holds the addresses that start with its prefix, and its id is
that prefix with a leading 1 bit: bucket 1 holds everything, and bucket ``b`` splits into ``2b`` and ``2b + 1``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    struct,
)

from riskspark.llm.frames import broadcast_if_fits, unique_column_name
from riskspark.workspace import materialize

ADDRESS_BITS = 60
EXTRA_DEPTH_BITS = 2
SUB_PAGE_BITS = 8


@dataclass(frozen=True)
class HashDirectory:
    """Maps hash addresses to buckets.

    ``buckets`` has one row per bucket in use, with columns ``bucket``, ``local_depth``, ``page_depth`` and ``load``.

    The directory has a slot for every prefix of ``page_depth`` bits, and a shallower bucket spans several slots. There
    is almost always a single page. A slot that still overflows at the depth required by the total load gets its own
    deeper page, so that two heavily loaded adjacent addresses cannot force the whole directory to keep doubling.
    """

    buckets: DataFrame

    @classmethod
    def plan(cls, entries: DataFrame, capacity: int) -> HashDirectory:
        """Build a directory by splitting only the overflowing buckets, one bit at a time, until each fits ``capacity``.

        ``entries`` is a materialized table of ``address`` and ``load``. A bucket with a single address cannot be split
        and may stay over capacity. All splits for a page are computed in one pass over the entries.
        """
        if capacity < 1:
            raise ValueError("a bucket's capacity must be positive")
        pages, depth = [], 0
        max_load = entries.agg(F.sum("load")).first()[0] or 0
        while max_load is not None:
            required_bits = math.ceil(math.log2(max(max_load / capacity, 1)))
            page_depth = min(
                depth + required_bits + (SUB_PAGE_BITS if pages else EXTRA_DEPTH_BITS),
                ADDRESS_BITS,
            )
            page = materialize(
                _split_buckets(entries, capacity, depth + bool(pages), page_depth)
            )
            pages.append(page.filter(~col("overfull")).drop("overfull"))
            overfull = page.filter("overfull")
            max_load = overfull.agg(F.max("load")).first()[0]
            depth = page_depth
            if max_load is not None:
                slots = broadcast_if_fits(overfull.select("bucket"))
                entries = entries.join(
                    slots,
                    bucket_for_address(col("address"), depth) == col("bucket"),
                    "left_semi",
                )
        return cls(reduce(DataFrame.unionByName, pages))

    def locate(self, df: DataFrame, address: Column, output_col: str) -> DataFrame:
        """Add each row's bucket as the struct column ``output_col``, or null if no bucket covers its address."""
        depths = self.buckets.agg(collect_set("page_depth")).first()[0] or [0]
        page_cols = []
        for depth in sorted(depths):
            page_cols.append(unique_column_name(df, f"page_{depth}"))
            slots = broadcast_if_fits(self._slots(depth)).select(
                struct("*").alias(page_cols[-1])
            )
            df = df.join(
                slots,
                bucket_for_address(address, depth) == col(page_cols[-1])["slot"],
                "left",
            )
        return df.withColumn(output_col, coalesce(*page_cols).dropFields("slot")).drop(
            *page_cols
        )

    def _slots(self, page_depth: int) -> DataFrame:
        n_slots = expr("shiftleft(1L, page_depth - local_depth)")
        first_slot = col("bucket") * n_slots
        page = self.buckets.filter(col("page_depth") == page_depth)
        return page.withColumn(
            "slot", explode(sequence(first_slot, first_slot + n_slots - 1))
        )


def bucket_for_address(address: Column, depth: int) -> Column:
    """Return the id of the bucket at ``depth`` that contains ``address``."""
    return shiftright(address + lit(1 << ADDRESS_BITS), ADDRESS_BITS - depth)


def bucket_start_address(location: Column) -> Column:
    """Return the first address in the key range of a bucket struct added by ``HashDirectory.locate``."""
    shifted = call_function(
        "shiftleft", location["bucket"], ADDRESS_BITS - location["local_depth"]
    )
    return shifted - lit(1 << ADDRESS_BITS)


def _split_buckets(
    entries: DataFrame, capacity: int, from_depth: int, page_depth: int
) -> DataFrame:
    """Split overflowing buckets and return the leaves: those that fit, cannot be split or reach ``page_depth``."""
    slots = entries.groupBy(
        bucket_for_address(col("address"), page_depth).alias("slot")
    ).agg(
        F.sum("load").alias("load"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    load = F.sum("load")
    low = F.min("low")
    high = F.max("high")
    prefixes = (
        slots.withColumn(
            "local_depth", explode(sequence(lit(from_depth), lit(page_depth)))
        )
        .groupBy(
            expr(f"shiftright(slot, {page_depth} - local_depth)").alias("bucket"),
            "local_depth",
        )
        .agg(load.alias("load"), low.alias("low"), high.alias("high"))
    )
    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    parent_split = (load.over(sibling_window) > capacity) & (
        low.over(sibling_window) < high.over(sibling_window)
    )
    flagged = prefixes.withColumns(
        {
            "exists": parent_split | (col("bucket") == 1),
            "overfull": (col("load") > capacity) & (col("low") < col("high")),
        }
    )
    leaves = flagged.filter(
        col("exists") & (~col("overfull") | (col("local_depth") == page_depth))
    )
    return leaves.select(
        "bucket", "local_depth", lit(page_depth).alias("page_depth"), "load", "overfull"
    )
