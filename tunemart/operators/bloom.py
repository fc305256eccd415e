"""A Bloom filter stored as a small table, for isolating a few rows without a full shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tunemart.sinks.scratch import materialize

# A page has 64 words of 64 bits, capping a filter at 64 MB. Overfilling only adds false positives.
MOST_PAGES = 2**17

_HASHES_PER_PAGE = 128
_WORD_INDEX_EXPR = "int(shiftright(_hash, 18) & 63)"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over ``count`` 64-bit hashes, with false positives but no false negatives."""

    pages: DataFrame
    page_of_hash: Column
    count: int

    @classmethod
    def of(cls, hashes: DataFrame, count: int | None = None) -> BloomFilter:
        """Build a filter from a single-column DataFrame of ``hashes``.

        ``count`` is only used to size the filter. If omitted, the hashes are materialized first and
        counted during the write, so they are computed once in either case.
        """
        hashes = hashes.toDF("_hash")
        if count is None:
            observation = Observation()
            hashes = materialize(
                hashes.observe(observation, F.count("*").alias("count"))
            )
            count = observation.get["count"]
        num_pages = min(count // _HASHES_PER_PAGE + 1, MOST_PAGES)
        page_index = expr(f"pmod(shiftright(_hash, 24), {num_pages})")
        pages = (
            hashes.repartition(page_index)
            .groupBy(page_index.alias("_page"), expr(_WORD_INDEX_EXPR).alias("word"))
            .agg(expr(f"bit_or({_BIT_MASK_EXPR}) AS bits"))
            .groupBy("_page")
            .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS used"))
            .selectExpr(
                "_page",
                "transform(sequence(0, 63), n -> coalesce(used[n], 0L)) AS _words",
            )
        )
        return cls(materialize(pages), page_index, count)

    @property
    def is_overfull(self) -> bool:
        """Whether the hash count exceeds the capacity of a maximum-size filter."""
        return self.count > MOST_PAGES * _HASHES_PER_PAGE

    def marked(self, df: DataFrame, hash_col: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is false only if ``hash_col`` is not in the filter."""
        with_page = df.withColumn("_hash", hash_col).withColumn(
            "_page", self.page_of_hash
        )
        might_contain = expr(
            f"coalesce((~get(_words, {_WORD_INDEX_EXPR}) & ({_BIT_MASK_EXPR})) = 0, false)"
        )
        joined = with_page.join(broadcast(self.pages), "_page", "left")
        return joined.select(*df.columns, might_contain.alias(name))

    def passing(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose ``hash_col`` value might be in the filter."""
        return self.marked(df, hash_col, "_passes").filter("_passes").drop("_passes")


def split_duplicate_candidates(
    df: DataFrame, hash_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by ``hash_col`` into definitely unique rows and possible duplicates.

    Only the hashes are shuffled. ``df`` is read several times, so it should be materialized.
    """
    duplicate_hashes = df.groupBy(hash_col).count().filter("count > 1").drop("count")
    flagged = BloomFilter.of(duplicate_hashes).marked(df, hash_col, "_may_repeat")
    unique = flagged.filter("NOT _may_repeat")
    candidates = flagged.filter("_may_repeat")
    return unique.drop("_may_repeat"), candidates.drop("_may_repeat")
