"""Dictionary encoding of frequent strings to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    octet_length,
    when,
)

from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import top_n_overall
from tunemart.sinks.scratch import materialize

# These limits bound the broadcast size. Rarer and longer strings are left unencoded.
MOST_CODES = 50_000
_MAX_TEXT_LENGTH = 512

_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class Codebook:
    """A mapping from each frequent ``text`` value in the string ``columns`` to an integer ``code``.

    The choice of values to encode affects only the encoded row size, never the decoded result.
    """

    columns: Sequence[str]
    entries: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Codebook:
        """Build a codebook from the strings that occur more than once in a sample of ``df``."""
        sample = df.select(*columns).sample(_SAMPLE_FRACTION, seed=0)
        values = sample.select(explode(array(*columns)).alias("text"))
        counts = (
            values.filter(octet_length("text") <= _MAX_TEXT_LENGTH)
            .groupBy("text")
            .count()
        )
        frequent = top_n_overall(
            counts.filter("count > 1"), [desc("count"), "text"], MOST_CODES
        )
        return cls(columns, materialize(frequent.selectExpr("text", "place AS code")))

    def encoded(self, df: DataFrame) -> DataFrame:
        """Add a code column for each string column, and null out the strings that have a code."""
        for name in self.columns:
            code_lookup = self._lookup("text", "code", f"_{name}_code")
            unencoded_text = when(isnull(f"_{name}_code"), col(name))
            df = lookup_join(df, code_lookup, {name: "text"}).withColumn(
                name, unencoded_text
            )
        return df

    def decoded(self, df: DataFrame) -> DataFrame:
        """Restore the original strings in an encoded DataFrame and drop the code columns."""
        for name in self.columns:
            text_lookup = self._lookup("code", "text", "_text")
            df = lookup_join(df, text_lookup, {f"_{name}_code": "code"})
            df = df.withColumn(name, coalesce("_text", name)).drop(
                "_text", f"_{name}_code"
            )
        return df

    def _lookup(self, key: str, value: str, name: str) -> DataFrame:
        """Build a broadcast lookup. Grouping proves keys unique, so Catalyst prunes unused joins."""
        return broadcast(self.entries.groupBy(key).agg(F.min(value).alias(name)))
