"""Skew-tolerant lookup joins, e.g. readings to their rooms, or buckets to their series' bounds or fitted model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sensorgrid.runtime import checkpoint

BROADCAST_LIMIT_SETTING = "spark.sensorgrid.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A salted join replicates the lookup once per salt, so cap both the salt count and the total replicated size.
_MAX_SALTS = 16
_MAX_COPIED_BYTES = 2**30
_WORD_SIZE_BYTES = 8

# Salts must be deterministic across task retries, so floats are not hashed: a recomputed sum may differ.
_EXACT_EQUALITY_TYPES = (
    IntegralType,
    StringType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Lookup:
    """The small side of a join, checkpointed once and sized to choose a join strategy.

    Within the broadcast limit it is broadcast, so the large side is not shuffled and key skew does not matter.
    Above the limit the join shuffles on a salted key, which spreads a hot key over several tasks. Larger lookups
    get fewer `salts`, down to no replication at all. Adaptive query execution then splits the skewed partitions
    and replicates only the matching part of the lookup.
    """

    rows: DataFrame
    fits_broadcast: bool
    is_empty: bool = False
    salts: int = _MAX_SALTS

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Build a lookup by checkpointing `df` and estimating its size."""
        rows = checkpoint(df)
        broadcast_limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        size_bytes = (
            rows.select(F.sum(_estimate_row_bytes(rows.schema))).first()[0] or 0
        )
        n_salts = min(max(_MAX_COPIED_BYTES // max(size_bytes, 1), 1), _MAX_SALTS)
        return cls(rows, size_bytes <= broadcast_limit, size_bytes == 0, n_salts)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter or projection to this lookup without re-estimating its size."""
        return Lookup(transform(self.rows), self.fits_broadcast, salts=self.salts)

    def attach(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` (the left side) to this lookup. `how` is inner, left, left_semi or left_anti."""
        if not on:
            raise ValueError("A lookup needs at least one key column")
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), list(on), how)
        hash_cols = [
            field.name
            for field in facts.schema
            if isinstance(field.dataType, _EXACT_EQUALITY_TYPES)
        ]
        salted_facts = facts.withColumn(
            "_salt", pmod(F.hash(*on, *hash_cols), lit(self.salts))
        )
        replicated_lookup = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(self.salts - 1)))
        )
        return salted_facts.join(
            disable_broadcast(replicated_lookup), [*on, "_salt"], how
        ).drop("_salt")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates an exploded DataFrame's size from its input, and may wrongly broadcast it."""
    return df.hint("merge")


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: one word per field plus the contents of string, binary and nested values."""
    row_bytes = lit(_WORD_SIZE_BYTES * (len(schema) + 1))
    for field in schema:
        match field.dataType:
            case StringType() | BinaryType():
                content_bytes = octet_length(field.name)
            case ArrayType(elementType=NumericType()):
                content_bytes = array_size(field.name) * _WORD_SIZE_BYTES
            case ArrayType() | MapType() | StructType():
                content_bytes = octet_length(to_json(field.name))
            case _:
                continue
        row_bytes += coalesce(content_bytes, lit(0))
    return row_bytes
