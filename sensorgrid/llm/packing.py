"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into shards, so each shard has the same length distribution as the corpus. Each shard is
packed by an island-model genetic algorithm (see `island`), and between epochs a shuffle migrates each island's best
packing to the next island. Full sequences are then final. The partially filled ones from all shards are repartitioned
into fewer shards and packed again, so that the free space left in each shard adds up to whole sequences. The search
uses only lengths; the tokens are moved once, when sequences are assembled.
"""

import itertools
import logging
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sensorgrid.llm.island import Island
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.runtime import materialize, repartition_across_cores

_PACKING_SCHEMA = "shard long, island int, rank int, cost array<long>, generations int, lengths array<int>, bins array<long>"

_log = logging.getLogger(__name__)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 4096,
    islands: int = 2,
    epochs: int = 3,
    generations: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``. Sequences are contiguous from 0.

    A shard has about `shard_pieces` pieces, and never uses more sequences than best-fit decreasing would. Duplicate
    rows are each packed, and ties in length are broken by read order. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and all others are passed through. Raises `ValueError` if a length is null or not between 1 and
    `capacity`. Each sharding level logs how many generations its islands ran.
    """
    if min(shard_pieces, islands, epochs) < 1:
        raise ValueError(
            "Packing needs at least one piece per shard, one island and one epoch"
        )
    length = col("piece.length").cast("int").alias("length")
    # Materialize so that the generated row IDs are stable.
    indexed = materialize(
        pieces.drop("sequence_id", "offset")
        .select(struct("*").alias("piece"))
        .select(monotonically_increasing_id().alias("row"), length, "piece")
    )
    is_full = col("length") == capacity
    is_valid = col("length").between(1, capacity)
    n_short, n_invalid = indexed.select(
        count_if(~is_full), count("*") - count_if(is_valid)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}"
        )

    search = _PackingSearch(capacity, shard_pieces, islands, epochs, generations, seed)
    assignments = search.places(
        indexed.filter(~is_full).select("row", "length"), n_short
    )
    short_pieces = (
        indexed.filter(~is_full)
        .join(disable_broadcast(assignments), "row")
        .select("piece.*", "sequence_id", "offset")
    )
    return short_pieces.union(indexed.filter(is_full).select("piece.*", "row", lit(0)))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of each ``sequence_id``, and list its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    provenance_cols = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, *provenance_cols)
    )


@dataclass(frozen=True)
class _PackingSearch:
    """The distributed genetic search behind `pack_pieces`, and its parameters."""

    capacity: int
    shard_pieces: int
    islands: int
    epochs: int
    generations: int
    seed: int

    def places(self, pieces: DataFrame, n_pieces: int) -> DataFrame:
        """Return the ``sequence_id`` and ``offset`` of each ``row``.

        Partially filled sequences are repacked until they fit in one shard, or a further level fails to halve the shard
        count. Shards average at least two such sequences, however many tiny pieces those contain.
        """
        pending = pieces.withColumn("sequence_id", col("row"))
        completed = []
        n_shards = max(math.ceil(n_pieces / self.shard_pieces), 1)
        for level in itertools.count():
            packed = materialize(self._repacked(pending, n_shards, level))
            pending = packed.filter(col("load") < self.capacity)
            n_pieces, n_sequences = pending.select(
                count("*"), count_if(col("offset") == 0)
            ).first()
            n_next_shards = min(
                math.ceil(n_pieces / self.shard_pieces), n_sequences // 2
            )
            if (
                n_shards == 1
                or not n_next_shards
                or (level and 2 * n_next_shards > n_shards)
            ):
                return reduce(DataFrame.union, completed, packed).select(
                    "row", "sequence_id", "offset"
                )
            completed.append(packed.filter(col("load") == self.capacity))
            n_shards = n_next_shards

    def _repacked(self, pieces: DataFrame, n_shards: int, level: int) -> DataFrame:
        """Hash-partition whole sequences into shards, and repack each shard using the best packing from any island."""
        shard = pmod(xxhash64("sequence_id", lit(level)), lit(n_shards)).alias("shard")
        items = sort_array(collect_list(struct("row", "length", "sequence_id"))).alias(
            "items"
        )
        shards = materialize(pieces.groupBy(shard).agg(items))
        packings = shards.select(
            "shard",
            explode(sequence(lit(0), lit(self.islands - 1))).alias("island"),
            lit(0).alias("generations"),
            col("items.length").alias("lengths"),
            col("items.sequence_id").alias("bins"),
        )
        for epoch in range(self.epochs):
            parents = _with_migrants(packings, self.islands) if epoch else packings
            packings = self._bred(parents, level, epoch, gather_room=n_shards > 1)

        best_bins = min_by("bins", struct("cost", "island")).alias("bins")
        best_packings = materialize(
            packings.groupBy("shard").agg(
                best_bins, F.sum("generations").alias("generations")
            )
        )
        n_generations = best_packings.select(F.sum("generations")).first()[0] or 0
        _log.info(
            "Packing level %d bred %d generations on %d shards",
            level,
            n_generations,
            n_shards,
        )

        by_sequence = Window.partitionBy("shard", "bins")
        length = col("items.length")
        return (
            shards.join(best_packings, "shard")
            .select("shard", inline(arrays_zip("items", "bins")))
            .select(
                "items.row",
                length,
                F.min("items.row").over(by_sequence).alias("sequence_id"),
                (F.sum(length).over(by_sequence.orderBy("items.row")) - length).alias(
                    "offset"
                ),
                F.sum(length).over(by_sequence).alias("load"),
            )
        )

    def _bred(
        self, packings: DataFrame, level: int, epoch: int, gather_room: bool
    ) -> DataFrame:
        """Run one epoch on every island. The result is deterministic across task retries and input row order.

        After level 0, the initial population includes the shard's incoming packing, so a level never increases the
        sequence count. Only an island's best row stores the lengths and the cumulative generation count.
        """
        capacity = self.capacity
        generations = self.generations
        seed = self.seed

        def evolve_island(rows: pa.Table) -> pa.Table:
            shard = rows["shard"][0].as_py()
            island_id = rows["island"][0].as_py()
            lengths = rows["lengths"].drop_null()[0].values.to_numpy()
            island = Island(
                lengths,
                capacity,
                np.random.default_rng([seed, epoch, shard, island_id, level]),
            )
            input_packings = (
                np.unique(bins.values.to_numpy(), return_inverse=True)[1]
                for bins in rows["bins"]
            )
            parents = sorted(input_packings, key=np.ndarray.tobytes)
            if not epoch:
                parents = (parents if level else []) + island.founders()
            population, n_generations = island.evolve(parents, generations, gather_room)
            n_others = len(population) - 1
            columns = {
                "shard": pa.array([shard] * len(population), pa.int64()),
                "island": pa.array([island_id] * len(population), pa.int32()),
                "rank": pa.array(range(len(population)), pa.int32()),
                "cost": pa.array(map(island.cost, population), pa.list_(pa.int64())),
                "generations": pa.array(
                    [sum(rows["generations"].to_pylist()) + n_generations]
                    + [0] * n_others,
                    pa.int32(),
                ),
                "lengths": pa.array(
                    [lengths] + [None] * n_others, pa.list_(pa.int32())
                ),
                "bins": pa.array(population, pa.list_(pa.int64())),
            }
            return pa.table(columns)

        return (
            repartition_across_cores(packings, ["shard", "island"])
            .groupBy("shard", "island")
            .applyInArrow(evolve_island, _PACKING_SCHEMA)
        )


def _with_migrants(packings: DataFrame, islands: int) -> DataFrame:
    """Copy each island's best packing to the next island in a ring topology."""
    next_island = when(col("rank") == 0, (col("island") + 1) % islands)
    destinations = posexplode(array_compact(array("island", next_island))).alias(
        "moves", "island"
    )
    migrated = packings.select("shard", destinations, "generations", "lengths", "bins")
    return migrated.withColumn(
        "generations", when(col("moves") == 0, col("generations")).otherwise(0)
    )
