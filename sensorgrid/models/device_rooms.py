"""Infer a device's room by correlating its readings with those of devices already linked to a room.

Absolute levels are poor discriminators, since all rooms are heated from 07:00 and occupied soon after. Rooms differ in
the exact timing of events: CO2 starts to rise when people enter, and the temperature starts to fall when a window
opens. Device IDs are not used as evidence.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from sensorgrid.functions.values import clip
from sensorgrid.models.inputs import plausible
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.assignment import max_weight_matching
from sensorgrid.operators.lookup import Lookup
from sensorgrid.operators.ordered import Frame, with_neighbours
from sensorgrid.operators.resample import resample_mean
from sensorgrid.operators.signal_join import BlockingConfig, correlate_candidate_pairs
from sensorgrid.plans.linking import (
    DEVICE_KEYS,
    summarise_device_activity,
    device_rooms,
)
from sensorgrid.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    resolve_output_folder,
)
from sensorgrid.sources.catalog import (
    CLIMATE,
    COUNTERS,
    RADIATORS,
    ROOM_SOURCES,
    VENTILATION,
    WINDOWS,
    Source,
)
from sensorgrid.sources.sensor_data import SensorData, Tables
from sensorgrid.sources.sinks import write_table

MIN_SCORE = 0.5
# A room has at most one device from each of these sources.
ONE_PER_ROOM_SOURCES = (COUNTERS.name, VENTILATION.name)

_MEASURES = {
    CLIMATE: ["temperatuur", "co2"],
    RADIATORS: ["delta_t"],
    VENTILATION: ["co2", "aanvoersnelheid"],
    COUNTERS: ["aantal_personen", "temperatuur"],
    WINDOWS: ["raamopen"],
}
# Standard errors subtracted from each correlation, so that an overlap of only a few hours cannot produce a match.
_SCORE_SHRINKAGE = 2


@dataclass(frozen=True)
class SignalChannel:
    """Per-source SQL expressions for one kind of room event, for devices to locate (`probes`) and linked `anchors`.

    The expressions use a measure's first (``_step``) and second (``_bend``) differences, scaled so that 1 is a marked
    change. Correlation rarely exceeds `chance` across different rooms, and is around `match` within the same room.
    """

    probes: Mapping[Source, str]
    anchors: Mapping[Source, str]
    chance: float
    match: float


_CO2_SIGNALS = dict.fromkeys([CLIMATE, VENTILATION], "co2_step / 100")
_WARMING = "2 * temperatuur_bend"
_COOLING = "-2 * temperatuur_bend - temperatuur_step"
_HEATING_SIGNALS = {RADIATORS: "delta_t_bend / 3"}
CHANNELS = {
    "air": SignalChannel(_CO2_SIGNALS, _CO2_SIGNALS, 0.35, 0.95),
    "warmth": SignalChannel(
        {CLIMATE: _WARMING, COUNTERS: _WARMING}, {CLIMATE: _WARMING}, 0.15, 0.5
    ),
    "people": SignalChannel(
        {COUNTERS: "aantal_personen_step / 8"},
        {CLIMATE: "(co2_bend + co2_step) / 150"},
        0.2,
        0.55,
    ),
    "airing": SignalChannel({WINDOWS: "raamopen_step"}, {CLIMATE: _COOLING}, 0.0, 0.25),
    "fans": SignalChannel(
        {VENTILATION: "aanvoersnelheid_step / 10"},
        {CLIMATE: "co2_step / 100"},
        0.2,
        0.55,
    ),
    "heating": SignalChannel(_HEATING_SIGNALS, _HEATING_SIGNALS, 0.5, 0.85),
}


def infer_device_rooms(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    min_score: float = MIN_SCORE,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Propose a ``room``, with a ``score`` from 0 to 1, for every device that has readings but no room link.

    Both are null if no room reaches `min_score`. People counters and ventilation units are assigned by maximum-weight
    matching, with at most one of each per room. Writes the ``proposals`` and all scored ``candidates`` under `output`
    for review. The bridge tables are not modified.
    """
    data = SensorData.open(spark, tables)
    folder = resolve_output_folder(spark, output, "device-rooms")
    devices, links = _load_devices_and_links(data)
    unlinked = devices.join(links, DEVICE_KEYS, "left_anti")
    candidates = write_table(
        score_candidate_rooms(data, unlinked, links, blocking), f"{folder}/candidates"
    )

    eligible = candidates.filter(col("score") >= min_score)
    is_exclusive = col("bron").isin(*ONE_PER_ROOM_SOURCES)
    exclusive_matches = max_weight_matching(
        eligible.filter(is_exclusive), DEVICE_KEYS, ["bron", "room"], "score"
    )
    best_matches = (
        eligible.filter(~is_exclusive)
        .groupBy(*DEVICE_KEYS)
        .agg(F.max(struct("score", "room")).alias("best"))
    )
    assignments = exclusive_matches.unionByName(
        best_matches.select(*DEVICE_KEYS, "best.*")
    )
    return write_table(
        unlinked.join(assignments, DEVICE_KEYS, "left"), f"{folder}/proposals"
    )


def verify_device_rooms(
    spark: SparkSession,
    tables: Tables,
    *,
    min_score: float = MIN_SCORE,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Validate the bridge tables against the readings by scoring every linked device as if its room were unknown.

    ``own_score`` is the best score among the device's linked rooms, and ``other_score`` is that of the best
    ``other_room``. The ``verdict`` is 'elsewhere' if another room reaches `min_score` and beats ``own_score``,
    otherwise 'confirmed' if a linked room reaches `min_score`, and otherwise 'unconfirmed'. The distribution of
    verdicts also indicates how reliable `infer_device_rooms` is for these buildings.
    """
    data = SensorData.open(spark, tables)
    devices, links = _load_devices_and_links(data)
    linked = devices.join(links, DEVICE_KEYS, "left_semi")
    is_own = col("is_own").isNotNull()
    scores = (
        score_candidate_rooms(data, linked, links, blocking)
        .join(links.withColumn("is_own", lit(True)), [*DEVICE_KEYS, "room"], "left")
        .groupBy(*DEVICE_KEYS)
        .agg(
            F.max(when(is_own, col("score"))).alias("own_score"),
            F.max(when(~is_own, struct("score", "room")))["room"].alias("other_room"),
            F.max(when(~is_own, col("score"))).alias("other_score"),
        )
    )
    own_score = col("own_score")
    other_score = col("other_score")
    verdict = when(
        (other_score >= min_score) & (other_score > own_score), "elsewhere"
    ).when(own_score >= min_score, "confirmed")
    scored = linked.join(scores, DEVICE_KEYS, "left").fillna(
        0.0, ["own_score", "other_score"]
    )
    return scored.withColumn("verdict", verdict.otherwise("unconfirmed"))


def score_candidate_rooms(
    data: SensorData,
    devices: DataFrame,
    links: DataFrame,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return each device's candidate rooms, with the ``score`` of the best-matching anchor in each ``room``.

    Correlations are rescaled so that ``chance`` is 0 and ``match`` is 1, then averaged over the shared channels. Only
    positive scores are kept. The score of an anchor linked to several rooms is split equally between them.
    """
    differences, probe_lookup, anchor_lookup = run_concurrently(
        data.spark,
        [
            lambda: materialize(_compute_measure_differences(data)),
            lambda: Lookup.of(
                devices.select(xxhash64(*DEVICE_KEYS).alias("signal_id"), *DEVICE_KEYS)
            ),
            lambda: Lookup.of(
                links.groupBy(xxhash64(*DEVICE_KEYS).alias("signal_id")).agg(
                    collect_set("room")
                )
            ),
        ],
    )
    probes, anchors = (
        _build_channel_signals(
            lookup.attach(differences, ["signal_id"], "left_semi"), role
        )
        for lookup, role in ((probe_lookup, "probes"), (anchor_lookup, "anchors"))
    )
    chance_levels, match_levels = (
        create_map(
            *(
                lit(item)
                for name, spec in CHANNELS.items()
                for item in (name, getattr(spec, level))
            )
        )
        for level in ("chance", "match")
    )
    channel = col("channel")
    correlation_lower_bound = col("correlation") - _SCORE_SHRINKAGE / sqrt("n_buckets")
    channel_score = (correlation_lower_bound - chance_levels[channel]) / (
        match_levels[channel] - chance_levels[channel]
    )
    return (
        correlate_candidate_pairs(probes, anchors, blocking)
        .groupBy("probe", "anchor")
        .agg(clip(avg(channel_score), 0.0, 1.0).alias("fit"))
        .filter(col("fit") > 0)
        .join(probe_lookup.rows.toDF("probe", *DEVICE_KEYS), "probe")
        .join(anchor_lookup.rows.toDF("anchor", "rooms"), "anchor")
        .withColumn("room", explode("rooms"))
        .groupBy(*DEVICE_KEYS, "room")
        .agg(F.round(F.max(col("fit") / size("rooms")), 6).alias("score"))
    )


def _load_devices_and_links(data: SensorData) -> tuple[DataFrame, DataFrame]:
    devices = materialize(
        summarise_device_activity(data, ROOM_SOURCES).select(*DEVICE_KEYS, "n_readings")
    )
    return devices, checkpoint(device_rooms(data, devices).select(*DEVICE_KEYS, "room"))


def _compute_measure_differences(data: SensorData) -> DataFrame:
    """Compute each measure's first (``_step``) and second (``_bend``) central differences per device and bucket.

    A device has only one or two measures, so all sources share positional columns until the final projection.
    """
    slots = [f"measure_{index}" for index in range(max(map(len, _MEASURES.values())))]
    readings = union_by_name(
        plausible(data.readings(source, measures))
        .selectExpr(
            f"'{source.name}' AS bron",
            "STRING(device_id) AS device_id",
            "ts",
            *measures,
        )
        .withColumnsRenamed(dict(zip(measures, slots)))
        for source, measures in _MEASURES.items()
    )
    keyed = readings.dropna(subset="device_id").withColumn(
        "signal_id", xxhash64(*DEVICE_KEYS)
    )
    offsets = {"long_before": -2, "before": -1, "after": 1, "long_after": 2}
    frames = {
        f"{slot}_{label}": Frame.at(slot, offset)
        for slot in slots
        for label, offset in offsets.items()
    }
    windowed = with_neighbours(
        resample_mean(keyed, slots, ["bron", "signal_id"]), frames, ["signal_id"]
    )
    templates = {
        "step": "{0}_after - {0}_before",
        "bend": "{0}_long_after - 2 * {0} + {0}_long_before",
    }

    def build_difference(name: str, kind: str) -> Column:
        slot_by_source = {
            source.name: slots[measures.index(name)]
            for source, measures in _MEASURES.items()
            if name in measures
        }
        cases = " ".join(
            f"WHEN '{source}' THEN {templates[kind].format(slot)}"
            for source, slot in slot_by_source.items()
        )
        return expr(f"CASE bron {cases} END AS {name}_{kind}")

    names = dict.fromkeys(name for measures in _MEASURES.values() for name in measures)
    return windowed.select(
        "bron",
        "signal_id",
        "ts",
        *(build_difference(name, kind) for name in names for kind in templates),
    )


def _build_channel_signals(differences: DataFrame, role: str) -> DataFrame:
    """Return a row per device, bucket and channel available for `role`. Values pass through tanh to dampen spikes."""

    def build_signal_sql(expressions: Mapping[Source, str]) -> str:
        cases = " ".join(
            f"WHEN '{source.name}' THEN {expression}"
            for source, expression in expressions.items()
        )
        return f"tanh(CASE bron {cases} END)"

    signal_exprs = (
        f"{build_signal_sql(getattr(channel, role))} AS {name}"
        for name, channel in CHANNELS.items()
    )
    wide = differences.selectExpr("signal_id", "ts", *signal_exprs)
    return wide.unpivot(["signal_id", "ts"], list(CHANNELS), "channel", "value").dropna(
        subset="value"
    )
