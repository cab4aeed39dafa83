"""Expected results for each job, computed without Spark from its SQL statement or with SQL and NumPy."""

from difflib import SequenceMatcher
from functools import reduce
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from sensorgrid.sources.catalog import SOURCES, TABLE_SCHEMAS
from sensorgrid.statements import load_statement, prepend_ctes
from tests.support.rowwise_imputer import impute_per_series

WEATHER_MEASURES = [
    "air_temperature",
    "housing_temperature",
    "global_radiation",
    "brightness_east",
    "precipitation",
]
CLIMATE_MEASURES = ["temperatuur", "relatieve_vochtigheid", "co2"]


class BruteForceReference:
    """Reference implementation that loads a directory of tables into DuckDB, optionally with a cutoff date for readings."""

    def __init__(self, data_dir: Path, before: str | None = None) -> None:
        self.folder = Path(data_dir)
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            path = self.folder / f"{name}.parquet"
            apply_cutoff = before is not None and name in [
                source.name for source in SOURCES
            ]
            self._database.sql(
                f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                + (f" WHERE tijdstip < '{before}'" if apply_cutoff else "")
            )

    def query(self, sql: str, dependencies: str = "") -> pd.DataFrame:
        """Run a SQL query with the statements named in `dependencies` available as CTEs."""
        return (
            self._database.cursor()
            .sql(
                prepend_ctes(f"-- uses: {dependencies}\n{sql}" if dependencies else sql)
            )
            .df()
        )

    def expected(self, job: str) -> pa.Table | pd.DataFrame:
        """Return the exact expected result of a job run with its default options."""
        if hasattr(self, job):
            return getattr(self, job)()
        return self._database.cursor().sql(load_statement(job)).to_arrow_table()

    def _view(self, name: str) -> pd.DataFrame:
        return self.query(f"FROM {name}", name)

    def _unfilled(self, source: str, key: str, measures: list[str]) -> pd.DataFrame:
        columns = ", ".join(
            f"max(value) FILTER (measure_name = '{name}') AS {source}_{name}"
            for name in measures
        )
        sql = f"SELECT series AS {key}, ts, {columns} FROM unfilled_series WHERE bron = '{source}' GROUP BY series, ts"
        return self.query(sql, "unfilled_series")

    def _chained(self, source: str, key: str, measures: list[str]) -> pd.DataFrame:
        return impute_per_series(
            self._unfilled(source, key, measures),
            key,
            [f"{source}_{name}" for name in measures],
        )

    def clean_weather(self) -> pd.DataFrame:
        return self._chained("weather", "site", WEATHER_MEASURES)

    def clean_ventilation(self) -> pd.DataFrame:
        return self._chained(
            "ventilatie", "room", ["aanvoersnelheid", "afvoersnelheid"]
        )

    def clean_climate(self) -> pd.DataFrame:
        return self._chained("klimaat", "room", CLIMATE_MEASURES)

    def _rooms(self) -> pd.DataFrame:
        return self.query("SELECT naam AS room, site FROM lokalen")

    def _cleaned_sources(self) -> list[pd.DataFrame]:
        return [
            self._rooms().merge(self.clean_weather()).drop(columns="site"),
            self._view("clean_radiators"),
            self.clean_ventilation(),
            self.clean_climate(),
            self._view("clean_occupancy"),
            self._view("clean_window_contacts"),
        ]

    @staticmethod
    def _joined(sources: list[pd.DataFrame]) -> pd.DataFrame:
        ventilation = sources[2]
        required = reduce(
            pd.merge, [source for source in sources if source is not ventilation]
        )
        joined = required.merge(ventilation, how="left", indicator=True)
        filtered = joined[
            (joined["_merge"] == "both") | ~joined["room"].isin(ventilation["room"])
        ]
        return filtered[
            ["room", "ts", *(name for source in sources for name in source.columns[2:])]
        ]

    def build_feature_splits(self) -> pd.DataFrame:
        df = self._joined(self._cleaned_sources()).copy()
        df.insert(2, "split", None)
        for split, first_day, last_day in self._view("seasons").itertuples(index=False):
            df.loc[df["ts"].dt.normalize().between(first_day, last_day), "split"] = (
                split
            )
        return df.dropna(subset="split")

    def build_feature_table_unsplit(self) -> pd.DataFrame:
        sources = self._cleaned_sources()
        time_ranges = pd.concat(
            source.groupby("room", as_index=False)["ts"].agg(["min", "max"])
            for source in sources
        )
        site_overlap = (
            time_ranges.merge(self._rooms())
            .groupby("site", as_index=False)
            .agg({"min": "max", "max": "min"})
        )
        df = self._joined(sources).merge(self._rooms()).merge(site_overlap)
        return df[df["ts"].between(df["min"], df["max"])].drop(
            columns=["site", "min", "max"]
        )

    def republish_feature_splits(self) -> pd.DataFrame:
        sql = """SELECT split, room, ts, personentellers_aantal_personen AS persons
            FROM feature_rows JOIN seasons ON ts::DATE BETWEEN first_day AND last_day"""
        old, new = (
            ref.query(sql, "feature_rows, seasons")
            for ref in (BruteForceReference(self.folder, "2024-01-01"), self)
        )
        joined = old.merge(new, "outer", ["split", "room", "ts"], indicator="side")
        side = joined["side"]
        before = joined["persons_x"]
        after = joined["persons_y"]
        counts = joined[["split", "room"]].assign(
            n_before=side != "right_only",
            n_after=side != "left_only",
            n_added=side == "right_only",
            n_removed=side == "left_only",
            n_revised=(side == "both")
            & (((before - after).abs() > 1e-6) | (before.isna() != after.isna())),
        )
        return counts.groupby(["split", "room"], as_index=False).sum()

    def model_input_table(self) -> pd.DataFrame:
        weather = self.query(
            """SELECT site, ts, apparent_temperature::DOUBLE AS forecast_apparent_temperature,
                   air_temperature::DOUBLE AS last_air_temperature,
                   housing_temperature::DOUBLE AS last_housing_temperature
            FROM last_observed_weather LEFT JOIN (FROM known_forecasts WHERE horizon = 12) USING (site, ts)""",
            "last_observed_weather, known_forecasts",
        )
        df = (
            self.build_feature_splits()
            .merge(self._rooms())
            .merge(weather, "left")
            .sort_values("ts")
        )
        dt = df["ts"].dt
        lead = df.groupby(["room", "split"]).shift(-12)
        passthrough_columns = """klimaat_temperatuur klimaat_co2 radiatoren_delta_t ramen_raamopen personentellers_aantal_personen
            weather_brightness_east""".split()
        return df[["room", "ts", "split"]].assign(
            slot_of_day=dt.hour * 6 + dt.minute // 10,
            day_of_week=dt.dayofweek,
            month_of_year=dt.month,
            quarter_of_year=dt.quarter,
            **df[[*passthrough_columns, *weather.columns[2:]]],
            target_temperatuur=lead["klimaat_temperatuur"],
            target_co2=lead["klimaat_co2"],
        )

    @staticmethod
    def _filled_and_counted(df: pd.DataFrame) -> pd.DataFrame:
        key, _, *features = df.columns
        imputed = impute_per_series(df, key, features)
        return imputed.assign(
            n_filled=df.isna().sum(axis=1) - imputed.isna().sum(axis=1)
        )

    def impute_chained(self) -> pd.DataFrame:
        return self._filled_and_counted(
            self.query(
                """SELECT device_id::BIGINT AS radiator_id, ts, aanvoer_temp, retour_temp, delta_t, positie_kraan
                FROM (SELECT bron, device_id, ts, measure_name, value FROM measure_values)
                PIVOT (avg(value) FOR measure_name IN ('aanvoer_temp', 'retour_temp', 'delta_t', 'positie_kraan'))
                WHERE bron = 'radiatoren' AND device_id IS NOT NULL""",
                "measure_values",
            )
        )

    def impute_after_merge(self) -> pd.DataFrame:
        return self._filled_and_counted(
            self.query(
                """FROM (SELECT room, ts, measure_name, value FROM bucket_values WHERE value IS NOT NULL
                         AND (bron = 'klimaat' OR measure_name IN ('delta_t', 'aantal_personen')))
                PIVOT (max(value) FOR measure_name IN (
                    'temperatuur', 'relatieve_vochtigheid', 'co2', 'delta_t', 'aantal_personen'))""",
                "bucket_values",
            )
        )

    def compare_imputers(self) -> pd.DataFrame:
        scores = []
        for room, series in (
            self._view("climate_buckets").sort_values("ts").groupby("room")
        ):
            ground_truth = series.set_index("ts")["co2"]
            is_holdout = (ground_truth.index - pd.Timestamp(0)) // pd.Timedelta(
                hours=1
            ) % 7 == 0
            masked = ground_truth.mask(is_holdout)
            chained = impute_per_series(
                series.assign(co2=masked.to_numpy()), "room", CLIMATE_MEASURES
            )
            imputations = {
                "mean": masked.fillna(masked.mean()),
                "previous": masked.ffill(),
                "linear": masked.interpolate("time", limit_area="inside"),
                "chained": chained.set_index("ts")["co2"],
            }
            for imputer, imputed in imputations.items():
                errors = (imputed - ground_truth)[is_holdout].dropna()
                if len(errors):
                    scores.append(
                        (
                            room,
                            imputer,
                            len(errors),
                            np.sqrt((errors**2).mean()),
                            errors.abs().mean(),
                        )
                    )
        return pd.DataFrame(
            scores, columns=["room", "imputer", "n_scored", "rmse", "mae"]
        )

    def match_window_ids_fuzzy(self) -> pd.DataFrame:
        rooms = self._rooms()["room"]
        id_counts = self.query(
            "SELECT lower(raam_id), count(*) FROM ramen WHERE raam_id IS NOT NULL GROUP BY ALL"
        )
        matches = []
        for window_id, count in id_counts.itertuples(index=False):
            score, room = max(
                (SequenceMatcher(None, room.lower(), window_id, False).ratio(), room)
                for room in rooms
            )
            matches.append(
                (window_id, room, score, True, count)
                if score >= 0.6
                else (window_id, window_id, np.nan, False, count)
            )
        return pd.DataFrame(
            matches,
            columns=["raam_id", "resolved_name", "score", "is_matched", "n_readings"],
        )

    def clean_window_contacts_fuzzy(self) -> pa.Table:
        rooms = self._rooms()["room"].str.lower()
        cursor = self._database.cursor()
        cursor.execute(
            "CREATE TEMPORARY TABLE guessed_rooms (raam_id VARCHAR, room VARCHAR)"
        )
        for (
            window_id,
            room,
            score,
            is_matched,
            _,
        ) in self.match_window_ids_fuzzy().itertuples(index=False):
            if is_matched and not any(name in window_id for name in rooms):
                best_matches = [
                    name
                    for name in rooms
                    if SequenceMatcher(None, name, window_id, False).ratio() == score
                ]
                if len(best_matches) == 1 and "".join(
                    filter(str.isdigit, room)
                ) in "".join(filter(str.isdigit, window_id)):
                    cursor.execute(
                        "INSERT INTO guessed_rooms VALUES (?, ?)", [window_id, room]
                    )
        return cursor.sql(
            load_statement("clean_window_contacts_fuzzy")
        ).to_arrow_table()

    def build_repaired_feature_splits(self) -> pd.DataFrame:
        df = _RepairedReference(self.folder).build_feature_splits()
        return df.assign(n_backup=df.pop("n_backup"))

    def fit_room_thermal_model(self) -> pd.DataFrame:
        fits = []
        for room, samples in self._view("thermal_samples").groupby("room"):
            design_matrix = np.column_stack(
                [np.ones(len(samples)), samples[["outside", "radiator", "persons"]]]
            )
            coefficients, rss, rank, _ = np.linalg.lstsq(
                design_matrix, samples["change"], rcond=1e-10
            )
            fit = (
                [*coefficients, np.sqrt(rss.sum() / len(samples))]
                if rank == 4
                else [np.nan] * 5
            )
            if len(samples) >= 30:
                fits.append((room, len(samples), *fit))
        columns = (
            "room n_samples intercept coef_outside coef_radiator coef_persons rmse"
        )
        return pd.DataFrame(fits, columns=columns.split())

    def build_series_warehouse(self) -> pd.DataFrame:
        return self._joined(self._cleaned_sources())

    def plan_preheating(
        self, day_setpoint: float = 20, night_setpoint: float = 15, warm_hour: int = 7
    ) -> pd.DataFrame:
        midnight_readings = self.query(
            """SELECT b.room, b.ts + INTERVAL 10 MINUTE AS midnight, b.temperatuur, air.value AS outdoors
            FROM climate_buckets AS b
            JOIN bucket_values AS air ON air.room = b.room AND air.ts = b.ts AND air.measure_name = 'air_temperature'
            JOIN seasons ON split <> 'train' AND b.ts::DATE + 1 BETWEEN first_day AND last_day
            WHERE b.ts::TIME = TIME '23:50' AND b.temperatuur + air.value IS NOT NULL""",
            "climate_buckets, bucket_values, seasons",
        )
        max_radiator = (
            self._view("thermal_samples")
            .groupby("room", as_index=False)["radiator"]
            .max()
        )
        plans, step = [], pd.Timedelta(minutes=10)
        for row in (
            midnight_readings.merge(
                self.fit_room_thermal_model().query("coef_radiator > 0")
            )
            .merge(max_radiator)
            .itertuples()
        ):
            for start in range(6 * warm_hour, -1, -1):
                temperature = row.temperatuur
                for bucket in range(-1, 6 * warm_hour):
                    heat = (
                        row.coef_radiator
                        * row.radiator
                        * (bucket >= start or temperature < night_setpoint)
                    )
                    temperature += (
                        row.intercept
                        + row.coef_outside * (row.outdoors - temperature)
                        + heat
                    )
                if temperature >= day_setpoint:
                    break
            plans.append(
                (
                    row.room,
                    row.midnight.date(),
                    row.temperatuur,
                    row.midnight + start * step,
                    temperature >= day_setpoint,
                    temperature,
                )
            )
        columns = "room day_date start_temperatuur heat_start is_reachable expected_temperatuur"
        return pd.DataFrame(plans, columns=columns.split())

    def find_regime_changes(self) -> pd.DataFrame:
        regimes = []
        for series_key, days in (
            self._view("working_day_means")
            .sort_values("day_date")
            .groupby(["room", "measure_name"])
        ):
            values = days["day_value"].to_numpy()
            dates = days["day_date"].dt.date.tolist()
            previous_mean = np.nan
            for start, end in pairwise(
                [0, *find_change_points_unpruned(values), len(values)]
            ):
                mean = values[start:end].mean()
                regimes.append(
                    (
                        *series_key,
                        dates[start],
                        dates[end - 1],
                        end - start,
                        mean,
                        mean - previous_mean,
                    )
                )
                previous_mean = mean
        columns = "room measure_name first_date last_date n_days mean_value level_shift"
        return pd.DataFrame(regimes, columns=columns.split())

    def site_regime_changes(self) -> pd.DataFrame:
        seasons = list(self._view("seasons").itertuples(index=False))
        records = []
        for group_key, regimes in (
            self.find_regime_changes()
            .merge(self._rooms())
            .groupby(["site", "measure_name"])
        ):
            changes = regimes.assign(
                before=regimes.groupby("room")["last_date"].shift()
            ).dropna()
            for change_date, day_changes in changes.groupby("first_date"):
                unchanged_until, shifts = (
                    day_changes["before"].max(),
                    day_changes["level_shift"],
                )
                splits = (
                    name
                    for name, first, last in seasons
                    if first.date() <= unchanged_until < change_date <= last.date()
                )
                counts = regimes["room"].nunique(), len(day_changes), (shifts > 0).sum()
                records.append(
                    (
                        *group_key,
                        change_date,
                        unchanged_until,
                        *counts,
                        shifts.mean(),
                        next(splits, None),
                    )
                )
        columns = "site measure_name change_date unchanged_until n_rooms n_changed n_risen mean_shift within_split"
        return pd.DataFrame(records, columns=columns.split())


def find_change_points_unpruned(values: np.ndarray) -> list[int]:
    """Find the optimal change points by trying every start index for the last segment of every prefix."""
    penalty = (
        np.log(len(values)) * np.sum(np.diff(values) ** 2) / max(len(values) - 1, 1)
    )
    best = [(0.0, [])]
    for end in range(1, len(values) + 1):
        candidates = [
            (cost + values[i:end].var() * (end - i) + penalty, [*starts, i])
            for i, (cost, starts) in enumerate(best)
        ]
        best.append(
            min(
                candidates,
                key=lambda candidate: (
                    round(candidate[0], 9),
                    len(candidate[1]),
                    candidate[1],
                ),
            )
        )
    return best[-1][1][1:]


class _RepairedReference(BruteForceReference):
    """Reference that repairs raw rows in place and fills missing climate values from the ventilation unit."""

    def __init__(self, data_dir: Path) -> None:
        super().__init__(data_dir)
        self._database.execute(
            """UPDATE klimaat SET sensor_id = split_part(sensor_id, '_', 1) WHERE sensor_id NOT IN (
                SELECT device_id FROM lokalen_sensoren JOIN lokalen ON contains(lower(lokaal_naam), lower(naam))
                WHERE bron = 'klimaat');
            ALTER TABLE radiatoren ALTER delta_t TYPE DOUBLE;
            UPDATE radiatoren SET delta_t = aanvoer_temp::DOUBLE - retour_temp WHERE isfinite(delta_t) IS NOT TRUE;
            UPDATE ramen SET raamopen = list_position(['dicht', 'open'], lower(trim(raamstand, ' '))) - 1
            WHERE raamopen IS NULL"""
        )

    def clean_climate(self) -> pd.DataFrame:
        series = self._unfilled("klimaat", "room", CLIMATE_MEASURES).set_index(
            ["room", "ts"]
        )
        backups = self.query(
            """FROM (SELECT room, ts, measure_name, value FROM bucket_values WHERE bron = 'ventilatie')
            PIVOT (max(value) FOR measure_name IN ('afvoer_temp', 'rel_vochtigheid', 'co2'))""",
            "bucket_values",
        )
        filled = series.fillna(
            backups.set_index(["room", "ts"]).set_axis(series.columns, axis=1)
        )
        with_counts = filled.assign(
            n_backup=series.isna().sum(axis=1) - filled.isna().sum(axis=1)
        )
        return impute_per_series(
            with_counts.reset_index(), "room", list(series.columns)
        )
