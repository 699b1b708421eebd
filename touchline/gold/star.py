"""Definitions, storage and data quality tests for the seven tables of the gold star schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.clock import current_utc_literal
from touchline.functions.expressions import named_exprs
from touchline.gold import dimensions, facts
from touchline.gold.standings import wide_league_table
from touchline.operators.frames import union_all
from touchline.operators.layout import with_scaled_shuffle_partitions
from touchline.quality.declared import get_table_rules
from touchline.quality.rules import (
    TableReader,
    RuleResult,
    Rule,
    require_passed,
    results_to_dataframe,
    run_rules,
)
from touchline.sources.inputs import get_source_types
from touchline.sources.views import CatalogView
from touchline.sources.warehouse import Check, Table, Warehouse

GOLD_TIMESTAMP_COLUMN = "gold_ingestion_date"


@dataclass(frozen=True)
class GoldModel:
    """Gold table definition. ``key[-1]`` is its id column and ``inputs[0]`` its primary source."""

    description: str
    key: tuple[str, ...]
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    collapses_repeats: bool = False
    is_stamped: bool = True
    clustered_by: tuple[str, ...] = ()

    def rows(self, reader: TableReader, keep_repeats: bool = False) -> DataFrame:
        """Load the input tables by name with ``reader`` and apply the model's transform."""
        options = {"keep_repeats": keep_repeats} if self.collapses_repeats else {}
        return self.transform(*map(reader, self.inputs), **options)


MODELS = {
    "dim_teams": GoldModel(
        "One row per club.",
        ("team_sk",),
        dimensions.team_dimension,
        ("silver_teams",),
        collapses_repeats=True,
    ),
    "dim_stadiums": GoldModel(
        "One row per ground.",
        ("stadium_sk",),
        dimensions.stadium_dimension,
        ("silver_stadiums",),
        collapses_repeats=True,
    ),
    "dim_tournaments": GoldModel(
        "One row per edition: a tournament in a season.",
        ("tournament_sk",),
        dimensions.tournament_dimension,
        ("silver_tournaments",),
        collapses_repeats=True,
    ),
    "dim_players": GoldModel(
        "One row per registered player, and a placeholder for each known only from events.",
        ("player_sk",),
        dimensions.player_dimension,
        ("silver_players", "silver_events"),
    ),
    "fact_matches": GoldModel(
        "One row per match, played or not.",
        ("match_sk",),
        facts.clustered_match_fact,
        ("silver_matches",),
        clustered_by=facts.MATCH_CLUSTER_COLUMNS,
    ),
    "fact_events": GoldModel(
        "One row per event, with the date and season its match had when it was loaded.",
        ("event_sk",),
        facts.event_fact,
        ("silver_events", "fact_matches"),
        collapses_repeats=True,
        clustered_by=facts.EVENT_CLUSTER_COLUMNS,
    ),
    "league_table": GoldModel(
        "Record, points, position and recent form of each club in each edition.",
        ("tournament_sk", "team_fk"),
        wide_league_table,
        ("fact_matches", "dim_teams", "dim_tournaments"),
        is_stamped=False,
    ),
}

KEY_DESCRIPTIONS = {
    **dict.fromkeys(
        ["team_sk", "team_fk", "home_team_sk", "away_team_sk"],
        "Club key: MD5 of the club id.",
    ),
    **dict.fromkeys(["stadium_sk", "venue_sk"], "Ground key: MD5 of the stadium id."),
    **dict.fromkeys(
        ["player_sk", "assist_player_sk"], "Player key: MD5 of the player id."
    ),
    "tournament_sk": "Edition key: MD5 of the tournament id, '||' and the season.",
    "match_sk": "Match key: MD5 of the match id.",
    "event_sk": "Event key: MD5 of the event id.",
}


def get_dependencies(name: str) -> list[str]:
    """Return the upstream gold tables that the given table depends on."""
    return [table for table in MODELS[name].inputs if table in MODELS]


# Tables within a stage can be built in parallel. The second stage depends on the first.
STAGES = (
    tuple(name for name in MODELS if not get_dependencies(name)),
    tuple(name for name in MODELS if get_dependencies(name)),
)


def with_gold_timestamp(df: DataFrame) -> DataFrame:
    """Add the gold ingestion timestamp column."""
    return df.withColumn(GOLD_TIMESTAMP_COLUMN, current_utc_literal())


def key_metric_exprs(name: str) -> dict[str, str]:
    """Return SQL aggregates for comparing builds: row count, null key count and key checksum."""
    key_column = MODELS[name].key[-1]
    return {
        "row_count": "count(*)",
        "null_keys": f"count_if({key_column} IS NULL)",
        "key_checksum": f"coalesce(sum(bigint(conv(left({key_column}, 6), 16, 10))), 0)",
    }


def compute_table_fingerprint(
    name: str, df: DataFrame, **extra_metrics: str
) -> DataFrame:
    """Return one row with the table name, its ``key_metric_exprs`` and any extra aggregates."""
    return df.agg(
        *named_exprs(table_name=f"'{name}'", **key_metric_exprs(name), **extra_metrics)
    )


class StarSchema:
    """Builds and manages a warehouse's gold tables from the input tables in ``silver``.

    ``path_prefix`` is a directory prefix such as 'candidate/' that isolates a candidate build from
    the published tables. An entry in ``silver`` with a gold table's name overrides it as an input.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        silver: Mapping[str, DataFrame],
        path_prefix: str = "",
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.silver = silver
        self._area = path_prefix

    def table(self, name: str) -> Table:
        return self.warehouse.table(self._area + name)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a gold table without its ingestion timestamp column."""
        return self.table(name).read(version).drop(GOLD_TIMESTAMP_COLUMN)

    def rebuild(
        self, name: str, keep_repeats: bool = False, check: Check | None = None
    ) -> None:
        """Rebuild and overwrite one table, reading its upstream gold tables from storage."""
        model = MODELS[name]
        df = model.rows(self._input, keep_repeats)
        source_types = get_source_types(self._input(model.inputs[0]))
        output_df = with_gold_timestamp(df) if model.is_stamped else df
        self.table(name).replace(output_df, check, model.clustered_by, source_types)

    def rebuild_if_valid(self, name: str, critical_columns: Collection[str]) -> None:
        """Rebuild and test a table, publishing it only if the tests on ``critical_columns`` pass."""

        def check(written_df: DataFrame) -> None:
            results = self._test(name, get_table_rules(name), written_df)
            require_passed(
                [result for result in results if result.rule.column in critical_columns]
            )

        self.rebuild(name, check=check)

    def load_if_missing(self, *names: str) -> None:
        """Run the initial load for each table that does not exist yet, in the given order."""
        for name in names:
            if not self.table(name).exists():
                self.rebuild(name)

    def test(self, name: str, rules: Sequence[Rule] | None = None) -> list[RuleResult]:
        """Run a table's declared data quality rules, or ``rules`` if given, and save the results."""
        return self._test(
            name, get_table_rules(name) if rules is None else rules, self.read(name)
        )

    def fingerprints(self) -> DataFrame:
        """Return one ``compute_table_fingerprint`` row per gold table."""
        return union_all(
            compute_table_fingerprint(name, self.read(name)) for name in MODELS
        )

    def publish(self, namespace: str) -> None:
        """Register the tables in ``namespace`` as catalog views that track the latest version."""
        for name, model in MODELS.items():
            view = CatalogView(
                f"{namespace}.{name}", model.description, KEY_DESCRIPTIONS
            )
            self.table(name).expose(view)

    def fed_by(self, **inputs: DataFrame) -> StarSchema:
        """Return a ``StarSchema`` over the same gold tables with the given inputs overridden."""
        return StarSchema(self.warehouse, {**self.silver, **inputs}, self._area)

    def _input(self, name: str) -> DataFrame:
        return self.silver[name] if name in self.silver else self.read(name)

    def _test(
        self, name: str, rules: Sequence[Rule], df: DataFrame
    ) -> list[RuleResult]:
        if not rules:
            return []
        target_df = with_scaled_shuffle_partitions(df, df.count())
        results = run_rules(
            rules,
            lambda table: target_df if table == name else self.read(table),
            expect_unique=True,
        )
        self.table(f"test_results/{name}").replace(
            results_to_dataframe(self.spark, results)
        )
        return results
