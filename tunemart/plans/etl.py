"""The warehouse's entry points: reset, load and transform, append, check."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tunemart.operators.frames import rebalance_scan, union_all
from tunemart.operators.joins import lookup_join
from tunemart.plans import incremental, layout, staging, star
from tunemart.plans.staging import Growth, Staged
from tunemart.plans.star import Rules
from tunemart.quality import constraints
from tunemart.session import run_concurrently
from tunemart.settings import Settings
from tunemart.sinks.scratch import materialize
from tunemart.sinks.warehouse import Warehouse
from tunemart.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)

log = logging.getLogger(__name__)

BUILD_STEPS = (SONGS, USERS, ARTISTS, SONGPLAYS, TIME)


@dataclass(frozen=True)
class _Step:
    """How one star table follows from staging.

    Attributes:
        table: The table.
        inputs: What it depends on.
        build: Gives all its rows.
        rule: Names the way in which ``build`` does that, if there are several.
        merge: Gives the same from the stored table and the rows appended to its only input.
        extend: Brings the stored table to the same in place, from each input's ``Growth``.
    """

    table: Table
    inputs: list[Staged]
    build: Callable[[], DataFrame]
    rule: str = ""
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    extend: Callable[..., None] | None = None

    def interleaved(self) -> _Step:
        """The step that stores the same rows in Z-order, which only a whole build can keep."""
        return _Step(
            layout.interleaved(self.table),
            self.inputs,
            lambda: layout.with_z_order(
                materialize(self.build(), compact=True), self.table
            ),
            f"interleaved {self.rule}",
        )

    def commit(self, warehouse: Warehouse, run: int) -> None:
        """Publish the table with its rule and the positions of its inputs, unless it has those."""
        noted = warehouse.stamp(self.table)
        position = "\n".join(staged.position for staged in self.inputs)
        reached = noted["position"] if noted.get("rule") == self.rule else ""
        if reached == position:
            log.info("%s is up to date", self.table.name)
            return
        stamp = {"run": run, "position": position, "rule": self.rule}
        growths = list(map(Staged.since, self.inputs, reached.split("\n")))
        if self.extend and all(growths):
            with warehouse.updating(self.table, **stamp):
                self.extend(*growths)
        elif self.merge and all(growths):
            merged = self.merge(warehouse.read_stored(self.table), growths[0].new)
            warehouse.replace(self.table, merged, **stamp)
        else:
            warehouse.replace(self.table, self.build(), **stamp)
        log.info("%s committed in run %d", self.table.name, run)


def reset_warehouse(warehouse: Warehouse) -> list[str]:
    """Drop the staging and star tables, and create them empty. Other tables stay.

    A run deletes only files that it wrote itself. Returns the folders that still hold dropped
    data of other runs; nothing reads them any more, and they can be deleted.
    """
    for table in WAREHOUSE_TABLES:
        warehouse.drop(table)
        warehouse.create(table)
    return [
        folder for table in WAREHOUSE_TABLES for folder in warehouse.leftovers(table)
    ]


def load_and_transform(spark: SparkSession, settings: Settings) -> Warehouse:
    """The main job: stage the raw JSON in place of earlier rows, and build the star from it."""
    warehouse = settings.open_warehouse(spark)
    staging.load(warehouse, settings.feeds(spark), settings.strict)
    refresh_star(warehouse, settings.rules)
    return warehouse


def append_delivery(spark: SparkSession, settings: Settings) -> Warehouse:
    """Stage the files that aren't loaded yet, and bring the star up to date."""
    warehouse = settings.open_warehouse(spark)
    staging.append(
        warehouse, settings.feeds(spark), settings.strict, settings.whole_files
    )
    refresh_star(warehouse, settings.rules)
    return warehouse


def run_full_pipeline(
    spark: SparkSession, settings: Settings, fail_on_violation: bool = False
) -> DataFrame:
    """Reset, load and transform, check. Returns each table's size and the outcome of its checks."""
    reset_warehouse(settings.open_warehouse(spark))
    warehouse = load_and_transform(spark, settings)
    checked = constraints.check_star_primary_keys(warehouse, fail_on_violation)
    sizes = count_table_rows(warehouse, STAGING_TABLES)
    return checked.drop("distinct_keys").unionByName(sizes, allowMissingColumns=True)


def refresh_star(warehouse: Warehouse, rules: Rules = Rules()) -> None:
    """Make the star what a fresh build from the warehouse's staging tables would be."""
    events = Staged.stored(warehouse, STAGING_EVENTS)
    build_star(warehouse, events, Staged.stored(warehouse, STAGING_SONGS), rules)


def build_star(
    warehouse: Warehouse, events: Staged, catalogue: Staged, rules: Rules = Rules()
) -> None:
    """Bring the five star tables up to the given staging rows, committing each on its own.

    A table that is up to date is skipped, so a run that stopped is finished by running it again.
    Where rows were only appended, users and artists merge those alone, and the other tables
    are extended in place. Facts matched by length are rebuilt, as a new song may be any play's
    nearest.
    """
    if rules.interleaved and not warehouse.buckets:
        raise ValueError("the interleaved layout needs a number of buckets")
    run = 1 + max(warehouse.stamp(table).get("run", 0) for table in BUILD_STEPS)
    song_rule = star.unique_songs if rules.unique_songs else star.songs
    fact_rule = (
        star.strict_songplays if rules.one_fact_per_play else star.repairable_songplays
    )

    def add_times(grown: Growth) -> None:
        incremental.insert_new_times(
            warehouse, star.build_time_dimension_from_events(grown.new)
        )

    songs = _Step(
        SONGS,
        [catalogue],
        lambda: song_rule(catalogue.rows),
        song_rule.__name__,
        extend=(
            None
            if rules.unique_songs
            else lambda grown: warehouse.append(SONGS, grown.new)
        ),
    )
    users = _Step(
        USERS, [events], lambda: star.users(events.rows), merge=incremental.merged_users
    )
    artists = _Step(
        ARTISTS,
        [catalogue],
        lambda: star.artists(catalogue.rows),
        merge=incremental.merged_artists,
    )
    facts = _Step(
        SONGPLAYS,
        [events, catalogue],
        lambda: fact_rule(rebalance_scan(events.rows), catalogue.rows),
        fact_rule.__name__,
        extend=(
            None
            if rules.one_fact_per_play
            else partial(incremental.extend_facts, warehouse)
        ),
    )
    times = _Step(
        TIME,
        [events],
        lambda: star.build_time_dimension(warehouse.read(SONGPLAYS)),
        extend=add_times,
    )
    if rules.interleaved:
        songs = songs.interleaved()
        facts = facts.interleaved()

    def commit_in_turn(steps: list[_Step]) -> None:
        for step in steps:
            step.commit(warehouse, run)

    independent = [[songs], [users], [artists], [facts, times]]
    run_concurrently(
        warehouse.spark, [partial(commit_in_turn, steps) for steps in independent]
    )


def get_build_log(warehouse: Warehouse) -> DataFrame:
    """For each step of the star's build: the run that committed it, and what its table holds."""
    return union_all(
        constraints.summarize_keys({table: warehouse.read(table)}).select(
            lit(step_no).alias("step_no"),
            "table_name",
            lit(warehouse.stamp(table).get("run"))
            .cast("int")
            .alias("committed_in_run"),
            "row_count",
            "distinct_keys",
        )
        for step_no, table in enumerate(BUILD_STEPS, start=1)
    )


def count_table_rows(
    warehouse: Warehouse, tables: tuple[Table, ...] = WAREHOUSE_TABLES
) -> DataFrame:
    """``table_name`` and ``row_count`` of each stored table."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in tables
    )


def count_table_users(warehouse: Warehouse) -> DataFrame:
    """``row_counts`` with each table's different ``users``, null if it has no user_id."""

    def counts(table: Table) -> DataFrame:
        users = (
            "count(DISTINCT user_id)" if "user_id" in table.names else "bigint(NULL)"
        )
        return warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{users} AS users",
        )

    return union_all(map(counts, WAREHOUSE_TABLES))


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """A row for each column of the staging and star tables, as the catalog has them."""

    def columns_of(table: Table) -> DataFrame:
        columns = [
            f"named_struct('column_no', {number}, 'column_name', '{name}', 'data_type', '{kind}')"
            for number, (name, kind) in enumerate(warehouse.read(table).dtypes, start=1)
        ]
        listed = f"inline(array({', '.join(columns)}))"
        return count_table_rows(warehouse, (table,)).selectExpr(
            "table_name", listed, "row_count"
        )

    return union_all(columns_of(table) for table in WAREHOUSE_TABLES)


def join_facts_to_dimensions(warehouse: Warehouse) -> DataFrame:
    """Each stored fact row with one value from every dimension, to show that its keys resolve.

    Songs and artists are looked up once per different pair of them, so the fact rows meet both in
    one join.
    """
    facts = warehouse.read(SONGPLAYS)
    pair = ["song_id", "artist_id"]
    songs = warehouse.read(SONGS).groupBy("song_id").agg(count("*").alias("song_rows"))
    artists = warehouse.read(ARTISTS).selectExpr("artist_id", "name AS artist_name")
    pairs = lookup_join(facts.select(*pair).distinct(), songs, ["song_id"])
    facts = lookup_join(
        facts, lookup_join(pairs, artists, ["artist_id"]), pair, nulls_match=True
    )
    for table, value in ((USERS, "level AS user_level"), (TIME, "weekday")):
        facts = lookup_join(
            facts, warehouse.read(table).selectExpr(table.key, value), [table.key]
        )
    looked_up = (
        "user_level",
        "artist_name",
        "zeroifnull(song_rows) AS song_rows",
        "weekday",
    )
    return facts.selectExpr(*SONGPLAYS.names, *looked_up)
