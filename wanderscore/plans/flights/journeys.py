"""Find cheapest trips and connected components in the graph of quoted routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.operators.graphs import connected_components
from wanderscore.operators.joins import lookup_join
from wanderscore.plans.flights.quotes import ROUTE, filter_usable_quotes
from wanderscore.rules import FLIGHT_RULES
from wanderscore.sources.scratch import Workspace, materialize

HOME_AIRPORT = FLIGHT_RULES.home_airport


def find_cheapest_by_stay(
    batch: DataFrame,
    home_airport: str = HOME_AIRPORT,
    min_stay_days: int = 3,
    max_stay_days: int = 14,
) -> DataFrame:
    """Find the cheapest round trip from the home airport per destination and length of stay.

    Only the cheapest quote per day and direction can be part of such a trip, so only those are
    joined.
    """

    def get_cheapest_per_day(
        home_col: str, airport_col: str, leg_name: str
    ) -> DataFrame:
        return (
            filter_usable_quotes(batch)
            .where(
                (F.col(home_col) == home_airport) & (F.col(airport_col) != home_airport)
            )
            .withColumn(f"{leg_name}_day", F.to_date("departure"))
            .groupBy(F.col(airport_col).alias("airport_id"), f"{leg_name}_day")
            .agg(F.min(F.struct("min_price", "quote_id")).alias(leg_name))
        )

    trip = F.struct(
        (F.col("out.min_price") + F.col("back.min_price")).alias("trip_price"),
        F.col("out_day").alias("departure_day"),
        F.col("out.quote_id").alias("outbound_quote_id"),
        F.col("back.quote_id").alias("return_quote_id"),
    )
    return (
        get_cheapest_per_day("origin", "destination", "out")
        .withColumn(
            "stay_days",
            F.explode(F.sequence(F.lit(min_stay_days), F.lit(max_stay_days))),
        )
        .withColumn("back_day", F.date_add("out_day", "stay_days"))
        .join(
            get_cheapest_per_day("destination", "origin", "back"),
            ["airport_id", "back_day"],
        )
        .groupBy("airport_id", "stay_days")
        .agg(F.min(trip).alias("trip"), F.count("*").alias("n_departure_days"))
        .select("airport_id", "stay_days", "trip.*", "n_departure_days")
    )


def find_cheapest_journeys(
    batch: DataFrame, home_airport: str = HOME_AIRPORT, max_wait_days: int = 1
) -> DataFrame:
    """Find the lowest fare from home to each airport over any number of separately booked legs.

    Uses Bellman-Ford-style relaxation. The ``way`` column holds the best path cost (fare, then leg
    count) per airport and day. Each iteration extends only the paths improved by the previous one,
    until no path improves.
    """
    legs = materialize(
        filter_usable_quotes(batch)
        .where(F.col("destination") != home_airport)
        .groupBy(*ROUTE, F.to_date("departure").alias("day"))
        .agg(F.ceil(F.min("min_price")).alias("fare"))
    )
    direct_legs = legs.where(F.col("origin") == home_airport).withColumnRenamed(
        "destination", "airport_id"
    )
    initial_path = F.struct(F.col("fare").alias("total_fare"), F.lit(1).alias("n_legs"))
    paths = direct_legs.select("airport_id", "day", initial_path.alias("way"))

    # A path found in iteration n has n legs, so the leg count identifies the next frontier.
    n_legs, workspace = 1, Workspace()
    while not (frontier := paths.where(F.col("way.n_legs") == n_legs)).isEmpty():
        extended_paths = _extend_paths(frontier, legs, max_wait_days)
        paths = workspace.supersede(
            paths.union(extended_paths)
            .groupBy("airport_id", "day")
            .agg(F.min("way").alias("way"))
        )
        n_legs += 1

    return (
        paths.unionByName(
            direct_legs.select("airport_id", "fare"), allowMissingColumns=True
        )
        .groupBy("airport_id")
        .agg(F.min("way").alias("way"), F.min("fare").alias("direct_fare"))
        .select("airport_id", "way.*", "direct_fare")
    )


def _extend_paths(paths: DataFrame, legs: DataFrame, max_wait_days: int) -> DataFrame:
    """Extend each path with every leg that departs its last airport within ``max_wait_days``."""
    candidate_departures = paths.withColumn(
        "wait", F.explode(F.sequence(F.lit(0), F.lit(max_wait_days)))
    ).select(
        F.col("airport_id").alias("origin"),
        F.date_add("day", "wait").alias("day"),
        "way",
    )
    # Drop fares on integer overflow; a wrapped value would be mistaken for the cheapest fare.
    total_fare = F.try_add("way.total_fare", "fare")
    extended_path = F.struct(
        total_fare.alias("total_fare"), (F.col("way.n_legs") + 1).alias("n_legs")
    )
    return (
        legs.join(candidate_departures, ["origin", "day"])
        .where(total_fare.isNotNull())
        .select(
            F.col("destination").alias("airport_id"), "day", extended_path.alias("way")
        )
    )


def find_airport_networks(
    quotes: DataFrame, home_airport: str = HOME_AIRPORT
) -> DataFrame:
    """Find each airport's connected component, its size, and whether it has the home airport."""
    components = connected_components(filter_usable_quotes(quotes), *ROUTE)
    members = materialize(components.toDF("airport_id", "network_id"))
    network_stats = members.groupBy("network_id").agg(
        F.count("*").alias("n_airports"),
        F.bool_or(F.col("airport_id") == home_airport).alias("reaches_home"),
    )
    return lookup_join(members, network_stats, ["network_id"]).select(
        "airport_id", "network_id", "n_airports", "reaches_home"
    )
