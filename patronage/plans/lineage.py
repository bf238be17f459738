"""Lineage and refresh-report jobs over the dataset catalog tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import lineage
from patronage.sources import read_source

# Time at which the freshness report is evaluated unless told otherwise.
FRESHNESS_AS_OF = dt.datetime(2024, 12, 24, 13, 37, 30)


def upstream_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dataset's transitive ancestors at their shortest distance."""
    return lineage.upstream_lineage(read_source(spark, source_dir, "edges"))


def downstream_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dataset's transitive dependents at their shortest distance."""
    return lineage.downstream_impact(read_source(spark, source_dir, "edges"))


def stored_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dataset's nearest stored ancestors, looking through views."""
    return lineage.stored_dependencies(read_source(spark, source_dir, "edges"),
                                       read_source(spark, source_dir, "datasets"))


def freshness_report(spark: SparkSession, source_dir: str, *,
                     as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """One refresh status per catalog dataset at ``as_of``."""
    return lineage.freshness_report(read_source(spark, source_dir, "datasets"),
                                    read_source(spark, source_dir, "edges"),
                                    read_source(spark, source_dir, "refresh_log"), as_of)


def stale_dependency_chains(spark: SparkSession, source_dir: str, *,
                            as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """The dependencies that hold back each waiting table, and how far behind they are."""
    return lineage.stale_dependency_chains(read_source(spark, source_dir, "datasets"),
                                           read_source(spark, source_dir, "edges"),
                                           read_source(spark, source_dir, "refresh_log"), as_of)


def refresh_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh wave per dataset so that every dataset follows all its ancestors."""
    return lineage.refresh_waves(read_source(spark, source_dir, "edges"),
                                 read_source(spark, source_dir, "datasets"))


def dependency_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datasets caught in dependency cycles, grouped by cycle."""
    return lineage.dependency_cycles(read_source(spark, source_dir, "edges"))


def refresh_cadence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh counts, largest gap and late refreshes per scheduled table."""
    return lineage.refresh_cadence_report(read_source(spark, source_dir, "datasets"),
                                          read_source(spark, source_dir, "refresh_log"))
