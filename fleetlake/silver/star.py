"""The star schema exposed as DataFrames for reporting jobs."""

from collections.abc import Callable
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlake.silver.dimensions import (
    PROCESSED_AT,
    build_devices,
    build_installers,
    build_members,
    build_vehicles_by_plate,
    build_vehicles_by_owner,
)
from fleetlake.silver.facts import (
    AMOUNT,
    FACT,
    build_installations_by_plate,
    build_weighted_installations,
)
from fleetlake.sources.extracts import BrandKeywords, Contracts, FleetLog, Installers
from fleetlake.sources.tables import is_stored, read_table, read_or_build


class StarSchema:
    """The silver tables, read from ``silver_dir`` if stored there and otherwise built from the raw tables.

    Builds are lazy and not persisted, so Spark computes only the tables and columns that a report uses.
    If ``before`` is set, builds use only the rows ingested before that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str | None,
        silver_dir: str | None = None,
        before: datetime | None = None,
    ):
        self._spark = spark
        self._silver_dir = silver_dir
        self._raw = cache(
            lambda extract_cls: extract_cls.read(spark, bronze_dir).loaded(
                before=before
            )
        )

    @cached_property
    def installers(self) -> DataFrame:
        """The installer dimension."""
        return self._table(
            "dim_installers", lambda: build_installers(self._raw(Installers))
        )

    @cached_property
    def members(self) -> DataFrame:
        """The member dimension."""
        return self._table("dim_members", lambda: build_members(self._raw(Contracts)))

    @cached_property
    def vehicles(self) -> DataFrame:
        """The vehicle dimension's ID, line and book value columns, none of which requires the brand lookup."""
        vehicles = self._table(
            "dim_vehicles", lambda: build_vehicles_by_owner(self._raw(Contracts))
        )
        return vehicles.select("id_veiculo", "linha_veiculo", "valor_fipe")

    @cached_property
    def devices(self) -> DataFrame:
        """The tracker inventory."""
        return self._table("dim_devices", lambda: build_devices(self._raw(FleetLog)))

    def facts(self, *columns: str, count_owners: bool = True) -> DataFrame:
        """Return the given columns of the installation fact table, which may include ``amount``.

        If the fact table is not stored, rows with equal values in these columns are aggregated into a ``copies`` count.
        Callers that join vehicles themselves can pass ``count_owners=False`` to omit owners from it and save a join.
        """
        if is_stored(self._spark, self._silver_dir, FACT):
            stored_df = read_table(self._spark, self._silver_dir, FACT)
            return stored_df.withColumn(AMOUNT, stored_df["valor_instalacao"]).select(
                *columns
            )
        vehicles = self.vehicles if count_owners else self.vehicles.limit(0)
        return build_weighted_installations(
            self._raw(Contracts),
            self._raw(FleetLog),
            vehicles,
            self.installers,
            columns,
        )

    @cached_property
    def vehicles_by_plate(self) -> DataFrame:
        """The vehicle dimension with one row per plate."""
        sources = (Contracts, BrandKeywords)
        return self._table(
            "dim_vehicles_by_plate",
            lambda: build_vehicles_by_plate(*map(self._raw, sources)),
        )

    @cached_property
    def facts_by_plate(self) -> DataFrame:
        """The installation fact table with one row per plate."""
        sources = (Contracts, FleetLog, Installers)
        return self._table(
            "fct_installations_by_plate",
            lambda: build_installations_by_plate(*map(self._raw, sources)),
        )

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return read_or_build(self._spark, self._silver_dir, name, build).drop(
            PROCESSED_AT
        )
