"""A common interface to claims data for all reports, whether or not a warehouse has been built.

Reports take a ``data_dir``. If it is a warehouse, they read its stored tables, which is recommended
for running many reports on large data. If it is a folder of raw extracts, they derive only the
columns they need as part of their own query plan.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimstrata.model import catalog, cleaning, rollups, star
from claimstrata.model.catalog import Warehouse
from claimstrata.model.feeds import CLAIM_FEEDS, PRESCRIPTIONS, Feed
from claimstrata.operators.frames import union_all
from claimstrata.sources.extracts import read_extract
from claimstrata.sources.location import Location
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import TableSpec


class Model(ABC):
    """Exposes the tables of all layers as DataFrames.

    Methods that take ``columns`` return at least those columns. Claims also always include their
    key and ``beneficiary_id``.
    """

    @abstractmethod
    def staging(self, name: str) -> DataFrame:
        """Return a raw staging table."""

    def staged(self, feed: Feed) -> DataFrame:
        """Return all raw rows of a feed."""
        return feed.staged(self.staging)

    @abstractmethod
    def silver(self, feed: Feed, columns: Sequence[str] = ()) -> DataFrame:
        """Return the valid rows of a feed with exactly the given columns (default: all)."""

    @abstractmethod
    def quarantine(self, feed: Feed, columns: Sequence[str]) -> DataFrame:
        """Return the rejected rows of a feed with their ``_rejection_reason``."""

    @abstractmethod
    def patient_census(self, *feeds: Feed) -> DataFrame:
        """Return each feed row's ``beneficiary_id``, a cheap projection for detecting key skew."""

    @abstractmethod
    def all_claims(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return all silver claims, including those of unknown patients. Cheap to re-read."""

    @abstractmethod
    def all_fills(self) -> DataFrame:
        """Return all silver fills, including those not in the fact table. Cheap to re-read."""

    @abstractmethod
    def beneficiaries(self) -> DataFrame:
        """Return one row per known patient."""

    def enrolled(self) -> DataFrame:
        """Return the ``beneficiary_id`` of every known patient."""
        return self.beneficiaries().select("beneficiary_id")

    @abstractmethod
    def providers(self) -> DataFrame:
        """Return the ``provider_id`` and ``provider_type`` of every facility and physician."""

    @abstractmethod
    def diagnoses(self) -> DataFrame:
        """Return one row per ``icd9_code`` used as the first or second diagnosis on a claim."""

    @abstractmethod
    def claims(self, columns: Sequence[str] = (), reused: bool = False) -> DataFrame:
        """Return claim facts. Set ``reused`` if claims, providers or diagnoses are needed again."""

    @abstractmethod
    def attributed_claims(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return claim facts with their ``provider_id`` and ``provider_type``."""

    @abstractmethod
    def fills(self) -> DataFrame:
        """Return prescription facts."""

    @abstractmethod
    def beneficiary_years(self) -> DataFrame:
        """Return utilisation and cost per patient and year."""

    @abstractmethod
    def provider_years(self) -> DataFrame:
        """Return volume, cost and patient counts per provider and year."""

    @abstractmethod
    def adherence(self) -> DataFrame:
        """Return days covered per patient, drug and year."""


class DerivedModel(Model):
    """Derives silver and gold rows on demand from a folder of raw extracts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._kept_claims: DataFrame | None = None
        self._kept_fills: DataFrame | None = None

    def staging(self, name: str) -> DataFrame:
        return read_extract(self._spark, self._data_dir, name)

    def silver(self, feed: Feed, columns: Sequence[str] = ()) -> DataFrame:
        return cleaning.clean(feed, self.staged(feed), columns)

    def quarantine(self, feed: Feed, columns: Sequence[str]) -> DataFrame:
        return cleaning.validate_staged_rows(feed, self.staged(feed), columns).filter(
            cleaning.IS_REJECTED
        )

    def patient_census(self, *feeds: Feed) -> DataFrame:
        ids = union_all(self.staged(feed).select("desynpuf_id") for feed in feeds)
        return ids.toDF("beneficiary_id")

    def all_claims(self, columns: Sequence[str] = ()) -> DataFrame:
        # Cleaning the wide claim rows is the expensive step, so materialise the projected result.
        if self._kept_claims is None or not set(columns) <= set(
            self._kept_claims.columns
        ):
            self._kept_claims = materialize(star.claims(self.silver, columns))
        return self._kept_claims

    def all_fills(self) -> DataFrame:
        if self._kept_fills is None:
            self._kept_fills = materialize(star.fills(self.silver))
        return self._kept_fills

    @cached_property
    def _beneficiaries(self) -> DataFrame:
        return star.beneficiaries(self.silver)

    def beneficiaries(self) -> DataFrame:
        return self._beneficiaries

    def providers(self) -> DataFrame:
        return star.providers(self.all_claims(star.PROVIDER_COLUMNS))

    def diagnoses(self) -> DataFrame:
        return star.diagnoses(self.all_claims(star.DIAGNOSIS_COLUMNS))

    def claims(self, columns: Sequence[str] = (), reused: bool = False) -> DataFrame:
        if reused:
            return star.filter_enrolled(
                self.all_claims(columns), self.enrolled(), "claim_id"
            )
        df = star.claims(self.silver, columns)
        ids = self.patient_census(*CLAIM_FEEDS.values())
        return star.filter_enrolled(df, self.enrolled(), "claim_id", ids)

    def attributed_claims(self, columns: Sequence[str] = ()) -> DataFrame:
        facts = self.claims([*columns, *star.PROVIDER_COLUMNS], reused=True)
        return star.with_providers(facts, self.providers(), census=self._kept_claims)

    def fills(self) -> DataFrame:
        ids = self.patient_census(PRESCRIPTIONS)
        return star.build_fill_facts(star.fills(self.silver), self.enrolled(), ids)

    def beneficiary_years(self) -> DataFrame:
        return rollups.beneficiary_years(
            self.claims(rollups.BENEFICIARY_YEAR_INPUT), self.fills()
        )

    def provider_years(self) -> DataFrame:
        return rollups.provider_years(
            self.attributed_claims(rollups.PROVIDER_YEAR_INPUT)
        )

    def adherence(self) -> DataFrame:
        return rollups.adherence(self.fills())


class StoredModel(Model):
    """Reads the tables of a built warehouse.

    All gold tables are pinned to a single release and are unaffected by concurrent writes. Silver
    tables are read at their latest version, or pinned to the same release if ``as_released`` is set.
    """

    def __init__(self, warehouse: Warehouse, as_released: bool = False):
        self._warehouse = warehouse
        pinned = catalog.BUILT_TABLES if as_released else catalog.GOLD
        self._versions = {
            spec: ver for spec, ver in warehouse.released().items() if spec in pinned
        }

    def _read(self, spec: TableSpec) -> DataFrame:
        return self._warehouse.table(spec).read(self._versions.get(spec))

    def staging(self, name: str) -> DataFrame:
        return self._warehouse.staging(name).content()

    def silver(self, feed: Feed, columns: Sequence[str] = ()) -> DataFrame:
        spec = catalog.SILVER[feed]
        return self._read(spec).selectExpr(*(columns or spec.columns))

    def quarantine(self, feed: Feed, columns: Sequence[str]) -> DataFrame:
        quarantined = self._read(catalog.QUARANTINE[feed]).filter(
            "_recovered_at IS NULL"
        )
        return quarantined.select(*columns, cleaning.REASON)

    def patient_census(self, *feeds: Feed) -> DataFrame:
        ids = union_all(self.silver(feed, ["desynpuf_id"]) for feed in feeds)
        return ids.toDF("beneficiary_id")

    def all_claims(self, columns: Sequence[str] = ()) -> DataFrame:
        return star.claims(self.silver, columns)

    def all_fills(self) -> DataFrame:
        return star.fills(self.silver)

    def beneficiaries(self) -> DataFrame:
        return self._read(catalog.DIM_BENEFICIARY)

    def providers(self) -> DataFrame:
        dim_provider = self._read(catalog.DIM_PROVIDER)
        return dim_provider.select("provider_id", "provider_type")

    def diagnoses(self) -> DataFrame:
        return self._read(catalog.DIM_DIAGNOSIS)

    def claims(self, columns: Sequence[str] = (), reused: bool = False) -> DataFrame:
        selected_columns = dict.fromkeys([*star.CLAIM_KEY, "beneficiary_id", *columns])
        return self.attributed_claims().select(*selected_columns)

    def attributed_claims(self, columns: Sequence[str] = ()) -> DataFrame:
        return self._read(catalog.FCT_CLAIMS)

    def fills(self) -> DataFrame:
        return self._read(catalog.FCT_PRESCRIPTION_EVENTS)

    def beneficiary_years(self) -> DataFrame:
        return self._read(catalog.AGG_BENEFICIARY_YEAR)

    def provider_years(self) -> DataFrame:
        return self._read(catalog.AGG_PROVIDER_YEAR)

    def adherence(self) -> DataFrame:
        return self._read(catalog.AGG_MEDICATION_ADHERENCE)


def open_model(spark: SparkSession, data_dir: str, as_released: bool = False) -> Model:
    """Open the claims model for ``data_dir``, either a warehouse or a folder of raw extracts."""
    if any(
        (Location(spark, data_dir) / layer).exists() for layer in ("staging", "silver")
    ):
        return StoredModel(Warehouse(spark, data_dir), as_released)
    return DerivedModel(spark, data_dir)
