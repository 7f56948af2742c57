"""The accepted ward tables, derived from the raw feeds in one plan.

``load(feeds, as_of)`` runs the six load jobs parents first: doctors are
checked against accepted specialties, visits against accepted doctors and
patients, prescriptions against accepted drugs and visits.  Everything is
lazy; a caller that writes several outputs should materialise the checked
tables first (see :mod:`wardbook.plans.jobs`).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wardbook.config import AS_OF, TABLES
from wardbook.functions.sizing import broadcast_if_small
from wardbook.operators import ingest as ing
from wardbook.sources.feeds import Feeds, read_requests


@dataclass(frozen=True)
class Ward:
    """The six accepted tables with their stored columns."""

    specializations: DataFrame
    drugs: DataFrame
    doctors: DataFrame
    patients: DataFrame
    visits: DataFrame
    prescriptions: DataFrame
    # Known row counts of the tables (recorded when they were stored); used
    # to decide broadcasts of catalogues without running a count.
    sizes: dict = field(default_factory=dict, compare=False)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def size(self, name: str) -> int | None:
        return self.sizes.get(name)

    def small(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """``df`` (default: the table itself), derived from catalogue ``name``,
        broadcast when the catalogue is small enough."""
        return broadcast_if_small(self.table(name) if df is None else df, rows=self.size(name))

    def replace(self, **tables) -> "Ward":
        return Ward(**{t: tables.get(t, self.table(t)) for t in TABLES}, sizes={})


@dataclass(frozen=True)
class Load:
    """Outcome of loading all feeds: one :class:`Ingested` per table."""

    results: dict
    as_of: _dt.date

    @property
    def ward(self) -> Ward:
        return Ward(**{t: self.results[t].accepted for t in TABLES})

    def result(self, table: str) -> ing.Ingested:
        return self.results[table]


def load(feeds: Feeds, as_of=AS_OF, mode: str = "standard") -> Load:
    """Run the six load jobs, each child checked against accepted parents."""
    specs = ing.ingest_specializations(feeds.specializations)
    drugs = ing.ingest_drugs(feeds.drugs)
    doctors = ing.ingest_doctors(feeds.doctors, specs.accepted)
    patients = ing.ingest_patients(feeds.patients, mode)
    visits = ing.ingest_visits(feeds.visits, doctors.accepted, patients.accepted, as_of)
    prescriptions = ing.ingest_prescriptions(feeds.prescriptions, drugs.accepted, visits.accepted)
    results = {
        "specializations": specs,
        "drugs": drugs,
        "doctors": doctors,
        "patients": patients,
        "visits": visits,
        "prescriptions": prescriptions,
    }
    return Load(results, as_of)


def accepted_ward(spark: SparkSession, folder: str, as_of=AS_OF) -> Ward:
    """Accepted tables of the feeds stored under ``folder``."""
    return load(Feeds.read(spark, folder), as_of).ward


def requests(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A request table stored under ``folder``."""
    return read_requests(spark, folder, table)
