"""Read the raw feeds with their declared schemas and pick current versions.

Each feed lives at ``<folder>/<table>.parquet``.  Versioned feeds carry
``received_at``: a later row with the same key is a newer version of the
record and an identical row is a resend.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook import schema
from wardbook.config import KEYS, TABLES
from wardbook.functions.national_id import pad_patient_id
from wardbook.functions.text import blank_to_null


def feed_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one entity feed exactly as delivered, with its declared schema."""
    return spark.read.schema(schema.FEED[table]).parquet(feed_path(folder, table))


def read_requests(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one request table with its declared schema."""
    return spark.read.schema(schema.REQUESTS[table]).parquet(feed_path(folder, table))


def feeds_version(spark: SparkSession, folder: str) -> tuple:
    """Number, total size and newest change of the files of all entity feeds; the files' content is not read."""
    files = spark.read.format("binaryFile").load([feed_path(folder, t) for t in TABLES])
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime").cast("string")).first())


# Text date layouts accepted from loosely typed batches, tried in order.  Two-
# digit years read as 20yy.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MMM-yyyy", "dd-MMM-yy", "yyMMdd")


def coerce(df: DataFrame, table: str, received_at=None) -> DataFrame:
    """Give an incoming batch the declared feed schema.

    Columns the batch omits become NULL (``received_at`` becomes the given
    timestamp); text dates are parsed with :data:`DATE_FORMATS`; other
    values are converted with ``try_cast``, so a bad value becomes NULL and
    the checks reject the record instead of the job failing.  A patient id
    that arrives as a number regains its leading zeros when it has fewer
    than 11 digits (longer numbers are kept whole for the width check).
    """
    out = []
    for f in schema.FEED[table].fields:
        if f.name not in df.columns:
            value = F.lit(received_at) if f.name == "received_at" and received_at is not None else F.lit(None)
            out.append(value.cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        given = df.schema[f.name].dataType
        if given == f.dataType:
            pass
        elif isinstance(f.dataType, T.DateType) and isinstance(given, T.StringType):
            c = F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_FORMATS])
        elif f.name == "patient_id" and isinstance(given, (T.IntegralType, T.DecimalType)):
            digits = c.cast("decimal(38,0)").cast("string")
            c = F.when(F.length(digits) < 11, F.lpad(digits, 11, "0")).otherwise(digits)
        else:
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def normalise(df: DataFrame, table: str) -> DataFrame:
    """Empty strings become NULL and 10-digit patient ids regain their zero.

    Nothing is trimmed or recased: such values are evidence for the checks.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null(c)
            if f.name == "patient_id":
                c = pad_patient_id(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Keep, per key, the row with the latest ``received_at``.

    Runs as one hash-partitioned aggregation with a map-side partial step,
    so repeated versions are merged before the shuffle.  Ties on
    (key, received_at) are copies; the struct ordering still makes the pick
    deterministic.  Rows with a NULL key are grouped by a hash of the whole
    row instead, so they stay apart (only exact copies merge) and the checks
    can still report them, without a second scan.
    """
    others = [c for c in df.columns if c not in (key, "received_at")]
    packed = F.struct(F.col("received_at"), *[F.col(c) for c in others])
    apart = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(c) for c in df.columns]))
    latest = df.groupBy(F.col(key), apart.alias("_apart")).agg(F.max(packed).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in ["received_at", *others]])


def current(df: DataFrame, table: str) -> DataFrame:
    """Normalised current version of every record of a raw feed."""
    clean = normalise(df, table)
    if "received_at" in clean.columns:
        clean = latest_versions(clean, KEYS[table])
    return clean


@dataclass(frozen=True)
class Feeds:
    """The six raw entity feeds, as delivered."""

    specializations: DataFrame
    drugs: DataFrame
    doctors: DataFrame
    patients: DataFrame
    visits: DataFrame
    prescriptions: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @staticmethod
    def read(spark: SparkSession, folder: str) -> "Feeds":
        return Feeds(*[read_feed(spark, folder, t) for t in TABLES])

    def current(self, name: str) -> DataFrame:
        return current(self.table(name), name)
