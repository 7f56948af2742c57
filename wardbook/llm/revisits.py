"""Resolve the not-modified revisits of a web archive.

When a server answers "304 Not Modified", a crawler stores a revisit record
without content.  The page it stands for is the latest earlier full response
of the same address, if their validators agree.  An as-of join
finds it, and the revisit's headers update those of the stored response as HTTP caching
rules allow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardbook.session import work_root

# Headers that describe the stored content or one connection: a 304 must not change them.
STORED_ONLY = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]
TRACKING = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid|mc_[ce]id|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Drops the scheme, a default port, the fragment, tracking parameters and a closing slash,
    sorts the other parameters and lowers the host's case.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?]*)", 1))
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*([^?]*)", 1), r"/+$", "")
    asked = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.array_join(F.array_sort(asked), "&")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _headers(lines: Column) -> Column:
    """A map of lower-case names to values; values of a repeated name are joined by commas."""
    pairs = F.filter(F.transform(lines, lambda line: F.struct(
        F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
        F.trim(F.substr(line, F.instr(line, F.lit(":")) + 1)).alias("value"),
        line.contains(":").alias("valid"))), lambda h: h["valid"])
    names = F.array_distinct(F.transform(pairs, lambda h: h["name"]))
    of = lambda name: F.array_join(F.transform(F.filter(pairs, lambda h: h["name"] == name), lambda h: h["value"]), ", ")
    return F.map_from_arrays(names, F.transform(names, of))


def parse_records(raw: DataFrame, record: str = "record") -> DataFrame:
    """Read WARC records that hold HTTP answers, one per row, as text in the column ``record``.

    Returns record_id, kind (response, revisit, ...), url, date, status, headers and
    content.  What a record does not say is null; a null record gives a row of nulls.
    """
    # Three parts, divided by empty lines: the record's own header, the HTTP header, the content.
    parts = raw.select(F.split(F.col(record), "\r\n\r\n", 3).alias("part"))
    own = parts.withColumn("own", _headers(F.split(F.get("part", F.lit(0)), "\r\n"))).withColumn("http", F.split(F.get("part", F.lit(1)), "\r\n"))
    return own.select(
        F.col("own")["warc-record-id"].alias("record_id"),
        F.lower(F.col("own")["warc-type"]).alias("kind"),
        F.col("own")["warc-target-uri"].alias("url"),
        F.try_to_timestamp(F.col("own")["warc-date"]).alias("date"),
        F.regexp_extract(F.get("http", F.lit(0)), r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        _headers(F.slice("http", 2, F.greatest(F.size("http"), F.lit(1)))).alias("headers"),
        F.get("part", F.lit(2)).alias("content"),
    )


def _validators(headers: Column) -> Column:
    return F.struct(F.regexp_replace(headers["etag"], "^W/", "").alias("etag"), headers["last-modified"].alias("modified"))


def latest_responses(records: DataFrame) -> DataFrame:
    """For each revisit, the latest full response of its address that was stored strictly earlier.

    ``records`` has page, date, record_id, full (a full response) and checks
    (validators).  The search runs within each hour of an address, then over
    the hours that have responses, so an address with very many records is spread over many tasks.
    """
    hour = F.date_trunc("hour", "date")
    response = F.when(F.col("full"), F.struct("date", "record_id", "checks"))
    rows = records.withColumn("hour", hour).withColumn("response", response)
    earlier = Window.partitionBy("page", "hour").orderBy("date", "full", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("found", F.last("response", ignorenulls=True).over(earlier)).where("NOT full")
    hours = rows.groupBy("page", "hour").agg(F.max_by("response", F.when(F.col("full"), F.struct("date", "record_id"))).alias("last"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("page", "hour", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return within.join(carried, ["page", "hour"], "left").select("record_id", "checks", F.coalesce("found", "carried").alias("response"))


def resolve(records: DataFrame) -> DataFrame:
    """Give every revisit the content and headers it stands for.

    Takes the columns of ``parse_records`` and returns one row per revisit
    with a 304 status: record_id, url, date, ``state``, ``refers_to``, ``headers`` and
    ``content``.  States: 'matched' (entity tags agree, or without two of them the modification
    dates do), 'unchecked' (no validator to compare), 'changed' (validators
    differ) and 'missing' (no earlier full response, address or date).  The last
    two have null content and keep their own headers.  Record ids are taken to be unique; a repeated revisit is answered as
    often as it occurs.  The records are stored in the session's shared folder first, so each is parsed once.
    """
    folder = f"{work_root(records.sparkSession)}/wardbook/revisits/{uuid.uuid4().hex}"
    records.write.parquet(folder)
    records = records.sparkSession.read.schema(records.schema).parquet(folder)
    full = F.coalesce((F.col("kind") == "response") & (F.col("status") == 200), F.lit(False))
    revisit = (F.col("kind") == "revisit") & (F.col("status") == 304)
    slim = records.where(full | revisit).select(canonical_url(F.col("url")).alias("page"), "date", "record_id", full.alias("full"), _validators(F.col("headers")).alias("checks"))
    found = latest_responses(slim.where("page <> '' AND date IS NOT NULL"))
    tag, old_tag = F.col("checks.etag"), F.col("response.checks.etag")
    day, old_day = F.col("checks.modified"), F.col("response.checks.modified")
    state = (F.when(F.col("response").isNull(), "missing")
        .when(tag.isNotNull() & old_tag.isNotNull(), F.when(tag == old_tag, "matched").otherwise("changed"))
        .when(day.isNotNull() & old_day.isNotNull(), F.when(day == old_day, "matched").otherwise("changed"))
        .otherwise("unchecked"))
    links = found.select(F.col("record_id").alias("_revisit"), state.alias("state"), F.col("response.record_id").alias("refers_to")).dropDuplicates(["_revisit"])
    asked = records.where(revisit).select("record_id", "url", "date", "headers")
    asked = asked.join(links, F.col("record_id") == F.col("_revisit"), "left").drop("_revisit").withColumn("state", F.coalesce("state", F.lit("missing")))
    stored = records.where(full & F.col("record_id").isNotNull()).select(F.col("record_id").alias("_stored"), F.col("headers").alias("_headers"), "content")
    usable = F.when(F.col("state").isin("matched", "unchecked"), F.col("refers_to"))
    joined = asked.join(stored, usable == F.col("_stored"), "left")
    new = F.map_filter("headers", lambda name, _: ~name.isin(STORED_ONLY))
    merged = F.map_concat(F.map_filter("_headers", lambda name, _: ~F.array_contains(F.map_keys(new), name)), new)
    return joined.select("record_id", "url", "date", "state", "refers_to", F.coalesce(merged, "headers").alias("headers"), "content")
