"""Resolving "not modified" records of a web archive to the response they confirm.

A crawler that asks again for a page it holds may get the answer 304: nothing
has changed. Such a revisit record has headers but no body. It stands for the
latest earlier full response of the same address, if the validators of both
agree, with the headers that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Query parameters that name where a visitor came from, not what the page is.
TRACKING = r"(?i)^(utm_[^=]*|ref|fbclid|gclid|sessionid|phpsessid)(=|$)"

# Headers of the stored response that a 304 answer must leave alone: they describe its body or one connection.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
                "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page; a missing address stays missing.

    The scheme, a leading "www.", a default port, the fragment, tracking
    parameters and a closing slash are dropped, the host is lower-cased and the
    other parameters are sorted.
    """
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&")))
                    .otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name, the last value of each name by order; missing headers are none."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def _validated(revisit: Column, response: Column) -> Column:
    """Whether a 304 answer confirms a response: by entity tag if both have one, else by modification time."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.try_element_at(headers, F.lit("etag")), "^W/", "")

    def changed(headers: Column) -> Column:
        return F.try_element_at(headers, F.lit("last-modified"))

    return F.coalesce(tag(revisit) == tag(response), changed(revisit) == changed(response), F.lit(True))


def resolve_not_modified(records: DataFrame, period_seconds: int = 86_400) -> DataFrame:
    """The response behind every 304 record: (record_id, url, response_id, outcome, headers).

    records: record_id, url, fetched_at (timestamp), status (int) and headers
    (map<string,string>). outcome is "resolved"; "changed" if the validators of
    the latest earlier full (200) response differ; or "missing" if there is
    none. headers are the merged ones, names in lower case, and null unless
    resolved. Responses of the same instant as the revisit are not earlier; of
    equally late responses the largest record_id counts. Records without an
    address or time are missing theirs. Validators that either side lacks
    don't speak against a match. Record ids are unique.

    An address can hold a large part of all records. Its records are ordered
    within periods of ``period_seconds``, and only the last response of each
    period is carried on to later ones.
    """
    full = F.when((F.col("status") == 200) & F.col("fetched_at").isNotNull(),
                  F.struct(F.col("fetched_at").alias("at"), F.col("record_id").alias("id")))
    timeline = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "fetched_at", "status", full.alias("full"),
        F.floor(F.unix_seconds("fetched_at") / period_seconds).alias("period"))
    known = timeline.where("page is not null and fetched_at is not null")
    earlier_periods = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (known.groupBy("page", "period").agg(F.max("full").alias("last"))
               .withColumn("carried", F.max("last").over(earlier_periods)).drop("last"))
    so_far = (Window.partitionBy("page", "period").orderBy(F.unix_micros("fetched_at"))
              .rangeBetween(Window.unboundedPreceding, -1))
    asked = (known.withColumn("recent", F.max("full").over(so_far)).where("status = 304")
             .join(carried, ["page", "period"])
             .select("record_id", F.coalesce("recent", "carried")["id"].alias("response_id")))
    headers = records.select("record_id", "url", "status", _lower_keys(F.col("headers")).alias("headers"))
    responses = headers.where("status = 200").select(F.col("record_id").alias("response_id"),
                                                     F.col("headers").alias("stored"))
    joined = (headers.where("status = 304").join(asked, "record_id", "left").join(responses, "response_id", "left"))
    outcome = (F.when(F.col("response_id").isNull(), "missing")
               .when(_validated(F.col("headers"), F.col("stored")), "resolved").otherwise("changed"))
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    return joined.select("record_id", "url", "response_id", outcome.alias("outcome"),
                         F.when(outcome == "resolved", merged).alias("headers"))
