"""Resolves "not modified" records of web crawls to the response that they stand for.

A crawler that is told a page has not changed stores a revisit record without the page. Its content is
that of the latest earlier full response for the same address, if the validators of both agree. The
result has the response's headers, updated with those that a "not modified" answer may change.

The search runs in two steps, so that one busy address is never one task: within an hour, records look back
over that hour only; the last response of every hour is then carried on over the hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer replaces in a stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
PERIOD_SECONDS = 3600


def canonical_url(url: str) -> Column:
    """An address without scheme, "www.", default port, fragment, tracking parameters and final slash."""
    out = F.regexp_replace(F.trim(url), r"#.*$", "")
    out = F.regexp_replace(out, r"^(?i:https?)://(?i:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(out, r"^[^/?]*", 0)), r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(out, r"^[^/?]*(.*)$", 1), r"(?<=[?&])(utm_[^=&]*|ref)=[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[/?&]+$", ""))


def _lower_keys(headers: str) -> Column:
    """Headers by lower-case name; of names that then repeat, the last counts."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(
        pairs,
        F.create_map().cast("map<string,string>"),
        lambda done, x: F.map_concat(
            F.map_filter(done, lambda k, _: k != F.lower(x["key"])), F.create_map(F.lower(x["key"]), x["value"])
        ),
    )


def _agree(revisit: Column, response: Column) -> Column:
    """Entity tags decide where the revisit has one (weak comparison), else the times of change; neither agrees with all."""
    own, stored = (F.regexp_replace(x["etag"], "^W/", "") for x in (revisit, response))
    return (
        F.when(own.isNotNull(), F.coalesce(own == stored, F.lit(False)))
        .when(
            revisit["last-modified"].isNotNull(),
            F.coalesce(revisit["last-modified"] == response["last-modified"], F.lit(False)),
        )
        .otherwise(True)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, fetched_at, response_id, outcome, headers and payload.

    ``records`` has record_id (unique), record_type ("response" or "revisit"), url, fetched_at, headers (a map) and
    payload. outcome is "resolved", "changed" (the validators differ) or "missing" (no earlier response); only
    resolved revisits have headers and payload. Of responses at one time, the largest record_id counts.
    Records without url or time can't match; such revisits are missing.
    """
    placed = records.select(
        "record_id",
        "record_type",
        "url",
        "fetched_at",
        canonical_url("url").alias("page"),
        F.floor(F.unix_timestamp("fetched_at") / PERIOD_SECONDS).alias("period"),
        F.when(F.col("record_type") == "response", F.struct("fetched_at", "record_id")).alias("response"),
    ).where("record_type in ('response', 'revisit')")
    findable = placed.where("page is not null and period is not null")
    # Strictly earlier: rows of the same instant are left out by a range over microseconds.
    earlier = Window.partitionBy("page", "period").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    periods = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        findable.groupBy("page", "period")
        .agg(F.max("response").alias("latest"))
        .select("page", "period", F.max("latest").over(periods).alias("carried"))
    )
    within = findable.withColumn("within", F.max("response").over(earlier)).where("record_type = 'revisit'")
    matched = within.join(carried, ["page", "period"], "left").select(
        "record_id", F.coalesce("within", "carried")["record_id"].alias("response_id")
    )
    revisits = records.where("record_type = 'revisit'").select(
        "record_id", "url", "fetched_at", _lower_keys("headers").alias("own")
    )
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("response_id"), _lower_keys("headers").alias("stored"), "payload"
    )
    joined = revisits.join(matched, "record_id", "left").join(responses, "response_id", "left")
    resolved = F.col("stored").isNotNull() & _agree(F.col("own"), F.col("stored"))
    updates = F.map_filter("own", lambda name, _: name.isin(UPDATED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    return joined.select(
        "record_id",
        "url",
        "fetched_at",
        "response_id",
        F.when(resolved, "resolved").when(F.col("stored").isNotNull(), "changed").otherwise("missing").alias("outcome"),
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"),
    )
