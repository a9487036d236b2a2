"""Web captures that only say "not modified", resolved to the page they mean.

A crawler that asks for a page it already has may get status 304 and no body.
Such a revisit means the latest earlier full response for the same canonical
URL, if the validators agree; its headers update those stored.

The as-of join sorts all captures by URL and time over many range partitions,
so the captures of one busy URL lie in several. Inside a partition a window
carries the last response forward; what the partitions before it end with comes
from a table with one row per partition and URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored

# Header fields that a 304 response may replace in the stored response.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

# Query parameters that name a visit, not a page.
_VISIT = r"(?i)^(?:utm_\w+|fbclid|gclid|msclkid|mc_cid|mc_eid|sessionid|sid|phpsessid|jsessionid|ref)(?:=|$)"


def canonical_url(url: Column) -> Column:
    """One form for all spellings of a page's address.

    Drops scheme, user, ``www.``, default port, fragment, visit parameters and a
    closing slash; folds the host's case and sorts the parameters.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\d?\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(_VISIT)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _folded(headers: str) -> Column:
    """Headers with lower-case names; of equal names the last."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = F.transform(names, lambda n: F.struct(n.alias("key"), F.element_at(
        F.filter(entries, lambda e: e["key"] == n), -1)["value"].alias("value")))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """For every revisit, the full response it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (map of strings) and ``payload_digest``. Status 200 is a full
    response, status 304 a revisit; others are ignored. Returns one row per
    revisit: ``record_id``, ``url``, ``captured_at``, ``refers_to`` and
    ``refers_to_at`` (the response's record and time), ``payload_digest``,
    ``headers`` with the permitted ones updated, and ``outcome``: ``resolved``;
    ``changed`` if the entity tag or, without one on both sides, the time of
    last change or the payload digest differs; or ``unknown`` if no earlier
    response exists. All but ``resolved`` have null in the response's columns.

    Of responses at the same time the one with the largest record id counts,
    and a revisit at that time follows them. Revisits with a null URL or time are ``unknown``,
    responses with one are never referred to. Repeated rows are kept. An empty
    table gives an empty result. Other columns are ignored.
    """
    full = F.col("status") == 200
    rows = captures.where("status in (200, 304)").select(
        "record_id", "url", "captured_at", "payload_digest", _folded("headers").alias("headers"),
        full.alias("full"), canonical_url(F.col("url")).alias("page"))
    usable = rows.where("page is not null and captured_at is not null")
    order = ["captured_at", F.col("full").desc(), "record_id"]
    part = F.spark_partition_id().alias("part")
    dealt = stored(usable.repartitionByRange("page", *order).select("*", part), "captures")

    response = F.when(F.col("full"), F.struct("record_id", "captured_at", "payload_digest", "headers"))
    in_part = Window.partitionBy("page", "part").orderBy(*order)
    carried = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct("captured_at", "record_id")
    ends = dealt.where("full").groupBy("page", "part").agg(F.max_by(response, place).alias("ends"))
    parts = dealt.select("page", "part").distinct().join(ends, ["page", "part"], "left")
    earlier = parts.select("page", "part", F.last("ends", ignorenulls=True).over(carried).alias("carried"))
    joined = (
        dealt.withColumn("latest", F.last(response, ignorenulls=True).over(in_part)).where("not full")
        .join(earlier, ["page", "part"]).withColumn("base", F.coalesce("latest", "carried"))
        .select("record_id", "url", "captured_at", "payload_digest", "headers", "base")
    )
    lost = rows.where("not full and (page is null or captured_at is null)").select(
        "record_id", "url", "captured_at", "payload_digest", "headers",
        F.lit(None).cast(joined.schema["base"].dataType).alias("base"))
    return joined.union(lost).select("record_id", "url", "captured_at", *_resolved())


def _resolved() -> list[Column]:
    def differ(name: str) -> Column:
        own, base = (F.regexp_replace(h[name], "^W/", "") for h in (F.col("headers"), F.col("base.headers")))
        return own != base

    changed = F.coalesce(differ("etag"), differ("last-modified"), F.col("payload_digest") != F.col("base.payload_digest"),
                         F.lit(False))
    outcome = F.when(F.col("base").isNull(), "unknown").when(changed, "changed").otherwise("resolved")
    update = F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter("base.headers", lambda name, _: ~F.array_contains(F.map_keys(update), name))
    good = outcome == "resolved"
    return [
        F.when(good, F.col("base.record_id")).alias("refers_to"),
        F.when(good, F.col("base.captured_at")).alias("refers_to_at"),
        F.when(good, F.col("base.payload_digest")).alias("payload_digest"),
        F.when(good, F.map_concat(kept, update)).alias("headers"),
        outcome.alias("outcome"),
    ]
