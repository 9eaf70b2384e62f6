"""Resolving not-modified revisits of a web archive.

A revisit record says that a page had not changed. It is resolved to the
latest earlier full response for the same canonical URL, if the validators
that both records carry agree, and takes over that response's headers, updated
with those that a not-modified answer may change.

The as-of join works within (URL, time bucket) groups; what earlier buckets
end with comes from one row per URL and bucket, so a URL fetched very often
spreads over many tasks. Payloads are never moved: a resolved revisit names the
record that holds its payload.

A revisit without URL or time has no earlier response. Responses with equal
times are ordered by record id, equal records give equal rows, and an empty
archive gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600
# Headers that describe the stored payload or one connection; a not-modified
# answer does not change them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade")
# Query parameters that only track visitors.
TRACKING = r"utm_\w+|ref|fbclid|gclid"


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking
    parameters and final slash, with a lower-case host and sorted parameters."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)[a-z][a-z0-9+.-]*://", "")
    address, query = F.substring_index(bare, "?", 1), F.regexp_extract(bare, r"\?(.*)$", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(address, "^[^/]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, "/.*$", 0), "/+$", "")
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")))


def _agree(a: str, b: str) -> Column:
    """Equal, or one side is missing."""
    return F.coalesce(F.regexp_replace(a, "^W/", "") == F.regexp_replace(b, "^W/", ""), F.lit(True))


def resolve(records: DataFrame) -> DataFrame:
    """``records``: record_id, kind (``response`` or ``revisit``), url, time,
    etag, last_modified, digest and headers (an array of name and value).
    Returns one row per revisit: record_id, canonical_url, time, ``status``
    (resolved, changed or missing), ``payload_record_id`` and merged headers."""
    micros = F.unix_micros("time")
    rows = records.select("record_id", "kind", "time", "etag", "last_modified", "digest", "headers", canonical_url(F.col("url")).alias("page"),
                          micros.alias("at"), F.floor(micros / (BUCKET_SECONDS * 1_000_000)).alias("bucket"))
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    slim = rows.select("record_id", "kind", "page", "bucket", "at", response.alias("response"))
    ends = slim.where(F.col("response").isNotNull() & F.col("at").isNotNull()).groupBy("page", "bucket").agg(F.max("response").alias("last"))
    upto = Window.partitionBy("page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    wanted = slim.where("kind = 'revisit'").select("page", "bucket").distinct().join(ends, ["page", "bucket"], "full") \
        .select("page", "bucket", F.max("last").over(upto).alias("before"))
    within = Window.partitionBy("page", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = slim.withColumn("own", F.max("response").over(within)).where("kind = 'revisit'") \
        .join(wanted, ["page", "bucket"], "left") \
        .select("record_id", F.coalesce("own.record_id", "before.record_id").alias("source"))

    stored = rows.where("kind = 'response'").select(F.col("record_id").alias("source"), F.struct("etag", "last_modified", "digest", "headers").alias("s")) \
        .dropDuplicates(["source"])
    full = rows.where("kind = 'revisit'").join(found.distinct(), "record_id", "left").join(stored, "source", "left")
    same = _agree("etag", "s.etag") & _agree("last_modified", "s.last_modified") & _agree("digest", "s.digest")
    status = F.when(F.col("source").isNull(), "missing").when(same, "resolved").otherwise("changed")
    fresh = F.filter(F.coalesce("headers", F.expr("array()").cast(records.schema["headers"].dataType)),
                     lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(fresh, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("s.headers", lambda h: ~F.array_contains(names, F.lower(h["name"]))), fresh)
    done = F.col("status") == "resolved"
    return full.withColumn("status", status).select(
        "record_id", F.col("page").alias("canonical_url"), "time", "status",
        F.when(done, F.col("source")).alias("payload_record_id"), F.when(done, merged).alias("headers"))
