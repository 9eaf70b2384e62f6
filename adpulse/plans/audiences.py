"""Audiences: build stored id sets per rule, compare them, test probe users
against them, and the approximate (Bloom filter, HyperLogLog) variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import strict_long
from adpulse.operators import audiences as AU
from adpulse.operators import attribution as A
from adpulse.plans.attribution import _BASE as _ATTR_BASE, _DOCS, _attributed, _matches_cte
from adpulse.session import fresh_dir
from adpulse.sinks.tables import append_table
from adpulse.sources.tables import read_table


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audience_members").select("rule_name", "user_id")


def write_audience_store(store: DataFrame, path: str) -> None:
    """Append stored id sets (rule name, bucket, bitmap, id extremes) to a table."""
    append_table(store.select(*AU.STORE_COLUMNS), path)


def read_audience_store(spark: SparkSession, path: str, rule_names: list[str] | None = None) -> DataFrame:
    """Read stored id sets, optionally only those of the named rules (a filter
    that reaches the scan)."""
    store = spark.read.parquet(path)
    return store if rule_names is None else store.where(F.col("rule_name").isin(rule_names))


def audience_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store every audience, and report each one's size from the
    stored sets."""
    path = fresh_dir(spark, "audience-store")
    write_audience_store(AU.build_store(_members(spark, folder)), path)
    return AU.audience_sizes(read_audience_store(spark, path))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many users each two audiences share, from the stored sets, so that
    campaigns do not target the same people twice."""
    path = fresh_dir(spark, "audience-store")
    write_audience_store(AU.build_store(_members(spark, folder)), path)
    return AU.audience_overlap(read_audience_store(spark, path))


def audience_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Is each probe user in the named audience?"""
    probes = read_table(spark, folder, "audience_probes").select("probe_id", "rule_name", "user_id")
    return AU.membership(probes, AU.build_store(_members(spark, folder)))


def audience_membership_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Membership against per-rule Bloom filters: no false negatives, about
    0.5% false positives."""
    probes = read_table(spark, folder, "audience_probes").select("probe_id", "rule_name", "user_id")
    return AU.bloom_membership(probes, AU.build_bloom_filters(_members(spark, folder)))


def audience_store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Append the built sets to an empty table, read back those with a rule
    name (a filter that reaches the scan) and unpack every member."""
    path = fresh_dir(spark, "audience-table")
    write_audience_store(AU.build_store(_members(spark, folder)), path)
    return AU.unpack_store(read_audience_store(spark, path).where(F.col("rule_name").isNotNull()))


def approx_audience_sizes(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per rule with HyperLogLog++ (fixed memory per rule)."""
    ids = _members(spark, folder).where(F.col("user_id").isNotNull())
    return ids.groupBy("rule_name").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("members_estimate"))


def new_user_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """For each activation, the stored audiences its user belongs to."""
    docs = A.activation_documents(_attributed(spark, folder), keep_user_id=True)
    acts = A.collapse_activations(docs)
    users = acts.select("doc_id", strict_long("user_id").alias("user_id"), "ad_id")
    hits = AU.memberships_of_users(users, AU.build_store(_members(spark, folder)))
    return hits.select("doc_id", "user_id", "rule_name", "ad_id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

AUDIENCE_BUILD_SQL = """
SELECT rule_name, count(DISTINCT user_id) AS members, min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM audience_members WHERE user_id IS NOT NULL GROUP BY rule_name"""

AUDIENCE_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT rule_name, user_id FROM audience_members WHERE user_id IS NOT NULL),
s AS (SELECT rule_name, count(*) AS members FROM m GROUP BY rule_name),
p AS (SELECT a.rule_name AS rule_a, b.rule_name AS rule_b, count(*) AS shared
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.rule_name < b.rule_name GROUP BY ALL)
SELECT rule_a, rule_b, shared, shared / (x.members + y.members - shared) AS jaccard
FROM p JOIN s x ON x.rule_name = rule_a JOIN s y ON y.rule_name = rule_b"""

AUDIENCE_MEMBERSHIP_SQL = """
SELECT p.probe_id, p.rule_name, p.user_id,
       p.user_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM audience_members m WHERE m.rule_name = p.rule_name AND m.user_id = p.user_id) AS is_member
FROM audience_probes p"""

AUDIENCE_STORE_ROUNDTRIP_SQL = "SELECT DISTINCT rule_name, user_id FROM audience_members WHERE user_id IS NOT NULL"

NEW_USER_AUDIENCES_SQL = f"""{_ATTR_BASE}, {_matches_cte()}, {_DOCS}
SELECT DISTINCT a.doc_id, u.user_id, m.rule_name, a.ad_id
FROM acts a
JOIN (SELECT doc_id, CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS user_id
      FROM acts) u USING (doc_id)
JOIN audience_members m ON m.user_id = u.user_id"""
