"""New-user attribution: parse the login topic, keep valid new logins, credit
each to the latest stored click sharing a device id, and upsert one
activation per credited click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.time import local_day_of_millis
from adpulse.operators import attribution as A
from adpulse.operators import clicks as C
from adpulse.operators import logins as L
from adpulse.plans.clicks import (BLANK_RE, CAPPED_CTE, CLICK_TIME_TEXT_SQL, PARSED_CLICKS_CTE, UNCAPPED_STORE_CTE,
                                  _field, _int_sql, _is_object, _records_sql, click_cap, click_ingest_uncapped, click_store)
from adpulse.session import saved
from adpulse.sources.messages import distinct_records
from adpulse.sources.tables import read_table


def parse_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Typed logins; ``uid`` joins the record id and the user id."""
    return L.parse_logins(read_table(spark, folder, "login_msgs"))


def invalid_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Logins without any device id: they cannot be attributed."""
    return L.invalid_logins(parse_logins(spark, folder)).select("uid", "user_id", "login_time", "is_new")


def valid_new_logins(spark: SparkSession, folder: str) -> DataFrame:
    """New-user logins with some device id: the input of attribution."""
    return L.valid_new_logins(parse_logins(spark, folder)).select(
        "uid", "user_id", "platform", "login_time", "is_new", "ios_device_id", "imei", "oaid", "android_id")


def _attributed(spark: SparkSession, folder: str) -> DataFrame:
    return A.attribute_last_click(L.valid_new_logins(parse_logins(spark, folder)), click_ingest_uncapped(spark, folder))


def attribute_last_click(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid new login with a match: its winning stored click."""
    return _attributed(spark, folder).select(
        "uid", "login_time", F.col("click")["id"].alias("click_id_doc"), F.col("click")["click_time"].alias("click_time"))


def attribute_last_click_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution replay counting only clicks at or before the login time."""
    logins = L.valid_new_logins(parse_logins(spark, folder))
    won = A.attribute_last_click_as_of(logins, click_ingest_uncapped(spark, folder), ["click_time", "id"])
    return won.select("uid", "login_time", F.col("click")["id"].alias("click_id_doc"),
                      F.col("click")["click_time"].alias("click_time"))


def ad_activation_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad: logins credited to an earlier click, and exact percentiles of
    the time from click to login.

    Logins are counted per ad and minute of delay first; delays are ranked
    within their minute, so an ad with very many logins spreads over tasks."""
    won = A.attribute_last_click_as_of(L.valid_new_logins(parse_logins(spark, folder)), click_ingest_uncapped(spark, folder),
                                       ["click_time", "id", "ad_id"])
    delays = won.select(F.col("click")["ad_id"].alias("ad_id"), (F.col("login_time") - F.col("click")["click_time"]).alias("delay")) \
        .where(F.col("ad_id").isNotNull()).withColumn("minute", F.floor(F.col("delay") / 60_000)) \
        .groupBy("ad_id", "minute", "delay").agg(F.count(F.lit(1)).alias("n"))
    ad = Window.partitionBy("ad_id")
    minutes = delays.groupBy("ad_id", "minute").agg(F.sum("n").alias("own")) \
        .select("ad_id", "minute", (F.sum("own").over(ad.orderBy("minute")) - F.col("own")).alias("before"), F.sum("own").over(ad).alias("total"))
    within = F.sum("n").over(Window.partitionBy("ad_id", "minute").orderBy("delay"))
    ranked = delays.withColumn("within", within).join(minutes, ["ad_id", "minute"]).withColumn("upto", F.col("before") + F.col("within"))

    def smallest(percent: int, name: str):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("delay"))).alias(name)

    return ranked.groupBy("ad_id").agg(F.sum("n").alias("logins"), smallest(10, "p10_ms"), smallest(50, "median_ms"), smallest(90, "p90_ms"))


def attribution_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """New logins whose credited click changes because clicks arrived after
    them: the click found in the store as it stood when the login arrived,
    and the one found in the finished store."""
    columns = ["id", "click_time", *A.DEVICE_COLUMNS]
    arrived = F.unix_micros("timestamp").alias("arrived_at")
    # Repeats are dropped from the fields that are searched, which are half of a click.
    sent = distinct_records(C.parse_clicks(read_table(spark, folder, "adclick_msgs"), dedup=False, carry=["timestamp"])
                            .where(C.document_problem().isNull()).select(*columns, arrived))
    logins = L.valid_new_logins(L.parse_logins(read_table(spark, folder, "login_msgs"), carry=["timestamp"])) \
        .select(*A.LOGIN_FIELDS, *A.DEVICE_COLUMNS, arrived)
    # Each is searched several times, so both are parsed once and kept narrow.
    sent, logins = saved(sent, "sent-clicks"), saved(logins, "new-logins")
    stored = click_store(spark, folder).select(*columns, F.lit(None).cast("long").alias("arrived_at")) \
        .join(sent.select("id", F.col("arrived_at").alias("replaced_at")), "id", "left")
    versions = saved(stored, "stored-clicks").unionByName(sent.withColumn("replaced_at", F.lit(None).cast("long")))
    return A.attribution_corrections(logins, versions)


def unattributed_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Valid new logins that match no stored click (logged and skipped)."""
    valid = L.valid_new_logins(parse_logins(spark, folder))
    return valid.join(_attributed(spark, folder).select("uid"), "uid", "left_anti").select("uid", "user_id", "login_time")


def activation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed logins whose activation misses a required field."""
    return A.activation_rejects(_attributed(spark, folder))


def activation_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One activation document per writable attributed login."""
    return A.activation_documents(_attributed(spark, folder))


def new_user_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The activation store: one activation per credited click."""
    return A.collapse_activations(activation_documents(spark, folder))


def activations_by_ad_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed new users per ad, platform and local day of first login."""
    acts = new_user_attribution(spark, folder)
    return acts.groupBy("ad_id", "ad_name", "platform", local_day_of_millis("first_login_time").alias("local_day")) \
        .agg(F.count(F.lit(1)).alias("activations"))


def ad_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad: clicks passing the cap, activations credited, and their ratio."""
    passed = click_cap(spark, folder).where(F.col("ad_id").isNotNull()) \
        .groupBy("ad_id").agg(F.count(F.lit(1)).alias("passed_clicks"))
    acts = new_user_attribution(spark, folder).where(F.col("ad_id").isNotNull()) \
        .groupBy("ad_id").agg(F.count(F.lit(1)).alias("activations"))
    both = passed.join(acts, "ad_id", "full_outer")
    p = F.coalesce("passed_clicks", F.lit(0))
    a = F.coalesce("activations", F.lit(0))
    return both.select("ad_id", p.alias("passed_clicks"), a.alias("activations"),
                       F.when(p > 0, a.cast("double") / p.cast("double")).alias("rate"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). The match is written the naive way, as an OR of
# per-kind equalities, to check the unpivoted equi-join.

def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '{BLANK_RE}'))"


PARSED_LOGINS_CTE = f"""
login_recs AS ({_records_sql('login_msgs')}),
logins AS (
  SELECT record_id || '_' || coalesce({_field('id')}, 'null') AS uid,
         {_field('id')} AS user_id,
         {_int_sql(_field('platform'), 'INTEGER')} AS platform,
         {_int_sql(_field('loginTime'), 'BIGINT')} AS login_time,
         {_int_sql(_field('isNew'), 'INTEGER')} AS is_new,
         {_field('iosDeviceid')} AS ios_device_id, {_field('imei')} AS imei, {_field('oaid')} AS oaid,
         {_field('androidId')} AS android_id, {_field('adId')} AS ad_id, {_field('adName')} AS ad_name
  FROM login_recs WHERE {_is_object('payload')}
),
valid AS (
  SELECT * FROM logins
  WHERE is_new = 1 AND NOT ({_blank('ios_device_id')} AND {_blank('imei')} AND {_blank('oaid')} AND {_blank('android_id')})
)"""


def _matches_cte(as_of: bool = False) -> str:
    time_cond = " AND c.click_time <= l.login_time" if as_of else ""
    return f"""
matches AS (
  SELECT l.uid, l.user_id, l.login_time, c.id AS cid, c.click_time AS ctime, c.platform AS cplatform,
         c.ios_device_id AS c_ios, c.imei AS c_imei, c.oaid AS c_oaid, c.android_id AS c_android,
         c.ad_id AS c_ad_id, c.ad_name AS c_ad_name
  FROM valid l JOIN store c ON (
       (NOT {_blank('l.ios_device_id')} AND l.ios_device_id = c.ios_device_id)
    OR (NOT {_blank('l.imei')} AND l.imei = c.imei)
    OR (NOT {_blank('l.oaid')} AND l.oaid = c.oaid)
    OR (NOT {_blank('l.android_id')} AND l.android_id = c.android_id)){time_cond}
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ctime DESC, cid DESC) AS pick FROM matches
  ) WHERE pick = 1
)"""


_BASE = f"WITH {PARSED_CLICKS_CTE}, {UNCAPPED_STORE_CTE}, {PARSED_LOGINS_CTE}"

PARSE_LOGINS_SQL = f"WITH {PARSED_LOGINS_CTE} SELECT * FROM logins"
INVALID_LOGINS_SQL = f"""WITH {PARSED_LOGINS_CTE}
SELECT uid, user_id, login_time, is_new FROM logins
WHERE {_blank('ios_device_id')} AND {_blank('imei')} AND {_blank('oaid')} AND {_blank('android_id')}"""
VALID_NEW_LOGINS_SQL = f"""WITH {PARSED_LOGINS_CTE}
SELECT uid, user_id, platform, login_time, is_new, ios_device_id, imei, oaid, android_id FROM valid"""

ATTRIBUTE_LAST_CLICK_SQL = f"""{_BASE}, {_matches_cte()}
SELECT uid, login_time, cid AS click_id_doc, ctime AS click_time FROM winners"""

ATTRIBUTE_LAST_CLICK_AS_OF_SQL = f"""{_BASE}, {_matches_cte(as_of=True)}
SELECT uid, login_time, cid AS click_id_doc, ctime AS click_time FROM winners"""

ATTRIBUTION_CORRECTIONS_SQL = f"""{_BASE},
click_arrivals AS (SELECT DISTINCT topic || '_' || "partition" || '_' || "offset" AS record, epoch_us("timestamp") AS sent_at FROM adclick_msgs),
login_arrivals AS (SELECT DISTINCT topic || '_' || "partition" || '_' || "offset" AS record, epoch_us("timestamp") AS login_at FROM login_msgs),
sent AS (SELECT c.*, a.sent_at FROM clicks c JOIN click_arrivals a ON a.record = array_to_string(string_split(c.id, '_')[1:5], '_')
         WHERE c.platform IS NOT NULL AND c.click_time IS NOT NULL),
versions AS (
  SELECT id, click_time, ios_device_id, imei, oaid, android_id, sent_at, CAST(NULL AS BIGINT) AS until FROM sent
  UNION ALL SELECT d.id, d.click_time, d.ios_device_id, d.imei, d.oaid, d.android_id, NULL, s.sent_at FROM adclick_docs d LEFT JOIN sent s USING (id)
),
found AS (
  SELECT l.uid, l.login_time, v.id, v.click_time, v.until IS NULL AS lasts,
         coalesce(v.sent_at <= a.login_at, true) AND coalesce(v.until > a.login_at, true) AS there
  FROM valid l JOIN login_arrivals a ON a.record = array_to_string(string_split(l.uid, '_')[1:5], '_')
  JOIN versions v ON v.click_time <= l.login_time AND (
       (NOT {_blank('l.ios_device_id')} AND l.ios_device_id = v.ios_device_id)
    OR (NOT {_blank('l.imei')} AND l.imei = v.imei)
    OR (NOT {_blank('l.oaid')} AND l.oaid = v.oaid)
    OR (NOT {_blank('l.android_id')} AND l.android_id = v.android_id))
)
SELECT * FROM (
  SELECT uid, login_time, (max((click_time, id)) FILTER (WHERE there))[2] AS live_click, (max((click_time, id)) FILTER (WHERE lasts))[2] AS final_click
  FROM found GROUP BY uid, login_time)
WHERE live_click IS DISTINCT FROM final_click"""

AD_ACTIVATION_DELAYS_SQL = f"""{_BASE}, {_matches_cte(as_of=True)}
SELECT c_ad_id AS ad_id, count(*) AS logins, quantile_disc(login_time - ctime, 0.1) AS p10_ms,
       quantile_disc(login_time - ctime, 0.5) AS median_ms, quantile_disc(login_time - ctime, 0.9) AS p90_ms
FROM winners WHERE c_ad_id IS NOT NULL GROUP BY c_ad_id"""

UNATTRIBUTED_LOGINS_SQL = f"""{_BASE}, {_matches_cte()}
SELECT uid, user_id, login_time FROM valid WHERE uid NOT IN (SELECT uid FROM winners)"""

_REASON = """CASE WHEN login_time IS NULL THEN 'login_time' WHEN c_ios IS NULL THEN 'ios_device_id'
     WHEN c_imei IS NULL THEN 'imei' WHEN c_oaid IS NULL THEN 'oaid' WHEN c_android IS NULL THEN 'android_id'
     WHEN c_ad_id IS NULL THEN 'ad_id' WHEN c_ad_name IS NULL THEN 'ad_name' END"""

ACTIVATION_REJECTS_SQL = f"""{_BASE}, {_matches_cte()}
SELECT uid, cid AS click_id_doc, {_REASON} AS reason FROM winners WHERE {_REASON} IS NOT NULL"""

_DOCS = f"""
docs_a AS (
  SELECT 'activeUser_' || cid AS doc_id, uid, cplatform AS platform, login_time AS first_login_time,
         {CLICK_TIME_TEXT_SQL.replace('click_time', 'login_time')} AS first_login_time_date,
         c_ios AS ios_device_id, c_imei AS imei, c_oaid AS oaid, c_android AS android_id,
         c_ad_id AS ad_id, c_ad_name AS ad_name, user_id
  FROM winners WHERE {_REASON} IS NULL
),
acts AS (
  SELECT * EXCLUDE (pick2) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY first_login_time DESC, uid DESC) AS pick2 FROM docs_a
  ) WHERE pick2 = 1
)"""

ACTIVATION_DOCUMENTS_SQL = f"""{_BASE}, {_matches_cte()}, {_DOCS}
SELECT * EXCLUDE (user_id) FROM docs_a"""

NEW_USER_ATTRIBUTION_SQL = f"""{_BASE}, {_matches_cte()}, {_DOCS}
SELECT * EXCLUDE (user_id) FROM acts"""

ACTIVATIONS_BY_AD_DAILY_SQL = f"""{_BASE}, {_matches_cte()}, {_DOCS}
SELECT ad_id, ad_name, platform,
       CAST(DATE '1970-01-01' + CAST(floor((first_login_time + 28800000) / 86400000) AS INTEGER) AS DATE) AS local_day,
       count(*) AS activations
FROM acts GROUP BY ALL"""

AD_CONVERSION_FUNNEL_SQL = f"""{_BASE}, {_matches_cte()}, {_DOCS}, {CAPPED_CTE},
p AS (SELECT ad_id, count(*) AS passed_clicks FROM ranked WHERE ordinal <= 5 AND ad_id IS NOT NULL GROUP BY ad_id),
a AS (SELECT ad_id, count(*) AS activations FROM acts WHERE ad_id IS NOT NULL GROUP BY ad_id)
SELECT coalesce(p.ad_id, a.ad_id) AS ad_id, coalesce(passed_clicks, 0) AS passed_clicks,
       coalesce(activations, 0) AS activations,
       CASE WHEN coalesce(passed_clicks, 0) > 0 THEN coalesce(activations, 0) / passed_clicks END AS rate
FROM p FULL OUTER JOIN a ON p.ad_id = a.ad_id"""


def device_id_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Identity clusters of device ids appearing together on clicks or logins."""
    from adpulse.operators.devices import DEVICE_KINDS
    from adpulse.operators.identity import connected_components
    from adpulse.plans.clicks import parse_ad_clicks
    cols = [c for _, c in DEVICE_KINDS]
    rows = parse_ad_clicks(spark, folder).select(*cols).unionByName(parse_logins(spark, folder).select(*cols))
    return connected_components(rows)


def _device_nodes_sql() -> str:
    parts = []
    for kind, column in [("ios", "ios_device_id"), ("imei", "imei"), ("oaid", "oaid"), ("android", "android_id")]:
        parts.append(f"CASE WHEN NOT {_blank(column)} THEN '{kind}:' || {column} END")
    return ", ".join(parts)


# Components by repeated min-label propagation over the row links (naive but
# independent of the star contraction).
DEVICE_ID_CLUSTERS_SQL = f"""WITH RECURSIVE {PARSED_CLICKS_CTE}, {PARSED_LOGINS_CTE},
rows AS (
  SELECT [{_device_nodes_sql()}] AS ns FROM clicks
  UNION ALL SELECT [{_device_nodes_sql()}] FROM logins
),
pairs AS (SELECT DISTINCT a.n AS u, b.n AS v
          FROM (SELECT ns, unnest(ns) AS n FROM rows) a, unnest(a.ns) AS b(n)
          WHERE a.n IS NOT NULL AND b.n IS NOT NULL),
nodes AS (SELECT DISTINCT u AS node FROM pairs),
walk(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT p.v, w.label FROM walk w JOIN pairs p ON p.u = w.node
),
labels AS (SELECT node, min(label COLLATE "C") AS cluster FROM walk GROUP BY node)
SELECT split_part(node, ':', 1) AS kind, substr(node, strpos(node, ':') + 1) AS value, cluster,
       count(*) OVER (PARTITION BY cluster) AS size
FROM labels"""
