"""Ad-click ingest: parse the click topic, cap repeated clicks per device, ad
and local day, and upsert click documents into the keyed click store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import capping, clicks as C
from adpulse.operators.devices import device_ids
from adpulse.operators.json_messages import bad_messages
from adpulse.sources.tables import read_table


def parse_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks with ids rebuilt from record id, platform and click id."""
    return C.parse_clicks(read_table(spark, folder, "adclick_msgs"))


def bad_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Click and login records whose payload is null or not a JSON object."""
    return bad_messages(read_table(spark, folder, "adclick_msgs"), read_table(spark, folder, "login_msgs"))


def click_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every writable click as a stored document (no cap)."""
    return C.click_documents(parse_ad_clicks(spark, folder))


def click_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks that cannot be stored, with the reason."""
    return C.click_rejects(parse_ad_clicks(spark, folder))


def click_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks passing the cap of five per iOS id, ad name and local day."""
    return capping.cap_clicks(parse_ad_clicks(spark, folder)).select(*C.CLICK_COLUMNS, "local_day")


def click_cap_exempt_blank(spark: SparkSession, folder: str) -> DataFrame:
    """The cap with blank iOS ids exempt."""
    capped = capping.cap_clicks(parse_ad_clicks(spark, folder), exempt_blank=True)
    return capped.select("id", "platform", "click_id", "click_time", "ios_device_id", "ad_name", "local_day")


def click_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Cap keys blacklisted per local day, with time and rejected count."""
    return capping.blacklist(parse_ad_clicks(spark, folder))


def click_store(spark: SparkSession, folder: str) -> DataFrame:
    """The click store as an earlier run left it."""
    return read_table(spark, folder, "adclick_docs").select(*C.DOCUMENT_COLUMNS)


def click_ingest_capped(spark: SparkSession, folder: str) -> DataFrame:
    """The whole click store after ingesting the capped clicks."""
    passing = capping.cap_clicks(parse_ad_clicks(spark, folder)).select(*C.CLICK_COLUMNS)
    return C.upsert_by_key(click_store(spark, folder), C.click_documents(passing))


def click_ingest_uncapped(spark: SparkSession, folder: str) -> DataFrame:
    """The whole click store after ingesting every writable click."""
    return C.upsert_by_key(click_store(spark, folder), click_documents(spark, folder))


def click_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each click id of the topic or the store, and whether the store lacks it
    (``missing``), has other values (``outdated``), has it alone (``store_only``)
    or agrees (``same``). The formatted time is not compared."""
    values = F.struct(*[c for c in C.CLICK_COLUMNS if c != "id"])
    stored = click_store(spark, folder).select("id", values.alias("stored"))
    sent = click_documents(spark, folder).select("id", values.alias("sent"))
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("sent").isNull(), "store_only") \
        .when(F.col("stored").eqNullSafe(F.col("sent")), "same").otherwise("outdated")
    return stored.join(sent, "id", "full").select("id", status.alias("status"))


def ad_daily_click_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and local day: clicks, clicks passing the cap, distinct devices."""
    clicks = parse_ad_clicks(spark, folder)
    dated = capping.with_local_day(clicks).where(F.col("ad_id").isNotNull())
    received = dated.groupBy("ad_id", "local_day").agg(F.count(F.lit(1)).alias("clicks"))
    passed = capping.cap_clicks(clicks).where(F.col("ad_id").isNotNull()) \
        .groupBy("ad_id", "local_day").agg(F.count(F.lit(1)).alias("passed"))
    devices = device_ids(dated, keep=["ad_id", "local_day"]).distinct() \
        .groupBy("ad_id", "local_day").agg(F.count(F.lit(1)).alias("devices"))
    out = received.join(passed, ["ad_id", "local_day"], "left").join(devices, ["ad_id", "local_day"], "left")
    return out.select("ad_id", "local_day", "clicks", F.coalesce("passed", F.lit(0)).alias("passed"),
                      F.coalesce("devices", F.lit(0)).alias("devices"))


def approx_devices_per_ad_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per ad and local day with HyperLogLog++
    sketches: memory per group is fixed by ``rsd``, not by the device count."""
    dated = capping.with_local_day(parse_ad_clicks(spark, folder)).where(F.col("ad_id").isNotNull())
    ids = device_ids(dated, keep=["ad_id", "local_day"])
    est = ids.groupBy("ad_id", "local_day").agg(
        F.approx_count_distinct(F.concat_ws(":", "kind", "value"), rsd).alias("devices_estimate"))
    groups = dated.select("ad_id", "local_day").distinct()
    return groups.join(est, ["ad_id", "local_day"], "left") \
        .select("ad_id", "local_day", F.coalesce("devices_estimate", F.lit(0)).cast("long").alias("devices_estimate"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

# Unicode white space (tab, U+3000 and the other separators included).
BLANK_RE = r"[\t\n\x0B\f\r\x{85}\p{Z}]*"


def _records_sql(table: str) -> str:
    return f"""
  SELECT topic || '_' || partition || '_' || "offset" AS record_id, topic, decode(value) AS payload
  FROM (SELECT DISTINCT topic, partition, "offset", value FROM {table})
"""


def _is_object(payload: str) -> str:
    return f"(CASE WHEN {payload} IS NOT NULL AND json_valid({payload}) THEN json_type(CAST({payload} AS JSON)) = 'OBJECT' ELSE false END)"


def _int_sql(text: str, typ: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {typ}) END"


def _field(name: str) -> str:
    return f"json_extract_string(CASE WHEN {_is_object('payload')} THEN payload END, '$.{name}')"


PARSED_CLICKS_CTE = f"""
click_recs AS ({_records_sql('adclick_msgs')}),
clicks AS (
  SELECT concat_ws('_', record_id, coalesce(CAST(platform AS VARCHAR), 'null'), coalesce(click_id, 'null')) AS id,
         platform, click_id, click_time, ios_device_id, imei, oaid, android_id, ad_id, ad_name
  FROM (
    SELECT record_id,
           {_int_sql(_field('platform'), 'INTEGER')} AS platform,
           {_field('clickId')} AS click_id,
           {_int_sql(_field('clickTime'), 'BIGINT')} AS click_time,
           {_field('iosDeviceid')} AS ios_device_id, {_field('imei')} AS imei, {_field('oaid')} AS oaid,
           {_field('androidId')} AS android_id, {_field('adId')} AS ad_id, {_field('adName')} AS ad_name
    FROM click_recs WHERE {_is_object('payload')}
  )
)"""

LOCAL_DAY_SQL = "CAST(DATE '1970-01-01' + CAST(floor((click_time + 28800000) / 86400000) AS INTEGER) AS DATE)"
CLICK_TIME_TEXT_SQL = ("strftime(make_timestamp((click_time + 28800000) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || '+0800'")

CAPPED_CTE = f"""
dated AS (SELECT *, {LOCAL_DAY_SQL} AS local_day FROM clicks WHERE click_time IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ios_device_id, ad_name, local_day ORDER BY click_time, id) AS ordinal
  FROM dated
)"""

DOCS_CTE = f"""
docs AS (
  SELECT id, platform, click_id, click_time, {CLICK_TIME_TEXT_SQL} AS click_time_date,
         ios_device_id, imei, oaid, android_id, ad_id, ad_name
  FROM clicks WHERE platform IS NOT NULL AND click_time IS NOT NULL
)"""

UNCAPPED_STORE_CTE = DOCS_CTE + """,
store AS (
  SELECT * FROM adclick_docs WHERE id NOT IN (SELECT id FROM docs)
  UNION ALL SELECT * FROM docs
)"""

PARSE_AD_CLICKS_SQL = f"WITH {PARSED_CLICKS_CTE} SELECT * FROM clicks"

BAD_JSON_MESSAGES_SQL = f"""
WITH r AS ({_records_sql('adclick_msgs')} UNION ALL {_records_sql('login_msgs')})
SELECT record_id, topic, payload, CASE WHEN payload IS NULL THEN 'null_payload' ELSE 'not_json' END AS reason
FROM r WHERE NOT {_is_object('payload')}
"""

CLICK_DOCUMENTS_SQL = f"WITH {PARSED_CLICKS_CTE}, {DOCS_CTE} SELECT * FROM docs"

CLICK_REJECTS_SQL = f"""WITH {PARSED_CLICKS_CTE}
SELECT id, CASE WHEN platform IS NULL THEN 'null_platform' ELSE 'null_click_time' END AS reason
FROM clicks WHERE platform IS NULL OR click_time IS NULL"""

CLICK_CAP_SQL = f"""WITH {PARSED_CLICKS_CTE}, {CAPPED_CTE}
SELECT id, platform, click_id, click_time, ios_device_id, imei, oaid, android_id, ad_id, ad_name, local_day
FROM ranked WHERE ordinal <= 5"""

CLICK_STORE_AUDIT_SQL = f"""WITH {PARSED_CLICKS_CTE}, {DOCS_CTE}
SELECT id, CASE WHEN s.id IS NULL THEN 'missing' WHEN d.id IS NULL THEN 'store_only'
  WHEN {' AND '.join(f's.{c} IS NOT DISTINCT FROM d.{c}' for c in C.CLICK_COLUMNS)} THEN 'same' ELSE 'outdated' END AS status
FROM adclick_docs s FULL JOIN docs d USING (id)"""

CLICK_CAP_EXEMPT_BLANK_SQL = f"""WITH {PARSED_CLICKS_CTE}, {CAPPED_CTE}
SELECT id, platform, click_id, click_time, ios_device_id, ad_name, local_day FROM ranked
WHERE ordinal <= 5 AND NOT (ios_device_id IS NULL OR regexp_full_match(ios_device_id, '{BLANK_RE}'))
UNION ALL
SELECT id, platform, click_id, click_time, ios_device_id, ad_name, local_day FROM dated
WHERE ios_device_id IS NULL OR regexp_full_match(ios_device_id, '{BLANK_RE}')"""

CLICK_BLACKLIST_SQL = f"""WITH {PARSED_CLICKS_CTE}, {CAPPED_CTE}
SELECT ios_device_id, ad_name, local_day,
       max(CASE WHEN ordinal = 6 THEN click_time END) AS blacklisted_at, count(*) - 5 AS rejected
FROM ranked GROUP BY ios_device_id, ad_name, local_day HAVING count(*) > 5"""

CLICK_INGEST_UNCAPPED_SQL = f"WITH {PARSED_CLICKS_CTE}, {UNCAPPED_STORE_CTE} SELECT * FROM store"

CLICK_INGEST_CAPPED_SQL = f"""WITH {PARSED_CLICKS_CTE}, {CAPPED_CTE},
passing AS (SELECT id, platform, click_id, click_time, ios_device_id, imei, oaid, android_id, ad_id, ad_name
            FROM ranked WHERE ordinal <= 5),
docs AS (
  SELECT id, platform, click_id, click_time, {CLICK_TIME_TEXT_SQL} AS click_time_date,
         ios_device_id, imei, oaid, android_id, ad_id, ad_name
  FROM passing WHERE platform IS NOT NULL
)
SELECT * FROM adclick_docs WHERE id NOT IN (SELECT id FROM docs)
UNION ALL SELECT * FROM docs"""

DEVICE_VALUES_SQL = """
  SELECT ad_id, local_day, kind, value FROM (
    SELECT ad_id, local_day, 'ios' AS kind, ios_device_id AS value FROM dated
    UNION ALL SELECT ad_id, local_day, 'imei', imei FROM dated
    UNION ALL SELECT ad_id, local_day, 'oaid', oaid FROM dated
    UNION ALL SELECT ad_id, local_day, 'android', android_id FROM dated
  ) WHERE value IS NOT NULL AND NOT regexp_full_match(value, '""" + BLANK_RE + """')"""

AD_DAILY_CLICK_SUMMARY_SQL = f"""WITH {PARSED_CLICKS_CTE}, {CAPPED_CTE},
dev AS ({DEVICE_VALUES_SQL})
SELECT d.ad_id, d.local_day, count(*) AS clicks,
       count(*) FILTER (WHERE r.ordinal <= 5) AS passed,
       (SELECT count(DISTINCT (kind, value)) FROM dev WHERE dev.ad_id = d.ad_id AND dev.local_day = d.local_day) AS devices
FROM dated d JOIN ranked r USING (id)
WHERE d.ad_id IS NOT NULL
GROUP BY d.ad_id, d.local_day"""
