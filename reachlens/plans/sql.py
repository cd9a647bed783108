"""The monthly run written as plain SQL (DuckDB dialect), as an independent
statement of what each query returns.

Tests run these over the same source tables, registered as views under
their table names, and compare them with the DataFrame plans.  Period values
are ``string.Template`` placeholders; :func:`for_period` fills them in.
"""

from __future__ import annotations

from string import Template

from reachlens.period import Period


def for_period(sql: str, period: str | Period) -> str:
    p = Period.parse(period)
    lo, hi = p.send_months()
    return Template(sql).substitute(
        year_start=f"TIMESTAMP '{p.year_start:%Y-%m-%d %H:%M:%S}'",
        month_start=f"TIMESTAMP '{p.month_start:%Y-%m-%d %H:%M:%S}'",
        next_month=f"TIMESTAMP '{p.next_month_start:%Y-%m-%d %H:%M:%S}'",
        m_lo=str(lo),
        m_hi=str(p.month),
        report_date=f"'{p.report_date}'",
    )


def _tx_list(col: str) -> str:
    """Transaction ids of a request-id field as a list of strings."""
    t = f"replace({col}, chr(10), '')"
    return f"""(CASE
        WHEN {t} IS NULL OR {t} = '' THEN []::VARCHAR[]
        WHEN NOT json_valid({t}) THEN [{t}]
        WHEN json_type(CASE WHEN json_valid({t}) THEN {t} END) = 'ARRAY'
            THEN json_extract_string(CASE WHEN json_valid({t}) THEN {t} END, '$$[*]')
        WHEN json_type(CASE WHEN json_valid({t}) THEN {t} END) = 'NULL' THEN []::VARCHAR[]
        ELSE [json_extract_string(CASE WHEN json_valid({t}) THEN {t} END, '$$')]
    END)"""


_SPACE = r"[\s\p{Z}\x{85}]"

_CONTENT_ID = """(CASE WHEN campaign_content_id IS NULL THEN 0
    WHEN try_cast(campaign_content_id AS DECIMAL(38,18)) = floor(try_cast(campaign_content_id AS DECIMAL(38,18)))
    THEN try_cast(try_cast(campaign_content_id AS DECIMAL(38,18)) AS BIGINT) END)"""

_STATUS_LABEL = """(CASE {c} WHEN 1 THEN 'Sent' WHEN 2 THEN 'Delivered' WHEN 3 THEN 'Rejected'
    WHEN 4 THEN 'Seen' ELSE CAST({c} AS VARCHAR) END)"""

CAMPAIGN_BASE_SQL = f"""
SELECT c.id AS campaign_id, c.name,
    regexp_replace(regexp_replace(c.campaign_utmsource, '^{_SPACE}+', ''), '{_SPACE}+$$', '') AS campaign_utmsource,
    coalesce(dep.name, 'not found') AS department_name,
    coalesce(svc.name, 'not found') AS service_name,
    {_CONTENT_ID} AS campaign_content_id,
    ctype.name AS campaign_type,
    chan.name AS channel_name,
    c.final_request_id AS transaction_id,
    coalesce(c.schedule_date_time, c.final_datetime) AS final_datetime,
    CASE c.campaign_sending_type WHEN 1 THEN 'schedule' WHEN 0 THEN 'instant' ELSE 'unknown' END AS sending_type,
    t.name AS template_name,
    t.content AS template_content,
    CAST(coalesce(c.schedule_date_time, c.final_datetime) AS DATE) AS final_date,
    strftime(coalesce(c.schedule_date_time, c.final_datetime), '%H:%M:%S') AS final_time
FROM campaigns c
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'department') dep ON dep.id = c.campaign_department_id
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'service') svc ON svc.id = c.campaign_service_id
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'campaign_type') ctype ON ctype.id = c.campaign_campaigntype_id
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'channel') chan ON chan.id = c.campaign_channel_id
LEFT JOIN templates t ON lower(t.channel_code) = lower(c.campaign_channel_code) AND t.template_id = c.template_id
WHERE c.final_datetime >= $year_start AND c.final_datetime < $next_month
  AND month(coalesce(c.schedule_date_time, c.final_datetime)) BETWEEN $m_lo AND $m_hi
  AND c.campaign_utmsource IS NOT NULL AND c.final_request_id IS NOT NULL
  AND {_CONTENT_ID.replace('campaign_content_id', 'c.campaign_content_id')} IS NOT NULL
"""

CAMPAIGN_LINKS_SQL = f"""
WITH base AS ({CAMPAIGN_BASE_SQL}),
links AS (
    SELECT ld.url_key, ld.service_code, ld.page_id, ld.user_name,
        regexp_replace(ld.campaign, '_final$$', '') AS campaign,
        su.id AS shorturl_id, su.created_at
    FROM link_dictionary ld JOIN short_urls su ON su.url_key = ld.url_key
    WHERE ld.created_at >= $year_start AND ld.service_code IS NOT NULL AND ld.campaign IS NOT NULL
      AND NOT ld.campaign ILIKE '%_self' AND NOT ld.campaign ILIKE '%_ab'
)
SELECT base.*, links.shorturl_id, links.url_key, links.service_code, links.page_id, links.user_name, links.created_at
FROM base JOIN links ON base.campaign_utmsource = links.campaign
WHERE links.shorturl_id IS NOT NULL AND links.url_key IS NOT NULL AND links.service_code IS NOT NULL
  AND links.page_id IS NOT NULL AND links.user_name IS NOT NULL AND links.created_at IS NOT NULL
"""

_CHAIN = f"""
WITH base AS ({CAMPAIGN_BASE_SQL}),
campaign_links AS ({CAMPAIGN_LINKS_SQL}),
id_lists AS (SELECT campaign_id, {_tx_list('transaction_id')} AS l FROM base),
ids AS (SELECT campaign_id, unnest(range(len(l))) AS pos, unnest(l) AS transaction_id FROM id_lists),
msgs AS (SELECT * FROM message_temp WHERE transaction_id IN (SELECT transaction_id FROM ids)),
cov AS (
    SELECT transaction_id,
        bool_or(store = 'primary') AS has_primary,
        bool_or(store = 'primary' AND created_at IS NULL) AS primary_incomplete
    FROM msgs GROUP BY transaction_id
),
chosen AS (
    SELECT m.transaction_id, m.id, m.created_at
    FROM msgs m LEFT JOIN cov USING (transaction_id)
    WHERE (m.store = 'primary' OR (m.store = 'fallback' AND (NOT coalesce(cov.has_primary, false) OR cov.primary_incomplete)))
      AND m.created_at IS NOT NULL
),
messages_raw AS (
    SELECT ids.campaign_id, ids.transaction_id, chosen.id, chosen.created_at
    FROM ids JOIN chosen ON chosen.transaction_id = ids.transaction_id
),
logs AS (SELECT * FROM delivery_log WHERE temp_id IN (SELECT id FROM messages_raw)),
log_primary AS (SELECT temp_id, bool_or(store = 'primary') AS has_primary FROM logs GROUP BY temp_id),
events AS (
    SELECT l.temp_id, {_STATUS_LABEL.format(c='l.status')} AS status, l.uid, l.channel
    FROM logs l JOIN log_primary p USING (temp_id)
    WHERE (l.store = 'primary' OR (l.store = 'fallback' AND NOT p.has_primary))
      AND l.status IS NOT NULL AND l.uid IS NOT NULL AND l.channel IS NOT NULL
),
delivery_logs AS (
    SELECT m.campaign_id, m.transaction_id, m.id, m.created_at, e.temp_id, e.status, e.uid, e.channel
    FROM messages_raw m JOIN events e ON e.temp_id = m.id
),
best_status AS (
    SELECT campaign_id, transaction_id, id, created_at, temp_id, status, uid, channel FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY
            CASE status WHEN 'Seen' THEN 4 WHEN 'Delivered' THEN 3 WHEN 'Sent' THEN 2 WHEN 'Rejected' THEN 1 ELSE 0 END DESC,
            uid ASC NULLS FIRST, channel ASC NULLS FIRST, campaign_id ASC NULLS FIRST,
            transaction_id ASC NULLS FIRST, status ASC NULLS FIRST, created_at ASC NULLS FIRST) AS rn
        FROM delivery_logs) WHERE rn = 1
),
dedup_messages AS (
    SELECT min(campaign_id) AS campaign_id, transaction_id, id AS temp_id FROM messages_raw GROUP BY transaction_id, id
),
last_click AS (
    SELECT short_url_id, uid, CAST(t AS DATE) AS date, strftime(t, '%H:%M:%S') AS time FROM (
        SELECT short_url_id, uid, max(visited_at) + INTERVAL 330 MINUTE AS t
        FROM url_visits WHERE short_url_id IN (SELECT shorturl_id FROM campaign_links)
        GROUP BY short_url_id, uid)
),
link_tx AS (SELECT cl.*, unnest({_tx_list('cl.transaction_id')}) AS tx FROM campaign_links cl),
engagement_fact AS (
    SELECT lt.campaign_id, lt.name, lt.campaign_utmsource, lt.department_name, lt.service_name,
        lt.campaign_content_id, lt.campaign_type, lt.channel_name, lt.final_datetime, lt.sending_type,
        lt.template_name, lt.template_content, lt.final_date, lt.final_time, lt.shorturl_id, lt.url_key,
        lt.user_name, d.temp_id, b.status, b.uid, b.channel, lt.tx AS transaction_id,
        c.date AS click_date, c.time AS click_time, CAST(c.date IS NOT NULL AS INTEGER) AS user_clicked
    FROM link_tx lt
    JOIN dedup_messages d ON d.campaign_id = lt.campaign_id AND d.transaction_id = lt.tx
    JOIN best_status b ON b.id = d.temp_id
    LEFT JOIN last_click c ON c.short_url_id = lt.shorturl_id AND c.uid = b.uid
),
profile AS (
    SELECT p.uid, spec.name AS Speciality, ut.name AS usertype, st.name AS State
    FROM physicians p
    LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'speciality') spec ON spec.id = p.primary_specialty
    LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'master_user_type') ut ON ut.id = p.master_user_type_id
    LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'state') st ON st.id = p.state
    WHERE p.uid > 0
),
publication AS (
    SELECT CASE content_type WHEN 'MedWiki' THEN 'MedWiki' WHEN 'Clinical_Video' THEN 'Clinical Videos'
            WHEN 'Digital CME' THEN 'Digital CME' WHEN 'E-Pub' THEN 'E-Paper' WHEN 'SPQs' THEN 'SPQS'
            WHEN 'Grand Round' THEN 'Grand Rounds' WHEN 'Training' THEN 'Training' END AS service,
        item_id, published_at
    FROM content_items
    WHERE published_at IS NOT NULL
      AND NOT (content_type IN ('MedWiki', 'Clinical_Video', 'Digital CME') AND item_id <= 0)
)
"""

# Target-month rows of in-scope, dated content with age bucket and speciality.
_CONTENT_ROWS = """
SELECT f.service_name, f.campaign_content_id, f.channel_name, f.template_content, f.uid,
    f.user_clicked, f.campaign_id, pr.Speciality,
    CASE WHEN n <= 1 THEN '1' WHEN n = 2 THEN '2' WHEN n = 3 THEN '3' ELSE '3+' END AS month_diff
FROM (
    SELECT f.*, pub.published_at,
        (year(f.final_datetime) - year(pub.published_at)) * 12 + month(f.final_datetime) - month(pub.published_at) AS n
    FROM engagement_fact f JOIN publication pub
      ON pub.service = f.service_name AND pub.item_id = f.campaign_content_id
    WHERE f.final_datetime >= $month_start AND f.final_datetime < $next_month
      AND f.channel_name IN ('sms', 'whatsapp')
      AND f.service_name IN ('Training', 'MedWiki', 'E-Paper', 'Clinical Videos', 'Digital CME', 'Grand Rounds', 'SPQs')
      AND f.campaign_content_id <> 0
) f
LEFT JOIN profile pr ON pr.uid = f.uid
"""

_CHAIN = _CHAIN.rstrip() + f",\ncontent_rows AS ({_CONTENT_ROWS})\n"

RESOLVE_MESSAGES_SQL = _CHAIN + "SELECT * FROM messages_raw"
RESOLVE_DELIVERY_LOGS_SQL = _CHAIN + "SELECT * FROM delivery_logs"
BEST_STATUS_SQL = _CHAIN + "SELECT * FROM best_status"
DEDUP_MESSAGES_SQL = _CHAIN + "SELECT * FROM dedup_messages"
LAST_CLICK_SQL = _CHAIN + "SELECT * FROM last_click"
ENGAGEMENT_FACT_SQL = _CHAIN + "SELECT * FROM engagement_fact"

def _click_rate_sql(segment: str) -> str:
    return _CHAIN + f"""
SELECT campaign_id, {segment}, service_name, campaign_content_id, usertype,
    CAST(count(DISTINCT uid) AS BIGINT) AS uid_count,
    CAST(sum(user_clicked) AS BIGINT) AS user_clicked_count,
    round_even(CAST(sum(user_clicked) AS DOUBLE) / count(DISTINCT uid) * 100 * 100, 0) / 100 AS click_rate
FROM engagement_fact f LEFT JOIN profile p USING (uid)
WHERE f.final_datetime >= $month_start AND f.final_datetime < $next_month
  AND f.channel_name IN ('sms', 'whatsapp')
  AND p.usertype IN ('doctor', 'Medical Student') AND p.{segment} IS NOT NULL
GROUP BY ALL
"""


CLICK_RATE_SUMMARY_SQL = _click_rate_sql("Speciality")

_MEASURES = """
    CAST(count(uid) AS BIGINT) AS count_uid,
    CAST(count(DISTINCT uid) AS BIGINT) AS distinct_uid,
    CAST(sum(user_clicked) AS BIGINT) AS count_user_clicked,
    CAST(count(DISTINCT campaign_id) AS BIGINT) AS unique_campaign_id,
    $report_date AS Date
"""

SPECIALITY_AGE_REPORT_SQL = _CHAIN + f"""
SELECT service_name, campaign_content_id, Speciality, month_diff, {_MEASURES}
FROM content_rows WHERE Speciality IS NOT NULL
GROUP BY service_name, campaign_content_id, Speciality, month_diff
"""

TEMPLATE_REPORT_SQL = _CHAIN + f"""
SELECT service_name, campaign_content_id, channel_name, template_content, {_MEASURES}
FROM content_rows
GROUP BY service_name, campaign_content_id, channel_name, template_content
"""

CAMPAIGN_CLICK_RATE_SQL = _CHAIN + """
SELECT campaign_id, CAST(count(*) AS BIGINT) AS fact_rows,
    CAST(count(DISTINCT uid) AS BIGINT) AS recipients,
    CAST(count(DISTINCT CASE WHEN user_clicked = 1 THEN uid END) AS BIGINT) AS clickers,
    CAST(sum(user_clicked) AS BIGINT) AS clicked_rows,
    round_even(CAST(count(DISTINCT CASE WHEN user_clicked = 1 THEN uid END) AS DOUBLE)
        / count(DISTINCT uid) * 100 * 100, 0) / 100 AS click_rate
FROM engagement_fact GROUP BY campaign_id
"""


# ---------------------------------------------------------------- single-table queries
_SEND = "coalesce(schedule_date_time, final_datetime)"

STRIP_UTM_SQL = f"""
SELECT id, regexp_replace(regexp_replace(campaign_utmsource, '^{_SPACE}+', ''), '{_SPACE}+$$', '') AS campaign_utmsource
FROM campaigns
"""

STRIP_FINAL_SUFFIX_SQL = "SELECT url_key, regexp_replace(campaign, '_final$$', '') AS campaign FROM link_dictionary"

TRUNCATE_DESCRIPTION_SQL = """
SELECT content_type, item_id, substr(coalesce(description, ''), 1, 200) AS description FROM content_items
"""

EFFECTIVE_SEND_TIME_SQL = f"SELECT id, {_SEND} AS send_time FROM campaigns"

SPLIT_DATE_TIME_SQL = f"""
SELECT id, CAST({_SEND} AS DATE) AS final_date, strftime({_SEND}, '%H:%M:%S') AS final_time FROM campaigns
"""

SHIFT_LOCAL_TIME_SQL = """
SELECT short_url_id, uid, visited_at, visited_at + INTERVAL 330 MINUTE AS local_time FROM url_visits
"""

COERCE_CONTENT_ID_SQL = f"SELECT id, {_CONTENT_ID} AS content_id FROM campaigns"

DECODE_DELIVERY_STATUS_SQL = f"""
SELECT temp_id, status, {_STATUS_LABEL.format(c='status')} AS status_label, uid, channel, store FROM delivery_log
"""

DECODE_CRM_STATUS_SQL = """
SELECT uid, CASE crmstatus WHEN 0 THEN 'New / Pending' WHEN 1 THEN 'Assigned' WHEN 2 THEN 'in-Progress'
    WHEN 3 THEN 'Onboarded' WHEN 4 THEN 'Approved' WHEN 5 THEN 'Disapproved'
    ELSE CAST(crmstatus AS VARCHAR) END AS crmstatus
FROM physicians
"""

DECODE_SENDING_TYPE_SQL = """
SELECT id, CASE campaign_sending_type WHEN 1 THEN 'schedule' WHEN 0 THEN 'instant' ELSE 'unknown' END AS sending_type
FROM campaigns
"""

YTD_WINDOW_FILTER_SQL = "SELECT * FROM campaigns WHERE final_datetime >= $year_start AND final_datetime < $next_month"

MONTH_WINDOW_FILTER_SQL = f"SELECT * FROM campaigns WHERE month({_SEND}) BETWEEN $m_lo AND $m_hi"

TARGET_MONTH_FILTER_SQL = f"SELECT * FROM campaigns WHERE {_SEND} >= $month_start AND {_SEND} < $next_month"

TEST_LINK_FILTER_SQL = """
SELECT * FROM link_dictionary
WHERE service_code IS NOT NULL AND campaign IS NOT NULL
  AND NOT campaign ILIKE '%_self' AND NOT campaign ILIKE '%_ab'
"""

COMPLETE_LINKS_SQL = """
SELECT * FROM link_dictionary
WHERE url_key IS NOT NULL AND service_code IS NOT NULL AND page_id IS NOT NULL AND user_name IS NOT NULL
  AND campaign IS NOT NULL AND created_at IS NOT NULL
"""

_CAMPAIGN_NAMES = """
FROM campaigns c
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'service') svc ON svc.id = c.campaign_service_id
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'department') dep ON dep.id = c.campaign_department_id
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'campaign_type') ctype ON ctype.id = c.campaign_campaigntype_id
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'channel') chan ON chan.id = c.campaign_channel_id
"""

CAMPAIGN_DIMENSIONS_SQL = f"""
SELECT c.id, svc.name AS service_name, dep.name AS department_name, ctype.name AS campaign_type,
    chan.name AS channel_name
{_CAMPAIGN_NAMES}
"""

SCOPE_FILTER_SQL = f"""
SELECT * FROM (
    SELECT c.id, svc.name AS service_name, chan.name AS channel_name,
        CASE WHEN c.campaign_content_id IS NOT NULL THEN
            {_CONTENT_ID.replace('campaign_content_id', 'c.campaign_content_id')} END AS content_id
    {_CAMPAIGN_NAMES}
) WHERE channel_name IN ('sms', 'whatsapp')
  AND service_name IN ('Training', 'MedWiki', 'E-Paper', 'Clinical Videos', 'Digital CME', 'Grand Rounds', 'SPQs')
  AND content_id IS NOT NULL AND content_id <> 0
"""

CAMPAIGN_TEMPLATES_SQL = """
SELECT c.id, t.name AS template_name, t.content AS template_content
FROM campaigns c
LEFT JOIN templates t ON lower(t.channel_code) = lower(c.campaign_channel_code) AND t.template_id = c.template_id
"""

USER_PROFILE_SQL = """
SELECT p.uid, spec.name AS Speciality, ut.name AS usertype, st.name AS State
FROM physicians p
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'speciality') spec ON spec.id = p.primary_specialty
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'master_user_type') ut ON ut.id = p.master_user_type_id
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'state') st ON st.id = p.state
WHERE p.uid > 0
"""


def _dim(dim: str, alias: str, col: str) -> str:
    return f"LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = '{dim}') {alias} ON {alias}.id = p.{col}\n"


USER_DIMENSION_SQL = (
    """
SELECT p.uid AS user_master_id, p.first_name, p.last_name, ut.name AS user_type,
    CASE p.crmstatus WHEN 0 THEN 'New / Pending' WHEN 1 THEN 'Assigned' WHEN 2 THEN 'in-Progress'
        WHEN 3 THEN 'Onboarded' WHEN 4 THEN 'Approved' WHEN 5 THEN 'Disapproved'
        ELSE CAST(p.crmstatus AS VARCHAR) END AS crmstatus,
    deg.name AS degree_name, p.gender AS Sex, zn.name AS Zone, spec.name AS Speciality, ct.name AS City,
    st.name AS State, co.name AS Country, mc.name AS medical_council
FROM physicians p
"""
    + _dim("user_type", "ut", "user_type_id")
    + _dim("degree", "deg", "degree")
    + _dim("zone", "zn", "zone")
    + _dim("speciality", "spec", "primary_specialty")
    + _dim("city", "ct", "city")
    + _dim("state", "st", "state")
    + _dim("country", "co", "country")
    + _dim("council", "mc", "medical_council")
    + "WHERE p.uid > 0\n"
)

_KEYED_TYPES = "('MedWiki', 'Clinical_Video', 'Digital CME')"

CONTENT_CATEGORY_SQL = f"""
SELECT i.content_type, i.item_id,
    CASE WHEN i.content_type IN {_KEYED_TYPES} THEN cat.name
         WHEN i.content_type IN ('E-Pub', 'SPQs', 'Grand Round') THEN i.category_text
         WHEN i.content_type = 'Training' THEN 'none' END AS category_name
FROM content_items i
LEFT JOIN (SELECT id, name FROM code_lookups WHERE dim = 'content_category') cat ON cat.id = i.category_id
"""

UNION_CONTENT_TYPES_SQL = f"""
SELECT content_type, item_id, title,
    CASE WHEN content_type = 'MedWiki' THEN description END AS description,
    CASE WHEN content_type IN {_KEYED_TYPES} THEN category_id END AS category_id,
    CASE WHEN content_type IN ('E-Pub', 'SPQs', 'Grand Round') THEN category_text END AS category_text,
    published_at, status
FROM content_items
WHERE content_type IN ('MedWiki', 'Clinical_Video', 'Digital CME', 'E-Pub', 'SPQs', 'Grand Round', 'Training')
  AND NOT (content_type IN {_KEYED_TYPES} AND item_id <= 0)
"""

CONTENT_SPECIALITIES_SQL = """
SELECT content_type, item_id, array_to_string(list_sort(list_distinct(list(spec.name))), ', ') AS specialities
FROM (SELECT content_type, item_id, unnest(speciality_ids) AS sid FROM content_items) i
JOIN (SELECT id, name FROM code_lookups WHERE dim = 'speciality') spec ON spec.id = i.sid
GROUP BY content_type, item_id
"""

_TAG_TYPE = """CASE t.content_type WHEN 1 THEN 'MedWiki' WHEN 2 THEN 'Clinical_Video' WHEN 3 THEN 'Digital CME'
    WHEN 4 THEN 'Grand Round' WHEN 5 THEN 'SPQs' WHEN 6 THEN 'E-Pub' WHEN 7 THEN 'Training' END"""

CONTENT_TAG_LISTS_SQL = f"""
SELECT {_TAG_TYPE} AS content_type, t.content_id,
    CASE WHEN count(*) FILTER (WHERE t.tag_status = 1) > 0
        THEN array_to_string(list_sort(list(m.name) FILTER (WHERE t.tag_status = 1)), ', ') END AS primary_tag,
    CASE WHEN count(*) FILTER (WHERE t.tag_status = 2) > 0
        THEN array_to_string(list_sort(list(m.name) FILTER (WHERE t.tag_status = 2)), ', ') END AS secondary_tag
FROM content_tags t
JOIN (SELECT id, name FROM code_lookups WHERE dim = 'mesh') m ON m.id = t.mesh_id
WHERE t.tag_status IN (1, 2) AND t.content_type BETWEEN 1 AND 7
GROUP BY 1, 2
"""

_ACTIVITY_TYPE = """CASE activity_service_type_id WHEN 2 THEN 'MedWiki' WHEN 11 THEN 'Clinical_Video'
    WHEN 3 THEN 'Digital CME' WHEN 13 THEN 'E-Pub' WHEN 7 THEN 'SPQs' WHEN 6 THEN 'Grand Round'
    WHEN 15 THEN 'Training' END"""

CONTENT_REACH_SQL = f"""
SELECT {_ACTIVITY_TYPE} AS content_type, activity_page_id AS type_id,
    CAST(count(DISTINCT user_data_id) AS BIGINT) AS reach, CAST(count(*) AS BIGINT) AS popularity
FROM user_activities
WHERE activity_service_type_id IN (2, 11, 3, 13, 7, 6, 15) AND user_data_id IS NOT NULL AND user_data_id <> 0
GROUP BY 1, 2
"""

CONTENT_CATALOG_SQL = f"""
WITH u AS ({UNION_CONTENT_TYPES_SQL}),
cat AS ({CONTENT_CATEGORY_SQL}),
spec AS ({CONTENT_SPECIALITIES_SQL}),
tags AS ({CONTENT_TAG_LISTS_SQL}),
reach AS ({CONTENT_REACH_SQL})
SELECT u.item_id AS type_id, u.title, substr(coalesce(u.description, ''), 1, 200) AS description,
    cat.category_name, u.published_at AS publication_date, u.status, spec.specialities,
    u.content_type AS type, tags.primary_tag, tags.secondary_tag,
    coalesce(reach.reach, 0) AS reach, coalesce(reach.popularity, 0) AS popularity
FROM u
JOIN cat ON cat.content_type = u.content_type AND cat.item_id = u.item_id
LEFT JOIN spec ON spec.content_type = u.content_type AND spec.item_id = u.item_id
LEFT JOIN tags ON tags.content_type = u.content_type AND tags.content_id = u.item_id
LEFT JOIN reach ON reach.content_type = u.content_type AND reach.type_id = u.item_id
"""

CONTENT_REACH_BY_SPECIALITY_SQL = f"""
SELECT {_ACTIVITY_TYPE} AS content_type, p.Speciality,
    CAST(count(DISTINCT a.user_data_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS activities,
    CAST(count(DISTINCT a.activity_page_id) AS BIGINT) AS items
FROM user_activities a LEFT JOIN ({USER_PROFILE_SQL}) p ON p.uid = a.user_data_id
WHERE a.activity_service_type_id IN (2, 11, 3, 13, 7, 6, 15) AND a.user_data_id IS NOT NULL AND a.user_data_id <> 0
GROUP BY 1, 2
"""

EXPLODE_TRANSACTION_IDS_SQL = f"""
SELECT id, CAST(unnest(range(len(l))) AS INTEGER) AS pos, unnest(l) AS transaction_id
FROM (SELECT id, {_tx_list('final_request_id')} AS l FROM campaigns)
"""

MALFORMED_REQUEST_IDS_SQL = """
SELECT id, final_request_id AS raw FROM campaigns
WHERE final_request_id IS NOT NULL AND NOT json_valid(replace(final_request_id, chr(10), ''))
"""

CONTENT_AGE_AT_SEND_SQL = f"""
SELECT id, CAST(n AS INTEGER) AS month_diff,
    CASE WHEN n <= 1 THEN '1' WHEN n = 2 THEN '2' WHEN n = 3 THEN '3' ELSE '3+' END AS age_bucket
FROM (
    SELECT c.id, (year({_SEND}) - year(i.published_at)) * 12 + month({_SEND}) - month(i.published_at) AS n
    FROM campaigns c
    JOIN (SELECT id, name FROM code_lookups WHERE dim = 'service') svc ON svc.id = c.campaign_service_id
    JOIN content_items i ON i.content_type = CASE svc.name WHEN 'MedWiki' THEN 'MedWiki'
            WHEN 'Clinical Videos' THEN 'Clinical_Video' WHEN 'Digital CME' THEN 'Digital CME'
            WHEN 'E-Paper' THEN 'E-Pub' WHEN 'SPQs' THEN 'SPQs' WHEN 'Grand Rounds' THEN 'Grand Round'
            WHEN 'Training' THEN 'Training' END
        AND i.item_id = {_CONTENT_ID.replace('campaign_content_id', 'c.campaign_content_id')}
    WHERE c.campaign_content_id IS NOT NULL AND i.published_at IS NOT NULL AND {_SEND} IS NOT NULL
)
"""

CAMPAIGN_REJECTS_SQL = f"""
SELECT id, CASE
        WHEN NOT (month({_SEND}) BETWEEN $m_lo AND $m_hi) THEN 'outside_month_window'
        WHEN campaign_utmsource IS NULL THEN 'null_utm_source'
        WHEN final_request_id IS NULL THEN 'null_request_ids'
        WHEN {_CONTENT_ID} IS NULL THEN 'bad_content_id' END AS reason
FROM campaigns
WHERE final_datetime >= $year_start AND final_datetime < $next_month AND reason IS NOT NULL
"""

UNRESOLVED_TRANSACTIONS_SQL = _CHAIN + """
SELECT DISTINCT i.transaction_id,
    coalesce(EXISTS (SELECT 1 FROM message_temp f WHERE f.store = 'fallback' AND f.transaction_id = i.transaction_id), false) AS in_fallback
FROM ids i LEFT JOIN cov USING (transaction_id)
WHERE i.transaction_id IS NOT NULL AND (cov.transaction_id IS NULL OR NOT cov.has_primary OR cov.primary_incomplete)
"""

KEYED_SCAN_SQL = _CHAIN + "SELECT temp_id, status, uid, channel, store FROM logs"

DELIVERY_JOIN_SQL = _CHAIN + """
SELECT lt.campaign_id, lt.shorturl_id, lt.tx AS transaction_id, d.temp_id, b.status, b.uid, b.channel
FROM link_tx lt
JOIN dedup_messages d ON d.campaign_id = lt.campaign_id AND d.transaction_id = lt.tx
JOIN best_status b ON b.id = d.temp_id
"""

RECIPIENT_CLICKS_SQL = _CHAIN + """
SELECT * FROM last_click c WHERE EXISTS (
    SELECT 1 FROM engagement_fact f WHERE f.shorturl_id = c.short_url_id AND f.uid = c.uid)
"""

PUBLICATION_JOIN_SQL = _CHAIN + """
SELECT b.campaign_id, b.service_name, b.campaign_content_id, pub.published_at AS publication_date
FROM base b JOIN publication pub ON pub.service = b.service_name AND pub.item_id = b.campaign_content_id
WHERE b.campaign_content_id <> 0
"""

CLICK_RATE_BY_STATE_SQL = _click_rate_sql("State")

DELIVERY_FUNNEL_SQL = _CHAIN + """
SELECT base.channel_name, b.status, CAST(count(*) AS BIGINT) AS messages,
    CAST(count(DISTINCT b.uid) AS BIGINT) AS recipients
FROM best_status b LEFT JOIN base ON base.campaign_id = b.campaign_id
GROUP BY 1, 2
"""

MONTHLY_CLICK_TREND_SQL = _CHAIN + """
SELECT CAST(date_trunc('month', final_datetime) AS DATE) AS send_month, service_name,
    CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT uid) AS BIGINT) AS recipients,
    CAST(sum(user_clicked) AS BIGINT) AS clicked_rows, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns
FROM engagement_fact GROUP BY 1, 2
"""

USER_ENGAGEMENT_PROFILE_SQL = _CHAIN + """
SELECT uid, CAST(count(DISTINCT temp_id) AS BIGINT) AS messages,
    CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
    CAST(count(DISTINCT CASE WHEN user_clicked = 1 THEN campaign_id END) AS BIGINT) AS clicked_campaigns,
    max(click_date) AS last_click_date
FROM engagement_fact GROUP BY uid
"""

LINK_PERFORMANCE_SQL = _CHAIN + """
SELECT l.shorturl_id,
    coalesce(f.recipients, 0) AS recipients, coalesce(f.clickers, 0) AS clickers,
    coalesce(v.visits, 0) AS visits, coalesce(v.visitors, 0) AS visitors
FROM (SELECT DISTINCT shorturl_id FROM campaign_links) l
LEFT JOIN (SELECT shorturl_id, CAST(count(DISTINCT uid) AS BIGINT) AS recipients,
        CAST(count(DISTINCT CASE WHEN user_clicked = 1 THEN uid END) AS BIGINT) AS clickers
    FROM engagement_fact GROUP BY 1) f USING (shorturl_id)
LEFT JOIN (SELECT short_url_id AS shorturl_id, CAST(count(*) AS BIGINT) AS visits,
        CAST(count(DISTINCT CASE WHEN uid <> 0 THEN uid END) AS BIGINT) AS visitors
    FROM url_visits GROUP BY 1) v USING (shorturl_id)
"""

UNMATCHED_LINKS_SQL = _CHAIN + """
SELECT url_key, CASE WHEN bool_or(shorturl_id IS NULL) THEN 'no_short_url'
        WHEN NOT bool_or(matched) THEN 'no_campaign' END AS reason
FROM (
    SELECT ld.url_key, su.id AS shorturl_id,
        regexp_replace(ld.campaign, '_final$$', '') IN (SELECT campaign_utmsource FROM base) AS matched
    FROM link_dictionary ld LEFT JOIN short_urls su ON su.url_key = ld.url_key
    WHERE ld.created_at >= $year_start AND ld.service_code IS NOT NULL AND ld.campaign IS NOT NULL
      AND NOT ld.campaign ILIKE '%_self' AND NOT ld.campaign ILIKE '%_ab'
)
GROUP BY url_key HAVING reason IS NOT NULL
"""


# ---------------------------------------------------------------- incremental tables
STREAMING_LAST_CLICK_SQL = """
SELECT short_url_id, uid, t AS last_visit, CAST(t AS DATE) AS date, strftime(t, '%H:%M:%S') AS time, visits
FROM (SELECT short_url_id, uid, max(visited_at) + INTERVAL 330 MINUTE AS t, CAST(count(*) AS BIGINT) AS visits
      FROM url_visits GROUP BY short_url_id, uid)
"""

UPSERT_LAST_CLICKS_SQL = """
SELECT short_url_id, uid, max(visited_at) + INTERVAL 330 MINUTE AS last_visit FROM url_visits GROUP BY short_url_id, uid
"""

STREAMING_BEST_STATUS_SQL = """
SELECT temp_id, status, uid, channel, store, events FROM (
    SELECT *, row_number() OVER (PARTITION BY temp_id ORDER BY
            CASE status WHEN 4 THEN 4 WHEN 2 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END DESC,
            uid, channel, store, status) AS rn,
        CAST(count(*) OVER (PARTITION BY temp_id) AS BIGINT) AS events
    FROM delivery_log WHERE status IS NOT NULL AND uid IS NOT NULL AND channel IS NOT NULL
) WHERE rn = 1
"""

MERGE_DELIVERY_STATUS_SQL = f"SELECT temp_id, status, uid, channel, store FROM ({STREAMING_BEST_STATUS_SQL})"

STREAMING_CONTENT_REACH_SQL = f"""
SELECT {_ACTIVITY_TYPE} AS content_type, activity_page_id AS type_id,
    CAST(count(DISTINCT user_data_id) AS BIGINT) AS reach, CAST(count(*) AS BIGINT) AS popularity,
    max(activity_at) AS last_activity_at
FROM user_activities
WHERE activity_service_type_id IN (2, 11, 3, 13, 7, 6, 15) AND user_data_id IS NOT NULL AND user_data_id <> 0
GROUP BY 1, 2
"""

STREAMING_DAILY_LINK_VISITS_SQL = """
SELECT short_url_id, CAST(visited_at + INTERVAL 330 MINUTE AS DATE) AS local_day,
    CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT CASE WHEN uid <> 0 THEN uid END) AS BIGINT) AS visitors
FROM url_visits GROUP BY 1, 2
"""

LATE_CLICK_SHARE_SQL = _CHAIN + """
SELECT channel_name, CAST(count(*) AS BIGINT) AS clicked_rows,
    CAST(count(*) FILTER (WHERE click_date - final_date > 30) AS BIGINT) AS late_rows,
    CAST(count(*) FILTER (WHERE click_date - final_date < 0) AS BIGINT) AS before_send_rows,
    round_even(CAST(count(*) FILTER (WHERE click_date - final_date > 30) AS DOUBLE) / count(*) * 100 * 100, 0) / 100
        AS late_share
FROM engagement_fact WHERE user_clicked = 1 GROUP BY channel_name
"""

TEMPLATE_CLICK_RATE_SQL = _CHAIN + """
SELECT channel_name, template_name, CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns,
    CAST(count(DISTINCT uid) AS BIGINT) AS recipients,
    CAST(count(DISTINCT CASE WHEN user_clicked = 1 THEN uid END) AS BIGINT) AS clickers,
    round_even(CAST(count(DISTINCT CASE WHEN user_clicked = 1 THEN uid END) AS DOUBLE)
        / count(DISTINCT uid) * 100 * 100, 0) / 100 AS click_rate
FROM engagement_fact
WHERE final_datetime >= $month_start AND final_datetime < $next_month AND channel_name IN ('sms', 'whatsapp')
GROUP BY channel_name, template_name
"""

CONTENT_AGE_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {_SEND}) AS DATE) AS send_month, svc.name AS service_name,
    CAST(count(*) AS BIGINT) AS sends, CAST(count(*) FILTER (WHERE age_bucket = '3+') AS BIGINT) AS old_sends,
    CAST(count(*) FILTER (WHERE age_bucket = '3+') AS DOUBLE) / count(*) * 100 AS old_share
FROM ({CONTENT_AGE_AT_SEND_SQL}) a JOIN campaigns c ON c.id = a.id
JOIN (SELECT id, name FROM code_lookups WHERE dim = 'service') svc ON svc.id = c.campaign_service_id
GROUP BY 1, 2
"""

RELATED_CONTENT_SQL = f"""
WITH uses AS (
    SELECT DISTINCT {_ACTIVITY_TYPE} AS t, activity_page_id AS i, user_data_id AS u FROM user_activities
    WHERE activity_service_type_id IN (2, 11, 3, 13, 7, 6, 15) AND user_data_id IS NOT NULL AND user_data_id <> 0
),
sizes AS (SELECT t, i, count(*) AS n FROM uses GROUP BY t, i),
pairs AS (
    SELECT a.t AS t, a.i AS i, b.t AS t2, b.i AS i2, count(*) AS shared
    FROM uses a JOIN uses b ON a.u = b.u AND (a.t <> b.t OR a.i <> b.i) GROUP BY ALL
),
scored AS (
    SELECT p.*, CAST(shared AS DOUBLE) / (x.n + y.n - shared) AS similarity
    FROM pairs p JOIN sizes x ON x.t = p.t AND x.i = p.i JOIN sizes y ON y.t = p.t2 AND y.i = p.i2
)
SELECT t AS content_type, i AS type_id, CAST(place AS INTEGER) AS rank, t2 AS related_type, i2 AS related_id,
    CAST(shared AS BIGINT) AS shared_users, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY t, i ORDER BY similarity DESC, shared DESC, t2, i2) AS place FROM scored)
WHERE place <= 10
"""

CAMPAIGN_REPORT_TRACE_SQL = _CHAIN + f"""
SELECT campaign_id, outcome, CAST(CASE outcome WHEN 'reported'
    THEN (SELECT count(*) FROM engagement_fact f WHERE f.campaign_id = s.campaign_id) ELSE 0 END AS BIGINT) AS report_rows
FROM (
    SELECT c.id AS campaign_id, CASE
        WHEN b.campaign_id IS NULL THEN 'base'
        WHEN c.id NOT IN (SELECT campaign_id FROM campaign_links) THEN 'link'
        WHEN c.id NOT IN (SELECT campaign_id FROM dedup_messages) THEN 'message'
        WHEN c.id NOT IN (SELECT campaign_id FROM engagement_fact) THEN 'delivery'
        WHEN coalesce(b.channel_name, '') NOT IN ('sms', 'whatsapp') OR b.campaign_content_id = 0 OR b.service_name NOT IN
            ('Training', 'MedWiki', 'E-Paper', 'Clinical Videos', 'Digital CME', 'Grand Rounds', 'SPQs') THEN 'scope'
        WHEN NOT EXISTS (SELECT 1 FROM publication p WHERE p.service = b.service_name AND p.item_id = b.campaign_content_id)
            THEN 'content'
        ELSE 'reported' END AS outcome
    FROM (SELECT id FROM campaigns WHERE {_SEND} >= $month_start AND {_SEND} < $next_month) c
    LEFT JOIN base b ON b.campaign_id = c.id
) s
"""

CAMPAIGN_CONTENT_UPTAKE_SQL = _CHAIN + """
, recipients AS (
    SELECT campaign_id, uid, any_value(final_datetime) AS sent, any_value(campaign_content_id) AS item, max(user_clicked) AS clicked,
        any_value(CASE service_name WHEN 'MedWiki' THEN 2 WHEN 'Clinical Videos' THEN 11 WHEN 'Digital CME' THEN 3
            WHEN 'E-Paper' THEN 13 WHEN 'SPQs' THEN 7 WHEN 'Grand Rounds' THEN 6 WHEN 'Training' THEN 15 END) AS kind
    FROM engagement_fact
    WHERE campaign_content_id <> 0
      AND service_name IN ('Training', 'MedWiki', 'E-Paper', 'Clinical Videos', 'Digital CME', 'Grand Rounds', 'SPQs')
    GROUP BY campaign_id, uid
),
flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM user_activities a WHERE a.user_data_id = r.uid AND r.uid <> 0 AND a.activity_page_id = r.item
            AND a.activity_service_type_id = r.kind AND a.activity_at < r.sent) AS before,
        EXISTS (SELECT 1 FROM user_activities a WHERE a.user_data_id = r.uid AND r.uid <> 0 AND a.activity_page_id = r.item
            AND a.activity_service_type_id = r.kind AND a.activity_at >= r.sent) AS after
    FROM recipients r
)
SELECT campaign_id, CAST(count(*) AS BIGINT) AS recipients, CAST(count(*) FILTER (WHERE before) AS BIGINT) AS already_active,
    CAST(count(*) FILTER (WHERE after AND NOT before) AS BIGINT) AS newly_active,
    CAST(count(*) FILTER (WHERE after AND NOT before AND clicked = 1) AS BIGINT) AS newly_active_clickers,
    CAST(count(*) FILTER (WHERE after AND NOT before) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT before), 0) * 100 AS uptake_rate
FROM flagged GROUP BY campaign_id
"""

AUDIENCE_COVERAGE_SQL = _CHAIN + """
, reached AS (
    SELECT uid, max(user_clicked) AS clicked FROM engagement_fact
    WHERE final_datetime >= $month_start AND final_datetime < $next_month GROUP BY uid
),
active AS (
    SELECT DISTINCT user_data_id AS uid FROM user_activities
    WHERE activity_at >= $month_start AND activity_at < $next_month AND activity_service_type_id IN (2, 11, 3, 13, 7, 6, 15)
)
SELECT Speciality, State, CAST(count(*) AS BIGINT) AS physicians, CAST(count(r.uid) AS BIGINT) AS reached,
    CAST(count(*) FILTER (WHERE clicked = 1) AS BIGINT) AS clickers,
    CAST(count(*) FILTER (WHERE r.uid IS NULL AND a.uid IS NOT NULL) AS BIGINT) AS active_unreached
FROM profile p LEFT JOIN reached r ON r.uid = p.uid LEFT JOIN active a ON a.uid = p.uid
GROUP BY Speciality, State
"""

CHANNEL_SWITCH_EFFECT_SQL = _CHAIN + """
, sends AS (
    SELECT CAST(date_trunc('month', final_datetime) AS DATE) AS send_month, channel_name, uid, max(user_clicked) AS clicked
    FROM engagement_fact WHERE channel_name IN ('sms', 'whatsapp') GROUP BY ALL
)
SELECT a.send_month, a.channel_name, CAST(count(*) AS BIGINT) AS recipients, CAST(sum(a.clicked) AS BIGINT) AS clickers,
    CAST(sum(a.clicked) AS DOUBLE) / count(*) * 100 AS click_rate
FROM sends a JOIN sends b ON b.send_month = a.send_month AND b.uid = a.uid AND b.channel_name <> a.channel_name
GROUP BY a.send_month, a.channel_name
"""

MESSAGE_FATIGUE_SQL = _CHAIN + """
, sends AS (
    SELECT uid, campaign_id, final_datetime AS sent, max(user_clicked) AS clicked FROM engagement_fact GROUP BY ALL
),
counted AS (
    SELECT s.uid, s.clicked, count(e.uid) AS earlier_sends
    FROM (SELECT row_number() OVER () AS n, * FROM sends WHERE sent >= $month_start AND sent < $next_month) s
    LEFT JOIN sends e ON e.uid = s.uid AND e.sent < s.sent AND e.sent >= s.sent - INTERVAL 720 HOUR
    GROUP BY s.n, s.uid, s.clicked
)
SELECT earlier_sends, count(*) AS sends, count(DISTINCT uid) AS recipients, CAST(sum(clicked) AS BIGINT) AS clicked_sends,
    CAST(sum(clicked) AS DOUBLE) / count(*) * 100 AS click_rate
FROM counted GROUP BY earlier_sends
"""

NEW_CONTENT_AUDIENCE_SQL = f"""
WITH tags AS (
    SELECT DISTINCT {_TAG_TYPE} AS kind, t.content_id AS item, t.mesh_id FROM content_tags t WHERE t.tag_status IN (1, 2)
),
uses AS (
    SELECT DISTINCT {_ACTIVITY_TYPE} AS kind, activity_page_id AS item, user_data_id AS uid FROM user_activities
    WHERE activity_at < $month_start AND user_data_id IN (SELECT uid FROM physicians WHERE uid > 0)
),
new AS (
    SELECT DISTINCT content_type AS kind, item_id AS item FROM content_items
    WHERE published_at >= $month_start AND published_at < $next_month
),
pairs AS (
    SELECT DISTINCT n.kind, n.item, b.kind AS other_kind, b.item AS other_item
    FROM new n JOIN tags a ON a.kind = n.kind AND a.item = n.item JOIN tags b ON b.mesh_id = a.mesh_id
    WHERE b.kind <> n.kind OR b.item <> n.item
),
scores AS (
    SELECT p.kind, p.item, u.uid, count(*) AS score
    FROM pairs p JOIN uses u ON u.kind = p.other_kind AND u.item = p.other_item
    WHERE NOT EXISTS (SELECT 1 FROM uses o WHERE o.kind = p.kind AND o.item = p.item AND o.uid = u.uid)
    GROUP BY ALL
)
SELECT kind AS content_type, item AS item_id, CAST(place AS INTEGER) AS rank, uid, score
FROM (SELECT *, row_number() OVER (PARTITION BY kind, item ORDER BY score DESC, uid) AS place FROM scores) WHERE place <= 100
"""

FALLBACK_MIGRATION_SQL = """
SELECT 'message_temp' AS source_table, id AS message_id, transaction_id, created_at, CAST(NULL AS INTEGER) AS status,
    CAST(NULL AS BIGINT) AS uid, CAST(NULL AS VARCHAR) AS channel
FROM message_temp m WHERE store = 'fallback' AND created_at IS NOT NULL AND (
    NOT EXISTS (SELECT 1 FROM message_temp p WHERE p.store = 'primary' AND p.transaction_id = m.transaction_id)
    OR EXISTS (SELECT 1 FROM message_temp p WHERE p.store = 'primary' AND p.transaction_id = m.transaction_id AND p.created_at IS NULL))
UNION ALL
SELECT 'delivery_log', temp_id, NULL, NULL, status, uid, channel
FROM delivery_log d WHERE store = 'fallback' AND status IS NOT NULL AND uid IS NOT NULL AND channel IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM delivery_log p WHERE p.store = 'primary' AND p.temp_id = d.temp_id)
"""
