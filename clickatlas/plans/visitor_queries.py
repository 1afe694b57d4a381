"""Visitor queries: who is behind the cookies, who comes back, and where each group clicks from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickatlas.operators import visitors, visits
from clickatlas.plans.geography_queries import click_geonames_of
from clickatlas.plans.sql_fragments import CLICK_GEONAMES, day_sql, host_sql, time_sql
from clickatlas.sources import tables


def visitor_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Cookies and emails that mappings connect, as one visitor each, with its people and clicks."""
    return visitors.resolve_visitors(tables.read_cookie_map(spark, root), tables.read_people(spark, root),
                                     tables.read_clicks(spark, root))


VISITOR_RESOLUTION_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT cookie, email FROM cookie_emails WHERE cookie IS NOT NULL),
e AS (SELECT DISTINCT a.cookie AS x, b.cookie AS y FROM m a JOIN m b ON a.email = b.email),
r AS (SELECT cookie AS node, cookie AS seen FROM m UNION SELECT r.node, e.y FROM r JOIN e ON r.seen = e.x),
v AS (SELECT node AS cookie, min(seen) AS visitor FROM r GROUP BY node),
c AS (SELECT cookie, count(*) AS n FROM page_clicks GROUP BY cookie),
p AS (SELECT email, count(*) AS n FROM people GROUP BY email),
ve AS (SELECT DISTINCT v.visitor, m.email FROM v JOIN m USING (cookie) WHERE m.email IS NOT NULL),
by_cookie AS (SELECT visitor, count(*) AS cookies, sum(coalesce(c.n, 0)) AS clicks FROM v LEFT JOIN c USING (cookie) GROUP BY visitor),
by_email AS (SELECT visitor, count(*) AS emails, sum(coalesce(p.n, 0)) AS people FROM ve LEFT JOIN p USING (email) GROUP BY visitor)
SELECT visitor, cookies, coalesce(emails, 0) AS emails, coalesce(people, 0) AS people, clicks
FROM by_cookie LEFT JOIN by_email USING (visitor)
"""


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the cookies first seen in each month, how many click again in every later month."""
    return visitors.retention(tables.read_clicks(spark, root))


VISITOR_RETENTION_SQL = (
    f"WITH a AS (SELECT DISTINCT cookie, date_trunc('month', {day_sql('timestamp')}) AS m FROM page_clicks "
    f"WHERE cookie IS NOT NULL AND {day_sql('timestamp')} IS NOT NULL), "
    "f AS (SELECT cookie, min(m) AS first FROM a GROUP BY cookie) "
    "SELECT CAST(first AS DATE) AS cohort, date_diff('month', first, m) AS months_later, count(*) AS cookies "
    "FROM a JOIN f USING (cookie) GROUP BY first, m"
)


def audience_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Click rows per country, gender and birth year, over clicks joined to their locations and to people."""
    return visitors.audience_by_country(click_geonames_of(spark, root), tables.read_locations(spark, root),
                                        tables.read_cookie_map(spark, root), tables.read_people(spark, root))


AUDIENCE_BY_COUNTRY_SQL = (
    "SELECT l.country_iso_code, p.gender, substr(p.birthDate, 1, 4) AS year, count(*) AS count "
    f"FROM ({CLICK_GEONAMES}) g LEFT JOIN geo_locations l ON l.geoname_id = g.geoname_id "
    "JOIN cookie_emails m ON g.cookie = m.cookie JOIN people p ON m.email = p.email GROUP BY ALL"
)


def click_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every visit with its length, clicks, pages and where it came from; a pause of over 30 minutes ends it."""
    return visits.visits(tables.read_clicks(spark, root))


CLICK_VISITS_SQL = f"""
WITH c AS (SELECT cookie, url, {time_sql('timestamp')} AS t, {host_sql('refererUrl')} AS host FROM page_clicks),
o AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM c WHERE t IS NOT NULL AND cookie IS NOT NULL WINDOW w AS (PARTITION BY cookie ORDER BY t)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY cookie ORDER BY t) AS visit FROM o)
SELECT cookie, min(t) AS started_at, max(t) AS ended_at, count(*) AS clicks, count(DISTINCT url) AS pages,
       first(host ORDER BY t, host NULLS LAST) AS referrer_host
FROM v GROUP BY cookie, visit
"""


def active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Different visitors of every day, and of the 7 and 30 days up to it."""
    return visits.active_visitors(tables.read_clicks(spark, root))


ACTIVE_VISITORS_SQL = f"""
WITH a AS (SELECT DISTINCT cookie, {day_sql('timestamp')} AS d FROM page_clicks WHERE cookie IS NOT NULL),
s AS (SELECT cookie, d, CAST(unnest(generate_series(d, d + INTERVAL 29 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM a WHERE d IS NOT NULL)
SELECT day, count(DISTINCT cookie) FILTER (WHERE day = d) AS daily, count(DISTINCT cookie) FILTER (WHERE day - d < 7) AS weekly,
       count(DISTINCT cookie) AS monthly
FROM s WHERE day <= (SELECT max(d) FROM a) GROUP BY day
"""


def traffic_sources(spark: SparkSession, root: str) -> DataFrame:
    """Clicks credited to the outside site that last brought their visitor."""
    return visits.traffic_sources(tables.read_clicks(spark, root))


TRAFFIC_SOURCES_SQL = f"""
WITH own AS (SELECT DISTINCT {host_sql('url')} AS host FROM page_clicks WHERE url IS NOT NULL),
c AS (SELECT row_number() OVER () AS id, cookie, {time_sql('timestamp')} AS t, {host_sql('refererUrl')} AS host FROM page_clicks),
o AS (SELECT id, cookie, t, CASE WHEN host <> '' AND host NOT IN (SELECT host FROM own) THEN host END AS outside FROM c),
lent AS (SELECT cookie, t, min(outside) AS lent FROM o WHERE outside IS NOT NULL AND cookie IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
r AS (SELECT o.outside, lent.lent FROM o ASOF LEFT JOIN lent ON o.cookie = lent.cookie AND o.t >= lent.t)
SELECT coalesce(outside, lent) AS source, count(*) AS clicks, count(*) FILTER (WHERE outside IS NULL AND lent IS NOT NULL) AS carried
FROM r GROUP BY ALL
"""
