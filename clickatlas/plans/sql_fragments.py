"""DuckDB expressions shared by the check queries: the same rules as the Spark columns."""


def host_sql(col: str) -> str:
    """Referrer host by the slash rule."""
    return (f"CASE WHEN (starts_with({col}, 'http://') AND position('/' IN substr({col}, 8)) > 0) "
            f"OR (starts_with({col}, 'https://') AND position('/' IN substr({col}, 9)) > 0) "
            f"THEN split_part({col}, '/', 3) ELSE split_part({col}, '/', 1) END")


def day_sql(col: str) -> str:
    """The first ten characters as a date, NULL when invalid."""
    head = f"substr({col}, 1, 10)"
    return (f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND substr({col}, 1, 4) <> '0000' THEN TRY_CAST({head} AS DATE) END")


def time_sql(col: str) -> str:
    """A time with one to three fraction digits, NULL when invalid."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,3}}') "
            f"AND substr({col}, 1, 4) <> '0000' THEN TRY_CAST({col} AS TIMESTAMP) END")


def ip_sql(col: str) -> str:
    """Dotted IPv4 text to its number, NULL when invalid."""
    octet = [f"TRY_CAST(split_part({col}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{o} <= 255" for o in octet)
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') AND {ok} "
            f"THEN {octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]} END")


def plen_sql(col: str) -> str:
    rest = f"substr({col}, position('/' IN {col}) + 1)"
    return (f"CASE WHEN position('/' IN {col}) > 0 AND regexp_full_match({rest}, '[0-9]+') "
            f"AND TRY_CAST({rest} AS BIGINT) <= 32 THEN TRY_CAST({rest} AS INTEGER) END")


PARSED_BLOCKS = (
    "SELECT network, geoname_id, "
    + ip_sql("split_part(network, '/', 1)") + " AS net, "
    + plen_sql("network") + " AS plen FROM ip_blocks"
)

USABLE_BLOCKS = (
    "SELECT net, plen, min(geoname_id) AS geoname_id FROM (" + PARSED_BLOCKS + ") p "
    "WHERE net IS NOT NULL AND plen IS NOT NULL AND geoname_id IS NOT NULL "
    "AND net % (CAST(1 AS BIGINT) << (32 - plen)) = 0 GROUP BY net, plen"
)

# Every click with a row id and the id of its most specific usable block.
CLICK_GEONAMES = (
    "WITH b AS (" + USABLE_BLOCKS + "), "
    "c AS (SELECT row_number() OVER () AS rid, *, " + ip_sql("ip") + " AS n FROM page_clicks), "
    "m AS (SELECT c.rid, arg_max(b.geoname_id, b.plen) AS geoname_id FROM c JOIN b "
    "ON c.n >= b.net AND c.n <= b.net + (CAST(1 AS BIGINT) << (32 - b.plen)) - 1 GROUP BY c.rid) "
    "SELECT c.rid, c.url, c.refererUrl, c.cookie, c.timestamp, c.ip, c.landed_at, c.n, m.geoname_id "
    "FROM c LEFT JOIN m USING (rid)"
)

LOCATED_CLICKS = (
    "SELECT g.url, g.refererUrl, g.cookie, g.timestamp, g.ip, g.landed_at, g.geoname_id, "
    "l.continent_name, l.country_iso_code, l.city_name "
    "FROM (" + CLICK_GEONAMES + ") g LEFT JOIN geo_locations l ON l.geoname_id = g.geoname_id"
)

IDENTIFIED_CLICKS = (
    "SELECT c.url, c.refererUrl, c.cookie, c.timestamp, c.ip, c.landed_at, m.email, "
    "m.timestamp AS mapped_at, p.uuid, p.firstName, p.lastName, p.birthDate, p.gender, p.deviceID "
    "FROM page_clicks c JOIN cookie_emails m ON c.cookie = m.cookie JOIN people p ON m.email = p.email"
)


def decoded_clicks_sql(source: str, skip_blank: bool, keep: str = "") -> str:
    """Clicks decoded from JSON text in column ``line`` of a source: fields of an object, else NULL.

    ``keep`` names one more column of the source that stays.
    """
    kept = f"{keep}, " if keep else ""
    fields = ", ".join(f"CASE WHEN ok THEN json_extract_string(line, '$.\"{f}\"') END AS {f}"
                       for f in ("url", "refererUrl", "cookie", "timestamp", "ip"))
    where = " WHERE NOT regexp_full_match(line, '\\s*')" if skip_blank else ""
    return (f"SELECT {kept}{fields} FROM (SELECT {kept}line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' "
            f"AND regexp_matches(line, '\\}}\\s*$') ELSE false END AS ok FROM ({source}){where})")


# Landed lines skip blank lines; every topic record gives one click.
LANDED_CLICKS = decoded_clicks_sql("SELECT line FROM landed_lines", skip_blank=True)
RECORD_CLICKS = decoded_clicks_sql("SELECT decode(value) AS line FROM click_records", skip_blank=False)


def located_names_sql(clicks: str) -> str:
    """Location names of every click of a source, one row per matching location row."""
    return (
        "WITH b AS (" + USABLE_BLOCKS + "), "
        "c AS (SELECT row_number() OVER () AS rid, " + ip_sql("ip") + " AS n FROM (" + clicks + ")), "
        "m AS (SELECT c.rid, arg_max(b.geoname_id, b.plen) AS geoname_id FROM c JOIN b "
        "ON c.n >= b.net AND c.n <= b.net + (CAST(1 AS BIGINT) << (32 - b.plen)) - 1 GROUP BY c.rid) "
        "SELECT l.continent_name, l.country_iso_code, l.city_name FROM c LEFT JOIN m USING (rid) "
        "LEFT JOIN geo_locations l ON l.geoname_id = m.geoname_id"
    )


def geography_counts_sql(clicks: str) -> str:
    located = located_names_sql(clicks)
    return " UNION ALL ".join(
        f"SELECT '{report}' AS report, {name} AS name, count(*) AS count FROM ({located}) GROUP BY {name}"
        for report, name in (("continent", "continent_name"), ("country", "country_iso_code"),
                             ("city", "city_name")))


def referrer_counts_sql(clicks: str) -> str:
    return (f"SELECT {host_sql('refererUrl')} AS referrer_host, {day_sql('timestamp')} AS dtime, "
            f"count(*) AS count FROM ({clicks}) GROUP BY ALL")


def audience_counts_sql(clicks: str) -> str:
    joined = (f"SELECT p.gender, substr(p.birthDate, 1, 4) AS year FROM ({clicks}) c "
              "JOIN cookie_emails m ON c.cookie = m.cookie JOIN people p ON m.email = p.email")
    return (f"SELECT 'gender' AS report, gender AS value, count(*) AS count FROM ({joined}) GROUP BY gender "
            f"UNION ALL SELECT 'year', year, count(*) FROM ({joined}) GROUP BY year")
