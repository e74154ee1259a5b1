"""The listings rules restated as plain SQL (DuckDB dialect), one query each.

These statements say what each job returns in a second, independent form:
a single-node engine, a global ROW_NUMBER for ids and built-in exact
quantiles. Tests run them over the same tables (registered as views under
their table names) and compare with the Spark jobs. They are not used to
compute anything in production.
"""

from __future__ import annotations

from lodgelake.functions.parsing import DATE, INTEGER, NULL_TOKENS, NUMBER
from lodgelake.functions.room_types import DRAW_BUCKETS, DRAW_FALLBACK, ROOM_TYPE_LABELS
from lodgelake.plans.schema import (
    DOUBLE_COLUMNS,
    GOLD_SCHEMAS,
    GOLD_TABLES,
    LISTING_COLUMNS,
    LONG_COLUMNS,
    PARSED_COLUMNS,
    REQUIRED_COLUMNS,
    SILVER_SCHEMA,
)
from lodgelake.plans.quality import BOUNDED_COLUMNS

# Outer whitespace of every Unicode kind in RE2 syntax (DuckDB's regex engine).
_WS = r"[\t\n\x0b\x0c\r\x85\p{Z}]"
_EDGE = f"^{_WS}+|{_WS}+$"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, {_q(_EDGE)}, '', 'g')"


def _double(c: str) -> str:
    t = _strip(c)
    return f"CASE WHEN regexp_full_match({t}, {_q(NUMBER)}) THEN try_cast({t} AS DOUBLE) END"


def _long(c: str) -> str:
    t = _strip(c)
    d = f"try_cast({t} AS DOUBLE)"
    return (f"coalesce(CASE WHEN regexp_full_match({t}, {_q(INTEGER)}) THEN try_cast({t} AS BIGINT) END, "
            f"CASE WHEN regexp_full_match({t}, {_q(NUMBER)}) AND {d} = floor({d}) "
            f"THEN try_cast({d} AS BIGINT) END)")


def _date(c: str) -> str:
    t = _strip(c)
    return (f"CASE WHEN regexp_full_match({t}, {_q(DATE)}) AND NOT starts_with({t}, '0000') THEN "
            f"try_cast(regexp_extract({t}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) END")


def _parsed(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        return _double(c)
    if c in LONG_COLUMNS:
        return _long(c)
    return _date(c)


def _clean_room(c: str) -> str:
    arms = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in ROOM_TYPE_LABELS.items())
    return f"CASE lower({_strip(c)}) {arms} END"


def _drawn(draw: str) -> str:
    arms = " ".join(f"WHEN {draw} < {b} THEN {_q(label)}" for b, label in DRAW_BUCKETS)
    return f"CASE {arms} ELSE {_q(DRAW_FALLBACK)} END"


_TOKENS = ", ".join(_q(t) for t in NULL_TOKENS)


def scan_cte(source: str = "listings_raw", columns=LISTING_COLUMNS,
             keep: tuple[str, ...] = ("src_file", "src_line")) -> str:
    """`scan` CTE: `source` with null tokens turned into NULL."""
    cols = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in columns)
    return f"scan AS (SELECT {cols}, {', '.join(keep)} FROM {source})"


def silver_ctes(order_by: str = "src_file, src_line") -> str:
    """CTEs numbered, typed, imputed and silver over `scan`, ids in `order_by` order."""
    return f"""numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY {order_by}) AS BIGINT) AS _rid FROM scan),
typed AS (
  SELECT _rid AS id, neighbourhood, {", ".join(f"{_parsed(c)} AS {c}" for c in PARSED_COLUMNS)},
         room_type, {_clean_room("room_type")} AS room_type_clean,
         CAST(('0x' || substr(md5('42:' || CAST(_rid AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS draw
  FROM numbered),
imputed AS (
  SELECT *, coalesce(room_type_clean, {_drawn("draw")}) AS room_type_simulated,
         room_type_clean IS NULL AS imputed
  FROM typed),
silver AS (
  SELECT id, neighbourhood, {", ".join(PARSED_COLUMNS)}, room_type_simulated FROM imputed)"""


_WITH_SCAN = f"WITH {scan_cte()}"
_WITH_SILVER = f"WITH {scan_cte()},\n{silver_ctes()}"

_GOLD_PRICE_BODY = """SELECT neighbourhood, room_type_simulated, CAST(count(*) AS BIGINT) AS listings_count,
       avg(price) AS avg_price, quantile_cont(price, 0.5) AS p50_price,
       quantile_cont(price, 0.9) AS p90_price
FROM {src} WHERE price IS NOT NULL GROUP BY neighbourhood, room_type_simulated"""

_GOLD_AVAIL_BODY = """SELECT neighbourhood, room_type_simulated, CAST(count(*) AS BIGINT) AS listings_count,
       avg(CAST(availability_365 AS DOUBLE)) AS avg_availability_365,
       quantile_cont(CAST(availability_365 AS DOUBLE), 0.5) AS p50_availability_365
FROM silver WHERE availability_365 IS NOT NULL GROUP BY neighbourhood, room_type_simulated"""

_GOLD_REVIEWS_BODY = """SELECT neighbourhood, CAST(count(*) AS BIGINT) AS listings_count,
       avg(CAST(number_of_reviews AS DOUBLE)) AS avg_number_of_reviews,
       avg(reviews_per_month) AS avg_reviews_per_month
FROM silver GROUP BY neighbourhood"""

RANKING_CTE = f"""gp AS ({_GOLD_PRICE_BODY.format(src="silver")}),
ga AS ({_GOLD_AVAIL_BODY}),
ranking AS (
  SELECT gp.*, ga.p50_availability_365,
         CASE WHEN ga.p50_availability_365 + 1.0 <> 0
              THEN gp.p50_price / (ga.p50_availability_365 + 1.0) END AS cost_benefit_score
  FROM gp JOIN ga ON gp.neighbourhood IS NOT DISTINCT FROM ga.neighbourhood
                 AND gp.room_type_simulated = ga.room_type_simulated)"""

RANKING_ORDER = ("ORDER BY cost_benefit_score ASC NULLS LAST, neighbourhood ASC NULLS FIRST, "
                  "room_type_simulated ASC")

SCAN_RAW_LISTINGS_SQL = f"{_WITH_SCAN}\nSELECT * FROM scan"

SELECT_CONTRACT_COLUMNS_SQL = f"""{_WITH_SCAN}
SELECT id, neighbourhood, latitude, longitude, room_type, price, minimum_nights,
       number_of_reviews, last_review, reviews_per_month, availability_365 FROM scan"""

SEQUENTIAL_LISTING_IDS_SQL = f"""{_WITH_SCAN}
SELECT src_file, src_line, id AS source_id,
       CAST(row_number() OVER (ORDER BY src_file, src_line) AS BIGINT) AS id FROM scan"""

PARSE_TYPED_COLUMNS_SQL = f"""{_WITH_SCAN}
SELECT src_file, src_line, {", ".join(f"{_parsed(c)} AS {c}" for c in PARSED_COLUMNS)} FROM scan"""

ROOM_TYPE_NORMALIZATION_SQL = f"""{_WITH_SCAN}
SELECT room_type, {_clean_room("room_type")} AS room_type_clean, CAST(count(*) AS BIGINT) AS records
FROM scan GROUP BY room_type"""

ROOM_TYPE_IMPUTATION_SQL = f"""{_WITH_SILVER}
SELECT id, room_type, room_type_clean, draw, room_type_simulated, imputed FROM imputed"""

SILVER_LISTINGS_SQL = f"{_WITH_SILVER}\nSELECT * FROM silver"

GOLD_PRICE_SQL = f"{_WITH_SILVER}\n{_GOLD_PRICE_BODY.format(src='silver')}"
GOLD_AVAILABILITY_SQL = f"{_WITH_SILVER}\n{_GOLD_AVAIL_BODY}"
GOLD_REVIEWS_SQL = f"{_WITH_SILVER}\n{_GOLD_REVIEWS_BODY}"
GOLD_COST_BENEFIT_SQL = f"{_WITH_SILVER},\n{RANKING_CTE}\nSELECT * FROM ranking {RANKING_ORDER}"
TOP20_COST_BENEFIT_SQL = f"{_WITH_SILVER},\n{RANKING_CTE}\nSELECT * FROM ranking {RANKING_ORDER} LIMIT 20"

ORDERED_GOLD_PREVIEW_SQL = f"""{_WITH_SILVER},
gp AS ({_GOLD_PRICE_BODY.format(src="silver")})
SELECT * FROM gp ORDER BY neighbourhood ASC NULLS FIRST, room_type_simulated ASC LIMIT 10"""

LISTINGS_BY_GROUP_SQL = f"""{_WITH_SILVER}
SELECT neighbourhood, room_type_simulated, CAST(count(*) AS BIGINT) AS listings_count
FROM silver GROUP BY neighbourhood, room_type_simulated"""

IMPUTED_SHARE_SQL = f"""{_WITH_SILVER}
SELECT neighbourhood, room_type_simulated, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE imputed) AS BIGINT) AS imputed,
       count(*) FILTER (WHERE imputed) / count(*) AS imputed_share
FROM imputed GROUP BY neighbourhood, room_type_simulated"""

UNPARSEABLE_VALUES_SQL = f"{_WITH_SCAN}\n" + "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, CAST(count({c}) AS BIGINT) AS present, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({_parsed(c)}) IS NULL) AS BIGINT) AS unparseable "
    f"FROM scan" for c in PARSED_COLUMNS)

_FOLD = f"lower({_strip('nfc_normalize(neighbourhood)')})"
SPELLING_VARIANTS_SQL = f"""{_WITH_SCAN},
texts AS (SELECT neighbourhood, {_FOLD} AS folded, CAST(count(*) AS BIGINT) AS records
          FROM scan WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood),
counted AS (SELECT *, CAST(count(*) OVER (PARTITION BY folded) AS BIGINT) AS spellings FROM texts)
SELECT neighbourhood, folded, records, spellings FROM counted WHERE spellings >= 2"""

_ALL_LISTING = ", ".join(LISTING_COLUMNS)

REPEATED_SOURCE_IDS_SQL = f"""{_WITH_SCAN},
versions AS (SELECT {_ALL_LISTING}, count(*) AS n, min(struct_pack(src_file := src_file, src_line := src_line)) AS first
             FROM scan GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS versions,
       min(first).src_file AS first_file, min(first).src_line AS first_line
FROM versions GROUP BY id HAVING sum(n) >= 2"""

EXACT_DUPLICATES_SQL = f"""{_WITH_SCAN}
SELECT min(struct_pack(src_file := src_file, src_line := src_line)).src_file AS first_file,
       min(struct_pack(src_file := src_file, src_line := src_line)).src_line AS first_line,
       id, CAST(count(*) AS BIGINT) AS copies
FROM scan GROUP BY {_ALL_LISTING} HAVING count(*) >= 2"""


def _null_profile(columns, src: str) -> str:
    parts = [f"SELECT {_q(c)} AS column_name, CAST(count(*) AS BIGINT) AS rows, "
             f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
             f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS null_rate "
             f"FROM {src}" for c in columns]
    return "\nUNION ALL\n".join(parts)


_SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

NULL_PROFILE_SQL = f"{_WITH_SILVER}\n{_null_profile(_SILVER_COLUMNS, 'silver')}"
RAW_NULL_PROFILE_SQL = f"{_WITH_SCAN}\n{_null_profile(LISTING_COLUMNS, 'scan')}"

_GATE_CTE = f"""profile AS ({_null_profile(_SILVER_COLUMNS, 'silver')}),
gate AS (
  SELECT r.column_name, p.null_rate, r.max_null_rate,
         r.max_null_rate IS NULL OR coalesce(p.null_rate <= r.max_null_rate, false) AS passed
  FROM column_rules r LEFT JOIN profile p ON r.column_name = p.column_name)"""

QUALITY_GATE_SQL = f"{_WITH_SILVER},\n{_GATE_CTE}\nSELECT * FROM gate"

QUALITY_GATED_REFRESH_SQL = f"""{_WITH_SILVER},
{_GATE_CTE}
SELECT bool_and(passed) AS promoted,
       coalesce(list(column_name ORDER BY column_name) FILTER (WHERE NOT passed), []) AS failed_columns
FROM gate"""


def _bounded(c: str) -> str:
    lo = f"(SELECT min_value FROM column_rules WHERE column_name = {_q(c)})"
    hi = f"(SELECT max_value FROM column_rules WHERE column_name = {_q(c)})"
    return (f"CASE WHEN {c} < coalesce({lo}, {c}) OR {c} > coalesce({hi}, {c}) THEN NULL "
            f"ELSE {c} END AS {c}")


_NULLIFIED_CTE = "nullified AS (SELECT " + ", ".join(
    _bounded(c) if c in BOUNDED_COLUMNS else c for c in _SILVER_COLUMNS) + " FROM silver)"

NULLIFY_OUTLIERS_SQL = f"{_WITH_SILVER},\n{_NULLIFIED_CTE}\nSELECT * FROM nullified"

GOLD_PRICE_WITHOUT_OUTLIERS_SQL = (f"{_WITH_SILVER},\n{_NULLIFIED_CTE}\n"
                                   f"{_GOLD_PRICE_BODY.format(src='nullified')}")

OUTLIER_COUNTS_SQL = f"{_WITH_SILVER}\n" + "\nUNION ALL\n".join(
    f"""SELECT {_q(c)} AS column_name, CAST(count(s.{c}) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE s.{c} < r.min_value) AS BIGINT) AS below,
       CAST(count(*) FILTER (WHERE s.{c} > r.max_value) AS BIGINT) AS above
FROM silver s, (SELECT * FROM column_rules WHERE column_name = {_q(c)}) r""" for c in BOUNDED_COLUMNS)

_GOLD_COUNTS = "\nUNION ALL\n".join([
    f"SELECT {_q(GOLD_TABLES[0])} AS layer, CAST(count(*) AS BIGINT) AS rows FROM gp",
    f"SELECT {_q(GOLD_TABLES[1])}, CAST(count(*) AS BIGINT) FROM ga",
    f"SELECT {_q(GOLD_TABLES[2])}, CAST(count(*) AS BIGINT) FROM ({_GOLD_REVIEWS_BODY})",
    f"SELECT {_q(GOLD_TABLES[3])}, CAST(count(*) AS BIGINT) FROM ranking",
])

GOLD_ROW_COUNTS_SQL = f"{_WITH_SILVER},\n{RANKING_CTE}\n{_GOLD_COUNTS}"

LAYER_ROW_COUNTS_SQL = f"""{_WITH_SILVER},
{RANKING_CTE}
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS rows FROM scan
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver
UNION ALL {_GOLD_COUNTS}"""

GOLD_SCHEMAS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({_q(t)}, {i}, {_q(f.name)}, {_q(f.dataType.simpleString())})"
    for t in GOLD_TABLES for i, f in enumerate(GOLD_SCHEMAS[t].fields, start=1)
) + ") AS s(table_name, position, column_name, data_type)"

REQUIRED_COLUMNS_CHECK_SQL = """SELECT column_name, column_name IN (
    SELECT name FROM pragma_table_info('listings_raw')) AS present
FROM (VALUES """ + ", ".join(f"({_q(c)})" for c in REQUIRED_COLUMNS) + ") AS r(column_name)"

HOST_CONCENTRATION_SQL = f"""{_WITH_SCAN},
per_host AS (SELECT neighbourhood, host_id, count(*) AS n FROM scan GROUP BY neighbourhood, host_id)
SELECT neighbourhood, CAST(sum(n) AS BIGINT) AS listings, CAST(count(host_id) AS BIGINT) AS hosts,
       CAST(max(n) FILTER (WHERE host_id IS NOT NULL) AS BIGINT) AS top_host_listings,
       max(n) FILTER (WHERE host_id IS NOT NULL) / sum(n) AS top_host_share
FROM per_host GROUP BY neighbourhood"""

SCRAPE_FRESHNESS_SQL = f"""{_WITH_SCAN},
days AS (SELECT src_file, {_date("last_scraped")} AS day FROM scan),
latest AS (SELECT src_file, max(day) AS latest_scrape FROM days GROUP BY src_file)
SELECT d.src_file, CAST(count(*) AS BIGINT) AS records, l.latest_scrape,
       CAST(count(*) FILTER (WHERE d.day < l.latest_scrape - INTERVAL 3 DAY) AS BIGINT) AS late_records,
       count(*) FILTER (WHERE d.day < l.latest_scrape - INTERVAL 3 DAY) / count(*) AS late_share
FROM days d JOIN latest l ON d.src_file = l.src_file GROUP BY d.src_file, l.latest_scrape"""

GOLD_PRICE_TREND_SQL = f"""{_WITH_SILVER}
SELECT neighbourhood, CAST(date_trunc('month', last_review) AS DATE) AS review_month,
       CAST(count(*) AS BIGINT) AS listings_count, avg(price) AS avg_price, quantile_cont(price, 0.5) AS p50_price
FROM silver WHERE price IS NOT NULL GROUP BY ALL"""

GOLD_REFRESH_DIFF_SQL = f"""WITH previous AS (
  WITH {scan_cte("listings_sample")},
  {silver_ctes()}
  {_GOLD_PRICE_BODY.format(src="silver")}),
current AS (
  WITH {scan_cte()},
  {silver_ctes()}
  {_GOLD_PRICE_BODY.format(src="silver")})
SELECT coalesce(p.neighbourhood, c.neighbourhood) AS neighbourhood,
       coalesce(p.room_type_simulated, c.room_type_simulated) AS room_type_simulated,
       CASE WHEN p.listings_count IS NULL THEN 'added' WHEN c.listings_count IS NULL THEN 'removed' ELSE 'kept' END AS change,
       p.listings_count AS previous_count, c.listings_count AS current_count,
       p.p50_price AS previous_p50_price, c.p50_price AS current_p50_price,
       CASE WHEN p.p50_price <> 0 THEN c.p50_price / p.p50_price END AS p50_ratio
FROM previous p FULL JOIN current c ON p.neighbourhood IS NOT DISTINCT FROM c.neighbourhood
                                   AND p.room_type_simulated = c.room_type_simulated"""

_LOCAL_DATE = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})([ T][0-9:.]+)?$'"
_LOCAL_PARTS = ", '-', ".join(f"regexp_extract({_strip('last_review')}, {_LOCAL_DATE}, {n})" for n in (3, 2, 1))
SILVER_WITH_LOCAL_DATES_SQL = SILVER_LISTINGS_SQL.replace(
    f"{_date('last_review')} AS last_review", f"coalesce({_date('last_review')}, try_cast(concat({_LOCAL_PARTS}) AS DATE)) AS last_review")

_CURRENT_CTE = f"""dated AS (
  SELECT s.*, n.id AS source_id, {_date("last_scraped")} AS last_scraped, n.number_of_reviews_ltm, i.room_type_clean
  FROM silver s JOIN numbered n ON s.id = n._rid JOIN imputed i ON s.id = i.id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, CASE WHEN source_id IS NULL THEN id END
                               ORDER BY last_scraped DESC NULLS LAST, id DESC) AS place,
         count(*) OVER (PARTITION BY source_id, CASE WHEN source_id IS NULL THEN id END) AS records FROM dated)"""
CURRENT_LISTINGS_SQL = f"""{_WITH_SILVER},
{_CURRENT_CTE}
SELECT source_id, last_scraped, records, {", ".join(_SILVER_COLUMNS)} FROM ranked WHERE place = 1"""

LISTING_HISTORY_SQL = f"""{_WITH_SILVER},
{_CURRENT_CTE},
days AS (SELECT * FROM dated WHERE source_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY source_id, last_scraped ORDER BY id DESC) = 1),
before AS (SELECT *, lag(struct_pack(a := price, b := minimum_nights, c := room_type_clean)) OVER w AS old
           FROM days WINDOW w AS (PARTITION BY source_id ORDER BY last_scraped NULLS FIRST)),
changed AS (SELECT * FROM before WHERE old IS NULL OR old IS DISTINCT FROM struct_pack(a := price, b := minimum_nights, c := room_type_clean))
SELECT source_id, last_scraped AS valid_from,
       lead(last_scraped) OVER (PARTITION BY source_id ORDER BY last_scraped NULLS FIRST) AS valid_to,
       price, minimum_nights, room_type_clean FROM changed"""

PROVEN_INCOME_SQL = f"""{_WITH_SILVER},
{_CURRENT_CTE},
counted AS (SELECT *, {_long("number_of_reviews_ltm")} AS reviews FROM ranked WHERE place = 1),
earned AS (SELECT *, price * least(365.0, CAST(reviews AS DOUBLE) * greatest(coalesce(minimum_nights, 1), 1)) AS income
           FROM counted WHERE price >= 0 AND reviews >= 0)
SELECT neighbourhood, room_type_simulated, CAST(count(*) AS BIGINT) AS listings_count, avg(income) AS avg_income,
       quantile_cont(income, 0.5) AS p50_income, quantile_cont(income, 0.9) AS p90_income
FROM earned GROUP BY ALL"""


NEARBY_PRICE_COMPARISON_SQL = f"""{_WITH_SILVER},
{_CURRENT_CTE},
located AS (SELECT * FROM ranked WHERE place = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.id, b.id AS other, b.price,
         CAST(round(200 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))) AS BIGINT) AS cm
  FROM located a JOIN located b ON a.room_type_simulated = b.room_type_simulated AND a.id <> b.id AND b.price IS NOT NULL),
nearest AS (
  SELECT id, unnest(min(struct_pack(cm := cm, other := other, price := price), 10)) AS near FROM pairs GROUP BY id),
medians AS (
  SELECT id, CAST(count(*) AS BIGINT) AS comparables, quantile_cont(near.price, 0.5) AS p50_nearby_price, max(near.cm) / 100 AS farthest_m
  FROM nearest GROUP BY id)
SELECT l.id, neighbourhood, room_type_simulated, price, coalesce(comparables, 0) AS comparables, p50_nearby_price, farthest_m,
       CASE WHEN p50_nearby_price <> 0 THEN price / p50_nearby_price END AS price_ratio
FROM located l LEFT JOIN medians m ON l.id = m.id"""


def _audit(c: str) -> str:
    if c == "room_type":
        value, reason = "i.room_type_simulated", "CASE WHEN i.imputed THEN 'imputed' END"
    else:
        value = "CAST(NULL AS VARCHAR)"
        reason = f"CASE WHEN r.{c} IN ({_TOKENS}) THEN 'null_token' WHEN r.{c} IS NOT NULL AND i.{c} IS NULL THEN 'unparseable' END"
    return (f"SELECT i.id, {_q(c)} AS column_name, r.src_file, r.src_line, r.{c} AS raw_value, {value} AS silver_value, {reason} AS reason "
            "FROM raw r JOIN imputed i ON r._rid = i.id")


SILVER_AUDIT_TRAIL_SQL = f"""{_WITH_SILVER},
raw AS (SELECT *, row_number() OVER (ORDER BY src_file, src_line) AS _rid FROM listings_raw),
trail AS ({" UNION ALL ".join(_audit(c) for c in ("neighbourhood", "room_type", *PARSED_COLUMNS))})
SELECT * FROM trail WHERE reason IS NOT NULL"""

NEIGHBOURHOOD_PROFILE_SQL = f"""{_WITH_SILVER.replace("silver AS (", "spelled AS (")},
spellings AS (SELECT neighbourhood, {_FOLD} AS folded, count(*) AS n FROM spelled WHERE neighbourhood IS NOT NULL GROUP BY ALL),
names AS (SELECT folded, first(neighbourhood ORDER BY n DESC, neighbourhood) AS name FROM spellings GROUP BY folded),
silver AS (SELECT s.* REPLACE (names.name AS neighbourhood)
           FROM spelled s LEFT JOIN names ON names.folded = {_FOLD.replace("neighbourhood", "s.neighbourhood")}),
{RANKING_CTE},
best AS (SELECT neighbourhood, first(room_type_simulated ORDER BY cost_benefit_score, room_type_simulated) AS best_room_type,
                min(cost_benefit_score) AS best_score FROM ranking WHERE cost_benefit_score IS NOT NULL GROUP BY neighbourhood)
SELECT s.neighbourhood, CAST(count(*) AS BIGINT) AS listings_count, quantile_cont(price, 0.5) AS p50_price,
       quantile_cont(CAST(availability_365 AS DOUBLE), 0.5) AS p50_availability_365, avg(reviews_per_month) AS avg_reviews_per_month,
       any_value(b.best_room_type) AS best_room_type, any_value(b.best_score) AS best_score
FROM silver s LEFT JOIN best b ON s.neighbourhood IS NOT DISTINCT FROM b.neighbourhood GROUP BY s.neighbourhood"""

SILVER_VALUE_PROFILE_SQL = f"{_WITH_SILVER}\n" + "\nUNION ALL\n".join(
    f"""SELECT {_q(c)} AS column_name, CAST(count(x) AS BIGINT) AS present, CAST(count(DISTINCT x) AS BIGINT) AS distinct_values,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, quantile_cont(x, 0.01) AS p01,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.99) AS p99 FROM (SELECT CAST({c} AS DOUBLE) AS x FROM silver)""" for c in BOUNDED_COLUMNS)
