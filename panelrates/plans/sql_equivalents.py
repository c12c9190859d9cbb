"""The analysis results stated in SQL, as an independent statement of what each query returns.

Each constant is one self-contained query in the DuckDB dialect over three
views named ``threat_counts``, ``country_codes`` and ``country_indicators``.
The test suite runs them with DuckDB and compares the rows with the
DataFrame plans, so the plans are checked against a second engine with its
own NULL handling.  ``SQL_BY_QUERY`` maps query names to these statements.

Conventions: strict sums are ``CASE WHEN count(x) = count(*) THEN
coalesce(sum(x), 0) END``; joins that match NULL to NULL use ``IS NOT
DISTINCT FROM``; integer sums are cast back to BIGINT.
"""

from __future__ import annotations

_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _strict(x: str) -> str:
    return f"CASE WHEN count({x}) = count(*) THEN coalesce(sum({x}), 0) END"


def _parsed(x: str) -> str:
    t = f"replace({x}, ',', '.')"
    return f"CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST(regexp_extract({t}, '{_NUMBER}', 1) AS DOUBLE) END"


_SERIES = """CASE series
      WHEN 'Threatened taxa: Vertebrates (count)' THEN 'Vertebrates'
      WHEN 'Threatened taxa: Invertebrates (count)' THEN 'Invertebrates'
      WHEN 'Threatened taxa: Plants (count)' THEN 'Plants'
      WHEN 'Threatened taxa: Total (count)' THEN 'Total' END"""

_INDICATOR = """CASE series_name
      WHEN 'Population, all persons' THEN 'population'
      WHEN 'Area, land and water (km2)' THEN 'area'
      WHEN 'Persons per km2 of land' THEN 'density' END"""

# Common table expressions: observations, parsed indicators, dimension, panel
# and denominators.
PANEL_CTES = f"""
obs AS (
  SELECT iso_country AS entity_id, country AS entity, year, {_SERIES} AS series, value
  FROM threat_counts),
ind AS (
  SELECT country_name, country_code, series_name, yr2020,
    {_INDICATOR} AS indicator,
    {_parsed('yr2020')} AS value
  FROM country_indicators),
wide AS (
  SELECT country_name, country_code,
    max(value) FILTER (WHERE indicator = 'population') AS population,
    max(value) FILTER (WHERE indicator = 'area') AS area,
    max(value) FILTER (WHERE indicator = 'density') AS density
  FROM (SELECT DISTINCT country_name, country_code, indicator, value FROM ind
        WHERE country_code IN (SELECT code FROM country_codes))
  GROUP BY country_name, country_code),
dim AS (
  SELECT coalesce(w.country_name, c.name) AS name, coalesce(w.country_code, c.code) AS code,
    w.population, w.area, w.density, c.region, c.m49_code AS entity_id
  FROM wide w FULL JOIN country_codes c
    ON w.country_name IS NOT DISTINCT FROM c.name AND w.country_code IS NOT DISTINCT FROM c.code),
joined AS (
  SELECT o.entity_id, o.entity, o.year, o.series, o.value,
    d.name, d.code, d.population, d.area, d.density, d.region
  FROM obs o LEFT JOIN dim d ON o.entity_id IS NOT DISTINCT FROM d.entity_id),
panel AS (
  SELECT * FROM joined
  WHERE population IS NOT NULL AND NOT coalesce(contains(series, 'Total'), false)),
ent AS (SELECT DISTINCT region, entity, population, area FROM panel),
regden AS (
  SELECT region, {_strict('population')} AS population, {_strict('area')} AS area
  FROM ent GROUP BY region),
world AS (
  SELECT {_strict('population')} AS population, {_strict('area')} AS area FROM ent),
region_rate AS (
  SELECT t.year, t.region, t.total, r.population, r.area,
    1e5 * t.total / NULLIF(r.area, 0) AS rate
  FROM (SELECT year, region, CAST({_strict('value')} AS BIGINT) AS total
        FROM panel GROUP BY year, region) t
  LEFT JOIN regden r ON t.region IS NOT DISTINCT FROM r.region),
region_series_rate AS (
  SELECT t.year, t.series, t.region, t.total, r.population, r.area,
    1e5 * t.total / NULLIF(r.area, 0) AS rate
  FROM (SELECT year, series, region, CAST({_strict('value')} AS BIGINT) AS total
        FROM panel WHERE region IN ('Boreal') GROUP BY year, series, region) t
  LEFT JOIN regden r ON t.region IS NOT DISTINCT FROM r.region),
region_entity_rate AS (
  SELECT t.entity, t.year, t.series, t.total, e.region, e.population, e.area,
    1e5 * t.total / NULLIF(e.area, 0) AS rate
  FROM (SELECT entity, year, series, CAST({_strict('value')} AS BIGINT) AS total
        FROM panel WHERE region IN ('Boreal') GROUP BY entity, year, series) t
  LEFT JOIN ent e ON t.entity IS NOT DISTINCT FROM e.entity),
cohort_rate AS (
  SELECT t.entity, t.year, t.series, t.total, e.region, e.population, e.area,
    1e5 * t.total / NULLIF(e.area, 0) AS rate
  FROM (SELECT entity, year, series, CAST({_strict('value')} AS BIGINT) AS total
        FROM panel WHERE entity_id IN (7, 1000, 1001, 1002, 1003, 1004) GROUP BY entity, year, series) t
  LEFT JOIN ent e ON t.entity IS NOT DISTINCT FROM e.entity)
"""


def _with(body: str) -> str:
    return f"WITH {PANEL_CTES.strip()}\n{body.strip()}\n"


CLEAN_OBSERVATIONS_SQL = _with("SELECT * FROM obs")
BUILD_DIMENSION_SQL = _with("SELECT name, code, population, area, density, region, entity_id FROM dim")
ENRICH_PANEL_SQL = _with("SELECT * FROM panel")
ENTITY_DENOMINATORS_SQL = _with("SELECT * FROM ent")
REGION_DENOMINATORS_SQL = _with("SELECT * FROM regden")
WORLD_SUMMARY_SQL = _with(
    f"""
SELECT p.year, p.series, CAST({_strict('p.value')} AS BIGINT) AS value,
  any_value(w.population) AS population, any_value(w.area) AS area
FROM panel p CROSS JOIN world w GROUP BY p.year, p.series"""
)
REGION_SUMMARY_SQL = _with(
    f"""
SELECT t.year, t.series, coalesce(t.region, r.region) AS region, t.value, r.population, r.area
FROM (SELECT year, series, region, CAST({_strict('value')} AS BIGINT) AS value
      FROM panel GROUP BY year, series, region) t
FULL JOIN regden r ON t.region IS NOT DISTINCT FROM r.region"""
)
REGION_RATE_SQL = _with("SELECT * FROM region_rate")
REGION_RATE_SELECTED_SQL = _with(
    "SELECT * FROM region_rate WHERE region IN ('Austral', 'Centra', 'Orient')"
)
REGION_SERIES_RATE_SQL = _with("SELECT * FROM region_series_rate")
REGION_ENTITY_RATE_SQL = _with("SELECT * FROM region_entity_rate")
ENTITY_RATE_ALL_SQL = _with(
    f"""
SELECT t.entity, t.year, t.series, t.total, e.region, e.population, e.area,
  1e5 * t.total / NULLIF(e.area, 0) AS rate
FROM (SELECT entity, year, series, CAST({_strict('value')} AS BIGINT) AS total
      FROM panel GROUP BY entity, year, series) t
LEFT JOIN ent e ON t.entity IS NOT DISTINCT FROM e.entity"""
)
REGION_RATE_TREND_SQL = _with(
    """
SELECT year, region, total, rate,
  lag(year) OVER w AS prev_year, lag(total) OVER w AS prev_total, lag(rate) OVER w AS prev_rate,
  total - lag(total) OVER w AS change_total, rate - lag(rate) OVER w AS change_rate
FROM region_rate
WINDOW w AS (PARTITION BY region ORDER BY year)"""
)
SERIES_SHARE_BY_REGION_SQL = _with(
    f"""
SELECT year, region, series, value, region_total,
  CAST(value AS DOUBLE) / NULLIF(CAST(region_total AS DOUBLE), 0) AS share
FROM (
  SELECT year, region, series, value,
    CAST(CASE WHEN count(value) OVER w = count(*) OVER w THEN coalesce(sum(value) OVER w, 0) END AS BIGINT)
      AS region_total
  FROM (SELECT year, series, region, CAST({_strict('value')} AS BIGINT) AS value
        FROM panel GROUP BY year, series, region)
  WINDOW w AS (PARTITION BY year, region))"""
)
TOP_ENTITIES_BY_RATE_SQL = _with(
    f"""
SELECT region, year, series, rank, entity, total, rate, population, area
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, year, series
    ORDER BY rate DESC, entity ASC NULLS LAST, area ASC NULLS LAST, population ASC NULLS LAST) AS INTEGER) AS rank
  FROM (
    SELECT t.entity, t.year, t.series, t.total, e.region, e.population, e.area,
      1e5 * t.total / NULLIF(e.area, 0) AS rate
    FROM (SELECT entity, year, series, CAST({_strict('value')} AS BIGINT) AS total
          FROM panel GROUP BY entity, year, series) t
    LEFT JOIN ent e ON t.entity IS NOT DISTINCT FROM e.entity)
  WHERE rate IS NOT NULL)
WHERE rank <= 5"""
)
ENTITY_RATE_RANK_SQL = _with(
    f"""
SELECT region, year, series, row_number() OVER (PARTITION BY region, year, series
    ORDER BY rate DESC NULLS LAST, entity ASC NULLS LAST, area ASC NULLS LAST, population ASC NULLS LAST) AS rank,
  entity, total, rate, population, area
FROM (
  SELECT t.entity, t.year, t.series, t.total, e.region, e.population, e.area,
    1e5 * t.total / NULLIF(e.area, 0) AS rate
  FROM (SELECT entity, year, series, CAST({_strict('value')} AS BIGINT) AS total
        FROM panel GROUP BY entity, year, series) t
  LEFT JOIN ent e ON t.entity IS NOT DISTINCT FROM e.entity)"""
)
REAGGREGATE_SQL = _with(
    f"SELECT year, region, CAST({_strict('value')} AS BIGINT) AS total FROM panel GROUP BY year, region"
)
COHORT_MEMBERS_SQL = _with(
    "SELECT DISTINCT entity FROM panel WHERE entity_id IN (7, 1000, 1001, 1002, 1003, 1004)"
)
COHORT_RATE_SQL = _with("SELECT * FROM cohort_rate")
COHORT_SERIES_RATE_SQL = _with(
    """
SELECT p.pattern, c.* FROM cohort_rate c
JOIN (VALUES ('Vertebrates'), ('Inverteb'), ('Plant')) p(pattern) ON contains(c.series, p.pattern)"""
)
FIND_ENTITY_SQL = _with("SELECT * FROM ent WHERE contains(lower(entity), 'velor')")
ENTITIES_NEAR_SIZE_SQL = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY area ASC NULLS LAST, entity ASC NULLS LAST,
  region ASC NULLS LAST, population ASC NULLS LAST) AS INTEGER) AS pos, region, entity, population, area
FROM ent WHERE area > 95000 AND area < 105000"""
)
SORT_ASCENDING_SQL = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY area ASC NULLS LAST, entity ASC NULLS LAST,
  region ASC NULLS LAST, population ASC NULLS LAST) AS INTEGER) AS pos, region, entity, population, area
FROM ent"""
)
FREQUENCY_TABLE_SQL = _with(
    """
SELECT 'before' AS stage, series, count(*) AS n FROM obs WHERE series IS NOT NULL GROUP BY series
UNION ALL
SELECT 'after' AS stage, series, count(*) AS n FROM panel WHERE series IS NOT NULL GROUP BY series"""
)
CLIP_DOMAIN_SQL = _with(
    """
SELECT year, region, rate, year IN (2004, 2010, 2015, 2020) AS tick
FROM region_rate WHERE year BETWEEN 2004 AND 2022"""
)
END_LABELS_SQL = _with(
    """
SELECT year, region, rate, region AS label FROM region_rate
WHERE year = (SELECT CASE WHEN count(year) = count(*) THEN max(year) END FROM region_rate)"""
)
_COLOUR = """CASE region WHEN 'Austral' THEN '#2E86AB' WHEN 'Boreal' THEN '#D1495B'
  WHEN 'Centra' THEN '#EDAE49' WHEN 'Orient' THEN '#66A182' WHEN 'Pelagia' THEN '#5B3E96'
  ELSE '#7F7F7F' END"""
CATEGORY_COLOURS_SQL = _with(f"SELECT year, region, rate, {_COLOUR} AS colour FROM region_rate")
DODGED_BARS_SQL = _with(
    """
SELECT year, series, rate,
  year + 0.9 * ((row_number() OVER (PARTITION BY year ORDER BY series ASC NULLS LAST) - 0.5)
    / count(*) OVER (PARTITION BY year) - 0.5) AS x,
  0.9 / count(*) OVER (PARTITION BY year) AS bar_width
FROM region_series_rate"""
)
FACET_PANELS_SQL = _with(
    """
SELECT r.entity, r.year, r.series, r.rate, p.panel,
  min(r.year) OVER () AS x_min, max(r.year) OVER () AS x_max,
  min(r.rate) OVER () AS y_min, max(r.rate) OVER () AS y_max
FROM region_entity_rate r
LEFT JOIN (SELECT series, CAST(dense_rank() OVER (ORDER BY series ASC NULLS LAST) AS INTEGER) AS panel
           FROM (SELECT DISTINCT series FROM region_entity_rate)) p
  ON r.series IS NOT DISTINCT FROM p.series"""
)
CHART_REGION_RATE_SQL = _with(
    f"""
SELECT year, region, rate, {_COLOUR} AS colour, year IN (2004, 2010, 2015, 2020) AS tick,
  CASE WHEN year = (SELECT CASE WHEN count(year) = count(*) THEN max(year) END FROM region_rate)
       THEN region END AS end_label,
  'Threatened taxa / 100000 km2' AS unit
FROM region_rate WHERE year BETWEEN 2004 AND 2022"""
)
CHART_REGION_SERIES_BARS_SQL = DODGED_BARS_SQL
CHART_COHORT_HIGHLIGHT_SQL = _with(
    """
SELECT c.entity, c.year, c.series, c.rate, p.panel,
  CASE WHEN c.entity = 'Veloria Magna' THEN '#B03A2E' ELSE '#B0B0B0' END AS colour,
  c.year IN (2004, 2010, 2015, 2020) AS tick,
  'Threatened taxa / 100000 km2' AS unit
FROM cohort_rate c
LEFT JOIN (SELECT series, CAST(dense_rank() OVER (ORDER BY series ASC NULLS LAST) AS INTEGER) AS panel
           FROM (SELECT DISTINCT series FROM cohort_rate WHERE year BETWEEN 2004 AND 2022)) p
  ON c.series IS NOT DISTINCT FROM p.series
WHERE c.year BETWEEN 2004 AND 2022"""
)
JOIN_SEMI_SQL = "SELECT * FROM country_indicators WHERE country_code IN (SELECT code FROM country_codes)"
JOIN_NATURAL_FULL_SQL = """
SELECT coalesce(l.country_name, c.name) AS name, coalesce(l.country_code, c.code) AS code,
  c.region, c.m49_code, coalesce(l.present, false) AS in_extract
FROM (SELECT DISTINCT country_name, country_code, true AS present FROM country_indicators
      WHERE country_code IN (SELECT code FROM country_codes)) l
FULL JOIN country_codes c
  ON l.country_name IS NOT DISTINCT FROM c.name AND l.country_code IS NOT DISTINCT FROM c.code
"""
JOIN_LEFT_MAPPED_SQL = """
SELECT t.*, c.name, c.code, c.region, c.alt_name
FROM threat_counts t LEFT JOIN country_codes c ON t.iso_country IS NOT DISTINCT FROM c.m49_code
"""
JOIN_FULL_SQL = _with(
    f"""
SELECT t.year, coalesce(t.region, r.region) AS region, t.total, r.population, r.area
FROM (SELECT year, region, CAST({_strict('value')} AS BIGINT) AS total FROM panel GROUP BY year, region) t
FULL JOIN regden r ON t.region IS NOT DISTINCT FROM r.region"""
)
SCALED_RATE_SQL = _with(
    f"""
SELECT t.year, coalesce(t.region, r.region) AS region, t.total, r.area,
  1e5 * t.total / NULLIF(r.area, 0) AS rate
FROM (SELECT year, region, CAST({_strict('value')} AS BIGINT) AS total FROM panel GROUP BY year, region) t
FULL JOIN regden r ON t.region IS NOT DISTINCT FROM r.region"""
)
JOIN_LEFT_SQL = _with(
    f"""
SELECT t.entity, t.year, t.total, e.region, e.population, e.area
FROM (SELECT entity, year, CAST({_strict('value')} AS BIGINT) AS total FROM panel GROUP BY entity, year) t
LEFT JOIN ent e ON t.entity IS NOT DISTINCT FROM e.entity"""
)
ATTACH_TOTALS_SQL = _with(
    """
SELECT r.region, r.population, r.area, w.population AS world_population, w.area AS world_area
FROM regden r CROSS JOIN world w"""
)
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM threat_counts"
DISTINCT_PROJECTION_SQL = "SELECT DISTINCT iso_country, country FROM threat_counts"
GROUP_SUM_SQL = f"""
SELECT iso_country, year, series, CAST({_strict('value')} AS BIGINT) AS value, count(*) AS n_rows
FROM threat_counts GROUP BY iso_country, year, series
"""
GROUP_SUM_MULTI_SQL = _with(
    f"""
SELECT region, {_strict('population')} AS population, {_strict('area')} AS area, {_strict('density')} AS density
FROM dim GROUP BY region"""
)
SELECT_COLUMNS_SQL = "SELECT country_name, country_code, series_name, yr2020 FROM country_indicators"
DROP_COLUMNS_SQL = (
    "SELECT country_name, country_code, series_code, yr2019, yr2020, yr2021 FROM country_indicators"
)
DERIVE_COLUMNS_SQL = _with("SELECT country_name, country_code, series_name, yr2020, indicator, value FROM ind")
FILTER_IN_SQL = "SELECT * FROM threat_counts WHERE iso_country IN (7, 1000, 1001, 1002, 1003, 1004)"
FILTER_NOT_NULL_SQL = "SELECT * FROM threat_counts WHERE value IS NOT NULL"
FILTER_REGEX_EXCLUDE_SQL = "SELECT * FROM threat_counts WHERE NOT coalesce(contains(series, 'Total'), false)"
FILTER_REGEX_SQL = "SELECT * FROM threat_counts WHERE contains(series, 'Vertebrates')"
FILTER_REGEX_LOWER_SQL = "SELECT * FROM threat_counts WHERE contains(lower(country), 'velor')"
FILTER_BAND_SQL = _with(
    "SELECT name, code, population, area, density, region, entity_id FROM dim WHERE area > 95000 AND area < 105000"
)
FILTER_LATEST_SQL = """
SELECT * FROM threat_counts
WHERE year = (SELECT CASE WHEN count(year) = count(*) THEN max(year) END FROM threat_counts)
"""
PARSE_NUMBER_SQL = f"SELECT yr2020, {_parsed('yr2020')} AS value FROM country_indicators"
LOWERCASE_SQL = "SELECT country, lower(country) AS country_lower FROM (SELECT DISTINCT country FROM threat_counts)"
MATCHING_VALUES_SQL = "SELECT yr2020 FROM country_indicators WHERE contains(yr2020, ',')"
GLOBAL_SUM_SQL = f"""
SELECT CAST({_strict('value')} AS BIGINT) AS strict_sum, CAST(coalesce(sum(value), 0) AS BIGINT) AS skip_sum,
  count(*) - count(value) AS n_null
FROM threat_counts
"""
GLOBAL_MAX_SQL = """
SELECT CASE WHEN count(year) = count(*) THEN max(year) END AS max_year,
  CASE WHEN count(loaded_at) = count(*) THEN max(loaded_at) END AS max_loaded_at
FROM threat_counts
"""
PIVOT_WIDE_SQL = _with("SELECT country_name, country_code, population, area, density FROM wide")
DISTINCT_VALUES_SQL = "SELECT DISTINCT series FROM threat_counts"
RECODE_SQL = f"SELECT series, {_SERIES} AS series_short FROM threat_counts"
TRANSLATE_CHARS_SQL = "SELECT yr2020, replace(yr2020, ',', '.') AS yr2020_dot FROM country_indicators"
RENAME_POSITIONAL_SQL = """
SELECT iso_country AS entity_id, country AS entity, year, series, value, footnotes AS notes, source, loaded_at
FROM threat_counts
"""
SELECT_RANGE_SQL = "SELECT iso_country, country, year, series, value FROM threat_counts"
PANEL_REJECTS_SQL = _with(
    """
SELECT entity_id, entity, year, series, value,
  CASE WHEN coalesce(contains(series, 'Total'), false) THEN 'total_series' ELSE 'no_population' END AS reason
FROM joined
WHERE population IS NULL OR coalesce(contains(series, 'Total'), false)"""
)
_USED = "('Population, all persons', 'Area, land and water (km2)', 'Persons per km2 of land')"
_STANDARD = (
    "('Threatened taxa: Vertebrates (count)', 'Threatened taxa: Invertebrates (count)', "
    "'Threatened taxa: Plants (count)', 'Threatened taxa: Total (count)')"
)
AUDIT_INPUTS_JOB_SQL = f"""
SELECT 'threat_counts' AS table_name, 'rows' AS "check", count(*) AS n FROM threat_counts
UNION ALL SELECT 'threat_counts', 'repeated_rows',
  (SELECT count(*) FROM threat_counts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM threat_counts))
UNION ALL SELECT 'threat_counts', 'unmapped_series',
  count(*) FILTER (WHERE series IS NULL OR series NOT IN {_STANDARD}) FROM threat_counts
UNION ALL SELECT 'threat_counts', 'null_value', count(*) FILTER (WHERE value IS NULL) FROM threat_counts
UNION ALL SELECT 'threat_counts', 'negative_value', count(*) FILTER (WHERE value < 0) FROM threat_counts
UNION ALL SELECT 'threat_counts', 'unknown_area',
  count(*) FILTER (WHERE iso_country NOT IN (SELECT m49_code FROM country_codes) OR iso_country IS NULL)
  FROM threat_counts
UNION ALL SELECT 'country_indicators', 'rows', count(*) FROM country_indicators
UNION ALL SELECT 'country_indicators', 'repeated_rows',
  (SELECT count(*) FROM country_indicators) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country_indicators))
UNION ALL SELECT 'country_indicators', 'unknown_code',
  count(*) FILTER (WHERE country_code IS NULL OR country_code NOT IN (SELECT code FROM country_codes))
  FROM country_indicators
UNION ALL SELECT 'country_indicators', 'bad_2020',
  count(*) FILTER (WHERE series_name IN {_USED} AND ({_parsed('yr2020')}) IS NULL) FROM country_indicators
UNION ALL SELECT 'country_indicators', 'conflicting_2020', count(*) FROM (
  SELECT country_name, country_code, series_name FROM (
    SELECT country_name, country_code, series_name, {_parsed('yr2020')} AS v
    FROM country_indicators WHERE series_name IN {_USED})
  WHERE v IS NOT NULL GROUP BY ALL HAVING count(DISTINCT v) > 1)
UNION ALL SELECT 'country_codes', 'rows', count(*) FROM country_codes
UNION ALL SELECT 'country_codes', 'repeated_code',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT code FROM country_codes)) FROM country_codes
"""

_POINTS = "list(struct_pack(year := year, rate := rate) ORDER BY year, rate NULLS LAST)"
LINE_SERIES_SQL = _with(f"SELECT region, {_POINTS} AS points FROM region_rate GROUP BY region")
CHART_REGION_SERIES_LINES_SQL = _with(
    f"""
SELECT series, {_POINTS} AS points, 'Threatened taxa / 100000 km2' AS unit
FROM region_series_rate WHERE year BETWEEN 2004 AND 2022 GROUP BY series"""
)


def _entity_lines(rates: str) -> str:
    return f"""
, rated AS ({rates}),
numbered AS (
  SELECT r.*, p.panel FROM rated r
  LEFT JOIN (SELECT series, CAST(dense_rank() OVER (ORDER BY series ASC NULLS LAST) AS INTEGER) AS panel
             FROM (SELECT DISTINCT series FROM rated)) p ON r.series IS NOT DISTINCT FROM p.series)
SELECT entity, series, region, panel, {_POINTS} AS points
FROM numbered GROUP BY entity, series, region, panel"""


def _with_more(extra: str) -> str:
    return f"WITH {PANEL_CTES.strip()}{extra}\n"


CHART_REGION_ENTITIES_SQL = _with_more(_entity_lines("SELECT * FROM region_entity_rate"))
CHART_COHORT_VERTEBRATES_SQL = _with_more(
    _entity_lines("SELECT * FROM cohort_rate WHERE contains(series, 'Vertebrates')")
)
CHART_COHORT_INVERTEBRATES_SQL = _with_more(
    _entity_lines("SELECT * FROM cohort_rate WHERE contains(series, 'Inverteb')")
)
CHART_COHORT_PLANTS_SQL = _with_more(_entity_lines("SELECT * FROM cohort_rate WHERE contains(series, 'Plant')"))


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS chart, (SELECT count(*) FROM ({sql.strip()})) AS n_rows"


RUN_ALL_CHARTS_SQL = "\nUNION ALL\n".join(
    _count_of(n, q)
    for n, q in [
        ("chart_region_rate", CHART_REGION_RATE_SQL),
        ("chart_region_series_lines", CHART_REGION_SERIES_LINES_SQL),
        ("chart_region_series_bars", CHART_REGION_SERIES_BARS_SQL),
        ("chart_cohort_highlight", CHART_COHORT_HIGHLIGHT_SQL),
        ("chart_cohort_vertebrates", CHART_COHORT_VERTEBRATES_SQL),
        ("chart_cohort_invertebrates", CHART_COHORT_INVERTEBRATES_SQL),
        ("chart_cohort_plants", CHART_COHORT_PLANTS_SQL),
    ]
)


def _profile_row(position: int, column: str, spark_type: str, as_text: str) -> str:
    return f"""SELECT {position} AS position, '{column}' AS "column", '{spark_type}' AS type,
  count(*) AS n_rows, count(*) - count({column}) AS n_null,
  {as_text.format(f"min({column})")} AS min_value, {as_text.format(f"max({column})")} AS max_value
FROM threat_counts"""


PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    _profile_row(i + 1, c, t, fmt)
    for i, (c, t, fmt) in enumerate(
        [
            ("iso_country", "bigint", "CAST({} AS VARCHAR)"),
            ("country", "string", "{}"),
            ("year", "int", "CAST({} AS VARCHAR)"),
            ("series", "string", "{}"),
            ("value", "bigint", "CAST({} AS VARCHAR)"),
            ("footnotes", "string", "{}"),
            ("source", "string", "{}"),
            ("loaded_at", "timestamp", "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"),
        ]
    )
)

REPORTING_AREAS_BY_REGION_SQL = _with(
    """
SELECT r.region, i.n_areas, r.n_names, r.n_names_without_area, r.area
FROM (SELECT region, count(*) AS n_names, count(*) FILTER (WHERE area IS NULL) AS n_names_without_area,
        CASE WHEN count(area) = count(*) THEN coalesce(sum(area), 0) END AS area
      FROM ent GROUP BY region) r
JOIN (SELECT region, count(DISTINCT entity_id) AS n_areas FROM panel GROUP BY region) i
  ON r.region IS NOT DISTINCT FROM i.region"""
)

AREA_MAP_SQL = f"""
WITH {PANEL_CTES},
yearly AS (SELECT entity_id, year, {_strict('value')} AS total FROM panel GROUP BY entity_id, year),
latest AS (SELECT * FROM yearly QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY year DESC) = 1)
SELECT c.m49_code, c.name, c.code, c.region, l.year, CAST(l.total AS BIGINT) AS total, w.area,
  1e5 * l.total / NULLIF(w.area, 0) AS rate
FROM country_codes c
LEFT JOIN wide w ON w.country_name = c.name AND w.country_code = c.code
LEFT JOIN latest l ON l.entity_id = c.m49_code"""

AREA_TRENDS_SQL = f"""
WITH {PANEL_CTES},
yearly AS (
  SELECT entity_id, series, year, 1e5 * {_strict('value')} / NULLIF(max(area), 0) AS rate
  FROM panel GROUP BY entity_id, series, year)
SELECT entity_id, series, count(rate) AS n_years,
  min(year) FILTER (WHERE rate IS NOT NULL) AS first_year, max(year) FILTER (WHERE rate IS NOT NULL) AS last_year,
  CASE WHEN count(rate) > 1 THEN regr_slope(rate, year) END AS slope
FROM yearly GROUP BY entity_id, series"""

LOST_AREAS_SQL = f"""
WITH {PANEL_CTES},
lost AS (
  SELECT iso_country AS entity_id, count(*) AS n_rows FROM threat_counts
  WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.entity_id = iso_country AND d.population IS NOT NULL)
  GROUP BY iso_country),
causes AS (
  SELECT l.entity_id, c.name, c.code, c.region, l.n_rows, CASE
    WHEN c.m49_code IS NULL THEN 'unlisted'
    WHEN NOT EXISTS (SELECT 1 FROM country_indicators i WHERE i.country_code = c.code) THEN 'not_in_extract'
    WHEN NOT EXISTS (SELECT 1 FROM country_indicators i WHERE i.country_code = c.code AND i.country_name = c.name) THEN 'name_differs'
    ELSE 'no_population' END AS reason
  FROM lost l LEFT JOIN country_codes c ON c.m49_code = l.entity_id)
SELECT entity_id, name, code, region, reason,
  CASE WHEN reason = 'name_differs'
    THEN (SELECT min(country_name) FROM country_indicators i WHERE i.country_code = causes.code) END AS extract_name,
  n_rows
FROM causes"""

PEER_COMPARISON_SQL = f"""
WITH {PANEL_CTES},
areas AS (
  SELECT entity_id, max(region) AS region, year, {_strict('value')} AS total, max(area) AS area
  FROM panel WHERE year = (SELECT max(year) FROM panel)
  GROUP BY entity_id, year HAVING count(value) = count(*) AND max(area) > 0)
SELECT a.entity_id, a.region, a.year, CAST(a.total AS BIGINT) AS total, a.area, 1e5 * a.total / a.area AS rate,
  count(p.entity_id) AS peers, 1e5 * sum(p.total) / sum(p.area) AS peer_rate
FROM areas a LEFT JOIN areas p ON p.entity_id <> a.entity_id
  AND 19 * CAST(a.area AS DECIMAL(24,8)) < 20 * CAST(p.area AS DECIMAL(24,8))
  AND 20 * CAST(p.area AS DECIMAL(24,8)) < 21 * CAST(a.area AS DECIMAL(24,8))
GROUP BY a.entity_id, a.region, a.year, a.total, a.area"""

RATE_VINTAGES_SQL = f"""
WITH {PANEL_CTES},
arrivals AS (
  SELECT year(t.loaded_at) AS arrived, t.country AS entity, t.year, t.value, d.region, d.population, d.area
  FROM threat_counts t JOIN dim d ON d.entity_id = t.iso_country
  WHERE d.population IS NOT NULL AND t.series IS DISTINCT FROM 'Threatened taxa: Total (count)'),
vintages AS (
  SELECT CAST(unnest(generate_series(min(year(loaded_at)), max(year(loaded_at)))) AS INTEGER) AS as_of FROM threat_counts),
known AS (SELECT * FROM vintages JOIN arrivals ON arrived <= as_of),
totals AS (SELECT as_of, year, region, {_strict('value')} AS total FROM known GROUP BY as_of, year, region),
measures AS (
  SELECT as_of, region, {_strict('population')} AS population, {_strict('area')} AS area
  FROM (SELECT DISTINCT as_of, region, entity, population, area FROM known) GROUP BY as_of, region)
SELECT t.as_of, t.year, t.region, CAST(t.total AS BIGINT) AS total, m.population, m.area,
  1e5 * t.total / NULLIF(m.area, 0) AS rate
FROM totals t JOIN measures m ON m.as_of = t.as_of AND m.region IS NOT DISTINCT FROM t.region"""


def _part(label: str) -> str:
    own = f"FILTER (WHERE series = '{label}')"
    return f"CAST(CASE WHEN count(*) {own} = count(value) {own} THEN sum(value) {own} END AS BIGINT)"


RECONCILE_TOTALS_SQL = f"""
WITH parts AS (
  SELECT iso_country AS entity_id, year, {_part('Vertebrates')} AS vertebrates, {_part('Invertebrates')} AS invertebrates,
    {_part('Plants')} AS plants, {_part('Total')} AS supplied_total
  FROM (SELECT DISTINCT * REPLACE ({_SERIES} AS series), series AS label FROM threat_counts)
  WHERE series IS NOT NULL
  GROUP BY iso_country, year)
SELECT *, vertebrates + invertebrates + plants AS computed_total,
  supplied_total - (vertebrates + invertebrates + plants) AS difference
FROM parts"""

CURRENT_COUNTS_SQL = """
WITH latest AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY iso_country, year, series, source) AS newest FROM threat_counts)
SELECT iso_country, year, series, source, max(value) FILTER (WHERE loaded_at = newest) AS value,
  newest AS loaded_at, count(*) AS deliveries
FROM latest GROUP BY iso_country, year, series, source, newest"""

_UNITS = f""",
units AS (
  SELECT region, entity_id, series, year, CAST({_strict('value')} AS BIGINT) AS total
  FROM panel GROUP BY region, entity_id, series, year)"""


def _cause(name: str, condition: str) -> str:
    own = f"FILTER (WHERE {condition})"
    return f"CASE WHEN count(*) {own} = count(change) {own} THEN coalesce(sum(change) {own}, 0) END::BIGINT AS {name}"


REGION_CHANGE_CAUSES_SQL = _with_more(
    f"""{_UNITS},
years AS (
  SELECT region, year, lag(year) OVER (PARTITION BY region ORDER BY year) AS previous_year
  FROM (SELECT DISTINCT region, year FROM panel)),
dated AS (SELECT y.*, y2.year AS at FROM years y, years y2
  WHERE y.region IS NOT DISTINCT FROM y2.region AND y2.year IN (y.year, y.previous_year) AND y.previous_year IS NOT NULL),
changes AS (
  SELECT d.year, d.region, d.previous_year, u.entity_id, u.series,
    bool_or(d.at = d.year) AS now, bool_or(d.at < d.year) AS earlier,
    {_strict('CASE WHEN d.at = d.year THEN u.total ELSE -u.total END')} AS change
  FROM dated d JOIN units u ON d.region IS NOT DISTINCT FROM u.region AND d.at = u.year
  GROUP BY ALL),
causes AS (
  SELECT year, region, previous_year, {_cause('continued', 'now AND earlier')},
    {_cause('started', 'NOT earlier')}, {_cause('stopped', 'NOT now')}
  FROM changes GROUP BY ALL)
SELECT year, region, previous_year, continued + started + stopped AS change, continued, started, stopped FROM causes"""
)

GAP_FILLED_RATES_SQL = _with_more(
    f"""{_UNITS},
known AS (SELECT * FROM units WHERE series IS NOT NULL AND total IS NOT NULL),
span AS (
  SELECT unnest(generate_series(min(year), max(year)))::INTEGER AS present FROM panel WHERE series IS NOT NULL),
near AS (
  SELECT k.region, k.entity_id, k.series, s.present,
    max(k.year) FILTER (WHERE k.year <= s.present) AS lo, arg_max(k.total, k.year) FILTER (WHERE k.year <= s.present) AS lo_total,
    min(k.year) FILTER (WHERE k.year >= s.present) AS hi, arg_min(k.total, k.year) FILTER (WHERE k.year >= s.present) AS hi_total
  FROM known k CROSS JOIN span s GROUP BY ALL),
numbers AS (
  SELECT *, CASE WHEN lo IS NULL THEN hi_total WHEN hi IS NULL OR lo = hi THEN lo_total
    ELSE lo_total + (hi_total - lo_total) * (present - lo)::DOUBLE / (hi - lo) END AS number
  FROM near)
SELECT n.present AS year, n.region, sum(number)::DOUBLE AS total,
  sum(CASE WHEN lo = hi THEN 0 ELSE number END)::DOUBLE AS filled, any_value(r.area) AS area,
  1e5 * sum(number) / NULLIF(any_value(r.area), 0) AS rate
FROM numbers n LEFT JOIN regden r ON n.region IS NOT DISTINCT FROM r.region
GROUP BY n.present, n.region"""
)

SILENT_AREAS_SQL = """
WITH breaks AS (
  SELECT iso_country, loaded_at AS silent_from,
    lead(loaded_at) OVER (PARTITION BY iso_country ORDER BY loaded_at) AS resumed_at
  FROM (SELECT DISTINCT iso_country, loaded_at FROM threat_counts))
SELECT iso_country, silent_from, resumed_at FROM breaks
WHERE coalesce(resumed_at, (SELECT max(loaded_at) FROM threat_counts)) - silent_from > INTERVAL 730 DAY"""

SQL_BY_QUERY: dict[str, str] = {
    "area_map_job": AREA_MAP_SQL,
    "area_trends_job": AREA_TRENDS_SQL,
    "lost_areas_job": LOST_AREAS_SQL,
    "peer_comparison_job": PEER_COMPARISON_SQL,
    "rate_vintages_job": RATE_VINTAGES_SQL,
    "reconcile_totals_job": RECONCILE_TOTALS_SQL,
    "reporting_areas_by_region": REPORTING_AREAS_BY_REGION_SQL,
    "clean_observations": CLEAN_OBSERVATIONS_SQL,
    "build_dimension": BUILD_DIMENSION_SQL,
    "enrich_panel": ENRICH_PANEL_SQL,
    "entity_denominators": ENTITY_DENOMINATORS_SQL,
    "region_denominators": REGION_DENOMINATORS_SQL,
    "world_summary": WORLD_SUMMARY_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "region_rate": REGION_RATE_SQL,
    "region_rate_selected": REGION_RATE_SELECTED_SQL,
    "region_series_rate": REGION_SERIES_RATE_SQL,
    "region_entity_rate": REGION_ENTITY_RATE_SQL,
    "entity_rate_all": ENTITY_RATE_ALL_SQL,
    "reaggregate": REAGGREGATE_SQL,
    "region_rate_trend": REGION_RATE_TREND_SQL,
    "series_share_by_region": SERIES_SHARE_BY_REGION_SQL,
    "top_entities_by_rate": TOP_ENTITIES_BY_RATE_SQL,
    "entity_rate_rank": ENTITY_RATE_RANK_SQL,
    "cohort_members": COHORT_MEMBERS_SQL,
    "cohort_rate": COHORT_RATE_SQL,
    "cohort_series_rate": COHORT_SERIES_RATE_SQL,
    "find_entity": FIND_ENTITY_SQL,
    "entities_near_size": ENTITIES_NEAR_SIZE_SQL,
    "sort_ascending": SORT_ASCENDING_SQL,
    "frequency_table": FREQUENCY_TABLE_SQL,
    "clip_domain": CLIP_DOMAIN_SQL,
    "end_labels": END_LABELS_SQL,
    "category_colours": CATEGORY_COLOURS_SQL,
    "dodged_bars": DODGED_BARS_SQL,
    "facet_panels": FACET_PANELS_SQL,
    "chart_region_rate": CHART_REGION_RATE_SQL,
    "chart_region_series_bars": CHART_REGION_SERIES_BARS_SQL,
    "chart_cohort_highlight": CHART_COHORT_HIGHLIGHT_SQL,
    "join_semi": JOIN_SEMI_SQL,
    "join_natural_full": JOIN_NATURAL_FULL_SQL,
    "join_left_mapped": JOIN_LEFT_MAPPED_SQL,
    "join_full": JOIN_FULL_SQL,
    "join_left": JOIN_LEFT_SQL,
    "attach_totals": ATTACH_TOTALS_SQL,
    "scaled_rate": SCALED_RATE_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "distinct_projection": DISTINCT_PROJECTION_SQL,
    "group_sum": GROUP_SUM_SQL,
    "group_sum_multi": GROUP_SUM_MULTI_SQL,
    "select_columns": SELECT_COLUMNS_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "derive_columns": DERIVE_COLUMNS_SQL,
    "filter_in": FILTER_IN_SQL,
    "filter_not_null": FILTER_NOT_NULL_SQL,
    "filter_regex_exclude": FILTER_REGEX_EXCLUDE_SQL,
    "filter_regex": FILTER_REGEX_SQL,
    "filter_regex_lower": FILTER_REGEX_LOWER_SQL,
    "filter_band": FILTER_BAND_SQL,
    "filter_latest": FILTER_LATEST_SQL,
    "parse_number": PARSE_NUMBER_SQL,
    "lowercase": LOWERCASE_SQL,
    "matching_values": MATCHING_VALUES_SQL,
    "global_sum": GLOBAL_SUM_SQL,
    "global_max": GLOBAL_MAX_SQL,
    "pivot_wide": PIVOT_WIDE_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "recode": RECODE_SQL,
    "translate_chars": TRANSLATE_CHARS_SQL,
    "rename_positional": RENAME_POSITIONAL_SQL,
    "select_range": SELECT_RANGE_SQL,
    "panel_rejects": PANEL_REJECTS_SQL,
    "audit_inputs_job": AUDIT_INPUTS_JOB_SQL,
    "build_panel_job": ENRICH_PANEL_SQL,
    "incremental_panel_build": ENRICH_PANEL_SQL,
    "write_result": REGION_RATE_SQL,
    "line_series": LINE_SERIES_SQL,
    "chart_region_series_lines": CHART_REGION_SERIES_LINES_SQL,
    "chart_region_entities": CHART_REGION_ENTITIES_SQL,
    "chart_cohort_vertebrates": CHART_COHORT_VERTEBRATES_SQL,
    "chart_cohort_invertebrates": CHART_COHORT_INVERTEBRATES_SQL,
    "chart_cohort_plants": CHART_COHORT_PLANTS_SQL,
    "run_all_charts": RUN_ALL_CHARTS_SQL,
    "profile_table": PROFILE_TABLE_SQL,
    "region_change_causes_job": REGION_CHANGE_CAUSES_SQL,
    "gap_filled_rates_job": GAP_FILLED_RATES_SQL,
}
