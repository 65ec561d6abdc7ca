"""Reference SQL for the jobs in ``curata.jobs``, written for DuckDB.

Each constant is an independent statement of what one job returns, over the input tables
registered as views under their own names (``cert_rows``, ``bucket_objects``,
``catalog_columns``, ``job_runs``).  The test suite runs them in DuckDB and compares the rows
with the Spark jobs; they share no code with the Spark plans.
"""

# Trim of white space and control characters, as the lenient casts do.
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g')"

_AREA = (
    "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') "
    "THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS FLOAT) "
    "WHEN regexp_full_match(lower({t}), '[+-]?(nan|inf|infinity)') THEN "
    "CASE WHEN lower({t}) LIKE '%nan' THEN 'NaN'::FLOAT WHEN {t} LIKE '-%' THEN '-inf'::FLOAT "
    "ELSE 'inf'::FLOAT END END"
)

_FLAG = (
    "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN "
    "CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN 0 "
    "ELSE TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]*)', 1) AS INTEGER) END END"
)

_LODGED = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({x}, '%d/%m/%Y %H:%M') END"
)


def _area(x: str) -> str:
    return _AREA.format(t=_TRIM.format(x=x))


def _flag(x: str) -> str:
    return _FLAG.format(t=_TRIM.format(x=x))


def _lodged(x: str) -> str:
    return _LODGED.format(x=x)


_HEADER = (
    "certificate_id, uprn, address, postcode, administrative_area, property_type, built_form, "
    "total_floor_area, total_floor_area_known, energy_rating, energy_score, habitable_rooms, "
    "inspection_date, lodged_at, tenure, notes"
)

_READABLE = """readable AS (
  SELECT * FROM bucket_objects
  WHERE object_key LIKE '%.csv' AND NOT starts_with(object_key, 'output/')
    AND first_line IS NOT NULL AND storage_class <> 'GLACIER'
)"""

_TYPED = f"""typed AS (
  SELECT * REPLACE ({_area('total_floor_area')} AS total_floor_area,
                    {_flag('total_floor_area_known')} AS total_floor_area_known)
  FROM cert_rows
  WHERE total_floor_area IS NOT NULL AND total_floor_area <> ''
    AND total_floor_area_known IS NOT NULL AND total_floor_area_known <> ''
), large AS (
  SELECT * FROM typed WHERE total_floor_area >= 80 OR isnan(total_floor_area)
)"""

_CURATED = f"""{_TYPED}, survivors AS (
  SELECT * FROM large
  QUALIFY row_number() OVER (PARTITION BY object_key, uprn ORDER BY row_no) = 1
), curated AS (
  SELECT CASE property_type WHEN 'flat' THEN 'flats' WHEN 'house' THEN 'houses' END AS route,
         object_key, row_no, {_HEADER}
  FROM survivors WHERE property_type IN ('flat', 'house')
)"""

CURATED_ROWS_FIRST_LINE_SQL = f"WITH {_CURATED} SELECT * FROM curated"

PRESENT_RECORDS_SQL = """
SELECT * FROM cert_rows
WHERE total_floor_area IS NOT NULL AND total_floor_area <> ''
  AND total_floor_area_known IS NOT NULL AND total_floor_area_known <> ''
"""

LENIENT_CASTS_SQL = f"""
SELECT object_key, row_no, {_area('total_floor_area')} AS total_floor_area,
       {_flag('total_floor_area_known')} AS total_floor_area_known
FROM cert_rows
"""

LARGE_RECORDS_SQL = f"WITH {_TYPED} SELECT object_key, row_no, {_HEADER} FROM large"

NON_EMPTY_SOURCES_SQL = f"WITH {_TYPED} SELECT object_key, count(*) AS rows FROM large GROUP BY object_key"

ROUTED_RECORDS_SQL = """
SELECT object_key, row_no,
       CASE property_type WHEN 'flat' THEN 'flats' WHEN 'house' THEN 'houses' END AS route
FROM cert_rows WHERE property_type IN ('flat', 'house')
"""

READABLE_RECORDS_RAW_SQL = f"""
WITH {_READABLE}
SELECT object_key, row_no, {_HEADER} FROM cert_rows
WHERE object_key IN (SELECT object_key FROM readable)
"""

READABLE_RECORDS_SQL = f"""
WITH {_READABLE}
SELECT object_key, row_no,
  {', '.join(f"nullif({c.strip()}, '') AS {c.strip()}" for c in _HEADER.split(','))}
FROM cert_rows WHERE object_key IN (SELECT object_key FROM readable)
"""

CURATED_ROWS_ACROSS_SOURCES_SQL = f"""
WITH {_TYPED}, survivors AS (
  SELECT * FROM large
  QUALIFY row_number() OVER (PARTITION BY uprn ORDER BY object_key, row_no) = 1
)
SELECT CASE property_type WHEN 'flat' THEN 'flats' WHEN 'house' THEN 'houses' END AS route,
       object_key, row_no, {_HEADER}
FROM survivors WHERE property_type IN ('flat', 'house')
"""

FILE_INVENTORY_SQL = "SELECT object_key, size_bytes, last_modified FROM bucket_objects"

FILE_KINDS_SQL = """
SELECT object_key, CASE WHEN object_key LIKE '%.csv' THEN 'csv' ELSE 'xlsx' END AS kind
FROM bucket_objects WHERE object_key LIKE '%.csv' OR object_key LIKE '%.xlsx'
"""

LOAD_REPORT_SQL = """
WITH csv AS (
  SELECT object_key, CASE WHEN first_line IS NULL OR storage_class = 'GLACIER'
                          THEN 'skipped' ELSE 'loaded' END AS status
  FROM bucket_objects
  WHERE object_key LIKE '%.csv' AND NOT starts_with(object_key, 'output/')
), counts AS (SELECT object_key, count(*) AS n FROM cert_rows GROUP BY object_key)
SELECT csv.object_key, status,
       CASE WHEN status = 'loaded' THEN coalesce(n, 0) ELSE 0 END::BIGINT AS records
FROM csv LEFT JOIN counts USING (object_key)
"""

HEADER_AGREEMENT_SQL = f"""
WITH {_READABLE}, first AS (
  SELECT first_line AS h FROM readable ORDER BY object_key LIMIT 1
)
SELECT object_key, first_line AS header, first_line = (SELECT h FROM first) AS matches_first,
       (SELECT count(DISTINCT first_line) FROM readable) <= 1 AS all_agree
FROM readable
"""

HEADER_VARIANTS_SQL = f"""
WITH {_READABLE}
SELECT first_line AS header, count(*) AS objects, min(object_key) AS first_key,
       first_line = '{_HEADER.replace(' ', '')}' AS is_expected
FROM readable GROUP BY first_line
"""

BUCKET_CAPACITY_SQL = """
SELECT CASE WHEN object_key LIKE '%/' THEN 'folder'
            WHEN starts_with(object_key, 'output/') THEN 'output'
            WHEN object_key LIKE '%.csv' THEN 'csv'
            WHEN object_key LIKE '%.xlsx' THEN 'xlsx' ELSE 'other' END AS kind,
       storage_class, count(*) AS objects, sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects
FROM bucket_objects GROUP BY ALL
"""

IDENTICAL_COPIES_SQL = f"""
WITH {_READABLE}
SELECT etag, size_bytes, count(*) AS objects, list_sort(list(object_key)) AS keys
FROM readable GROUP BY etag, size_bytes HAVING count(*) >= 2
"""

LATE_UPLOADS_SQL = f"""
WITH {_READABLE}, batch AS (
  SELECT object_key, last_modified,
         make_date(regexp_extract(object_key, '^incoming/([0-9]{{4}})/(0[1-9]|1[0-2])/', 1)::INT,
                   regexp_extract(object_key, '^incoming/([0-9]{{4}})/(0[1-9]|1[0-2])/', 2)::INT, 1)
           + INTERVAL 1 MONTH AS batch_end
  FROM readable WHERE regexp_matches(object_key, '^incoming/[0-9]{{4}}/(0[1-9]|1[0-2])/')
)
SELECT object_key, batch_end::TIMESTAMP AS batch_end, last_modified,
       floor(epoch(last_modified - batch_end) / 86400)::INT AS days_late
FROM batch WHERE last_modified > batch_end + INTERVAL 30 DAY
"""

OBJECTS_SINCE_LAST_SUCCESS_SQL = f"""
WITH {_READABLE}, mark AS (
  SELECT max(started_at) AS since FROM job_runs
  WHERE job_name = 'cert-curation' AND status = 'SUCCEEDED'
)
SELECT object_key, last_modified, size_bytes FROM readable, mark
WHERE mark.since IS NULL OR last_modified > mark.since
"""

REPEATED_LINES_SQL = f"""
WITH tuples AS (
  SELECT object_key, count(*) AS n FROM cert_rows GROUP BY object_key, {_HEADER}
)
SELECT object_key, sum(n)::BIGINT AS records, count(*) AS distinct_records,
       (sum(n) - count(*))::BIGINT AS repeated_records
FROM tuples GROUP BY object_key HAVING sum(n) > count(*)
"""

REJECTED_ROWS_SQL = f"""
WITH flagged AS (
  SELECT object_key, row_no, uprn, property_type,
         total_floor_area IS NOT NULL AND total_floor_area <> ''
           AND total_floor_area_known IS NOT NULL AND total_floor_area_known <> '' AS present,
         {_area('total_floor_area')} AS area
  FROM cert_rows
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_key, uprn ORDER BY row_no) AS rnk
  FROM flagged WHERE present AND area IS NOT NULL AND (area >= 80 OR isnan(area))
)
SELECT object_key, row_no,
       CASE WHEN NOT present THEN 'missing_required'
            WHEN area IS NULL THEN 'area_unparseable' ELSE 'below_threshold' END AS reason
FROM flagged WHERE NOT (present AND area IS NOT NULL AND (area >= 80 OR isnan(area)))
UNION ALL
SELECT object_key, row_no,
       CASE WHEN rnk > 1 THEN 'duplicate_in_object' ELSE 'unrouted_type' END AS reason
FROM ranked WHERE rnk > 1 OR property_type IS NULL OR property_type NOT IN ('flat', 'house')
"""

CAST_FAILURES_SQL = f"""
WITH failed AS (
  SELECT object_key, 'total_floor_area' AS column_name, total_floor_area AS raw FROM cert_rows
  WHERE total_floor_area <> '' AND ({_area('total_floor_area')}) IS NULL
  UNION ALL
  SELECT object_key, 'total_floor_area_known', total_floor_area_known FROM cert_rows
  WHERE total_floor_area_known <> '' AND ({_flag('total_floor_area_known')}) IS NULL
)
SELECT object_key, column_name, count(*) AS failed_rows, count(DISTINCT raw) AS distinct_failed_values
FROM failed GROUP BY object_key, column_name
"""

LOAD_AUDIT_SQL = f"""
WITH {_READABLE}, {_CURATED}, steps AS (
  SELECT object_key, count(*) AS records,
         count(*) FILTER (WHERE total_floor_area <> '' AND total_floor_area_known <> '') AS present
  FROM cert_rows GROUP BY object_key
), big AS (
  SELECT object_key, count(*) AS large, count(DISTINCT coalesce(uprn, chr(0) || 'null')) AS uprn_groups
  FROM large GROUP BY object_key
), routed AS (
  SELECT object_key, count(*) FILTER (WHERE route = 'flats') AS flats,
         count(*) FILTER (WHERE route = 'houses') AS houses
  FROM curated GROUP BY object_key
)
SELECT r.object_key, coalesce(records, 0)::BIGINT AS records, coalesce(present, 0)::BIGINT AS present,
       coalesce(large, 0)::BIGINT AS large, coalesce(uprn_groups, 0)::BIGINT AS uprn_groups,
       coalesce(flats, 0)::BIGINT AS flats, coalesce(houses, 0)::BIGINT AS houses
FROM readable r LEFT JOIN steps USING (object_key) LEFT JOIN big USING (object_key)
LEFT JOIN routed USING (object_key)
"""

PROPERTY_TYPE_PROFILE_SQL = """
SELECT property_type, count(*) AS records,
       CASE property_type WHEN 'flat' THEN 'flats' WHEN 'house' THEN 'houses' END AS routed_to
FROM cert_rows GROUP BY property_type
"""

CROSS_SOURCE_DUPLICATES_SQL = f"""
WITH {_TYPED}
SELECT uprn, count(DISTINCT object_key) AS objects, count(*) AS records
FROM large WHERE uprn <> '' GROUP BY uprn HAVING count(DISTINCT object_key) >= 2
"""

LATEST_PER_UPRN_SQL = f"""
WITH t AS (
  SELECT *, {_lodged('lodged_at')} AS lodged FROM cert_rows WHERE uprn <> ''
)
SELECT uprn, object_key, row_no, certificate_id, lodged, property_type, total_floor_area
FROM t
QUALIFY row_number() OVER (PARTITION BY uprn ORDER BY lodged DESC NULLS LAST, object_key, row_no) = 1
"""

LATE_LODGEMENTS_SQL = f"""
WITH t AS (
  SELECT object_key, row_no,
         make_date(regexp_extract(object_key, '^incoming/([0-9]{{4}})/(0[1-9]|1[0-2])/', 1)::INT,
                   regexp_extract(object_key, '^incoming/([0-9]{{4}})/(0[1-9]|1[0-2])/', 2)::INT, 1)
           AS batch_month,
         {_lodged('lodged_at')} AS lodged
  FROM cert_rows WHERE regexp_matches(object_key, '^incoming/[0-9]{{4}}/(0[1-9]|1[0-2])/')
)
SELECT object_key, row_no, batch_month, lodged,
       ((year(batch_month) - year(lodged)) * 12 + month(batch_month) - month(lodged))::INT AS months_late
FROM t WHERE lodged < batch_month
"""

AREA_TYPE_SUMMARY_SQL = f"""
WITH {_CURATED}, f AS (
  SELECT *, NOT isnan(total_floor_area) AND NOT isinf(total_floor_area) AS finite FROM curated
)
SELECT route, administrative_area, count(*) AS records, count(*) FILTER (WHERE finite) AS finite_records,
       avg(total_floor_area::DOUBLE) FILTER (WHERE finite) AS mean_floor_area,
       max(total_floor_area) FILTER (WHERE finite) AS max_floor_area
FROM f GROUP BY route, administrative_area
"""

TOP_AREAS_SQL = """
WITH c AS (
  SELECT upper(trim(administrative_area)) AS code FROM cert_rows
  WHERE administrative_area IS NOT NULL AND trim(administrative_area) <> ''
), counts AS (SELECT code, count(*) AS records FROM c GROUP BY code)
SELECT (row_number() OVER (ORDER BY records DESC, code))::INT AS rank, code AS administrative_area,
       records, records / (SELECT sum(records) FROM counts) AS share
FROM counts QUALIFY rank <= 10
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS blanks, count(DISTINCT {c}) AS distinct_values, "
    f"coalesce(max(length({c})), 0)::INT AS max_chars FROM cert_rows"
    for c in (h.strip() for h in _HEADER.split(","))
)

UPRN_FORMS_SQL = """
WITH f AS (
  SELECT object_key, uprn,
         CASE WHEN uprn IS NULL THEN 'null' WHEN uprn = '' THEN 'blank'
              WHEN uprn <> regexp_replace(uprn, '^\\s+|\\s+$', '', 'g') THEN 'padded'
              WHEN regexp_full_match(uprn, '[1-9][0-9]*') THEN 'digits'
              WHEN regexp_full_match(uprn, '0[0-9]*') THEN 'zero_led' ELSE 'other' END AS form
  FROM cert_rows
)
SELECT form, count(*) AS records, count(DISTINCT uprn) AS distinct_values,
       count(DISTINCT object_key) AS objects
FROM f GROUP BY form
"""

RUN_SUMMARY_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs)
SELECT job_name, status, count(*) AS runs, count(*) FILTER (WHERE attempt = 1) AS retries,
       avg(epoch(finished_at - started_at) / 60) AS mean_minutes, max(started_at) AS last_started
FROM runs GROUP BY job_name, status
"""

MONTHLY_LODGEMENTS_SQL = f"""
WITH {_CURATED}, m AS (
  SELECT date_trunc('month', {_lodged('lodged_at')})::DATE AS month,
         nullif(upper(trim(administrative_area)), '') AS administrative_area, route
  FROM curated
)
SELECT month, administrative_area, route, count(*) AS records
FROM m WHERE month IS NOT NULL GROUP BY ALL
"""

OUTPUT_SIZE_PLAN_SQL = f"""
WITH {_CURATED}, routes AS (SELECT * FROM (VALUES ('flats'), ('houses')) r(route)),
counts AS (
  SELECT routes.route, count(curated.route) AS rows
  FROM routes LEFT JOIN curated ON curated.route = routes.route GROUP BY routes.route
)
SELECT route, rows, rows / 1024 AS estimated_mb, greatest(1, floor(rows / 131072))::INT AS files
FROM counts
"""

REJECTIONS_PER_OBJECT_SQL = f"""
WITH rejected AS ({REJECTED_ROWS_SQL})
SELECT object_key, reason, count(*) AS records FROM rejected GROUP BY object_key, reason
"""

ENERGY_RATING_MIX_SQL = f"""
WITH {_CURATED}
SELECT route, nullif(upper(trim(administrative_area)), '') AS administrative_area,
       CASE WHEN upper(trim(energy_rating)) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
            THEN upper(trim(energy_rating)) ELSE 'invalid' END AS energy_rating,
       count(*) AS records
FROM curated GROUP BY ALL
"""

REUSED_CERTIFICATES_SQL = """
SELECT certificate_id, count(DISTINCT object_key) AS objects, count(*) AS records
FROM cert_rows WHERE certificate_id <> ''
GROUP BY certificate_id HAVING count(DISTINCT object_key) >= 2
"""
