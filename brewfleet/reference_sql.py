"""Independent DuckDB statements of what several jobs return, used as test oracles.

Each constant is one SQL query over the input tables registered as views under
their own names (bronze_product, code_seeds, ...).  The SQL restates the rules
from scratch (text cleaning, number grammar, timestamps, hashing, dedup, code
resolution) so that the Spark jobs are checked against a second implementation.
Jobs whose output holds generated ids, approximations or model output have no
constant here; their tests check laws instead.
"""

from __future__ import annotations

from brewfleet.feeds import CLEANING, FEEDS, INFO, PRODUCT, RINSE

# Python's str.strip() whitespace, as an RE2 character class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INT = r"[+-]?[0-9]+"
_YMD = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_MDY = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(x: str, keep_quote: bool = False) -> str:
    drop = "chr(13) || chr(10) || '\"'" + ("" if keep_quote else " || ''''")
    return _strip(f"translate({x}, {drop}, '')")


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_NUM}') THEN TRY_CAST({x} AS DOUBLE) END)"


def _tint(x: str, lo: int = -2147483648, hi: int = 2147483647) -> str:
    n = _num(x)
    return f"(CASE WHEN {n} > {lo - 1} AND {n} < {hi + 1} THEN trunc({n})::INTEGER END)"


def _bool_int(x: str) -> str:
    return f"(CASE WHEN lower({x}) = 'true' THEN 1 WHEN lower({x}) = 'false' THEN 0 ELSE {_tint(x)} END)"


def _strict(x: str, lo: int = -2147483648, hi: int = 2147483647) -> str:
    v = f"TRY_CAST({x} AS DECIMAL(38,0))"
    return f"(CASE WHEN regexp_full_match({x}, '{_INT}') AND {v} BETWEEN {lo} AND {hi} THEN {v}::INTEGER END)"


def _dec2(x: str) -> str:
    d = _num(x)
    exact = f"round_even(TRY_CAST({x} AS DECIMAL(38,18)), 2)::DOUBLE"
    approx = f"(CASE WHEN isfinite({d}) THEN round_even({d}, 2) END)"
    return f"(CASE WHEN {d} IS NOT NULL THEN coalesce({exact}, {approx}) END)"


def _ts(x: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({x}, '{_YMD}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_full_match({x}, '{_MDY}') THEN try_strptime({x}, '%m/%d/%Y %H:%M:%S') END)")


def _pair(x: str, i: int) -> str:
    a = _strip(f"split_part({x}, ';', 1)")
    b = _strip(f"split_part({x}, ';', 2)")
    ok = (f"(len(string_split({x}, ';')) = 2 AND regexp_full_match({a}, '{_NUM}') "
          f"AND regexp_full_match({b}, '{_NUM}'))")
    part = a if i == 1 else b
    return f"(CASE WHEN {ok} THEN {_tint(part, -32768, 32767)} END)::SMALLINT"


def _hash(cols) -> str:
    return "md5(concat_ws(';', " + ", ".join(f"coalesce({c}, '')" for c in cols) + "))"


def _machine(spec) -> str:
    raw = "machine_id"
    if spec.machine_mode == "bool_or_number":
        v = _bool_int(_clean(raw, True))
    elif spec.machine_mode == "strict_stripped":
        v = _strict(_strip(raw))
    else:
        v = _strict(_clean(raw))
    return f"(CASE WHEN {v} BETWEEN {spec.machine_lo} AND {spec.machine_hi} THEN {v} END)"


def _typed(spec) -> list[str]:
    out = []
    for r in spec.rules:
        c = _clean(r.raw, spec.keep_single_quote)
        k = r.kind
        if k == "ts":
            out.append(f"{_ts(c)} AS {r.raw}")
        elif k == "int":
            out.append(f"{_bool_int(c)} AS {r.raw}")
        elif k == "dec2":
            out.append(f"{_dec2(c)} AS {r.raw}")
        elif k == "ranged":
            t = _tint(c)
            out.append(f"(CASE WHEN {t} BETWEEN {r.lo} AND {r.hi} THEN {t} END)::{r.sql_type.upper()} AS {r.raw}")
        elif k == "sentinel":
            out.append(f"nullif({_tint(c)}, {r.sentinel}) AS {r.raw}")
        elif k == "strict":
            out.append(f"{_strict(c, r.lo, r.hi)} AS {r.raw}")
        elif k == "pair":
            out.append(f"{_pair(c, 1)} AS {r.raw}_1")
            out.append(f"{_pair(c, 2)} AS {r.raw}_2")
        else:
            out.append(f"{c} AS {r.raw}")
    return out


def silver_cte(spec, name: str | None = None) -> str:
    """CTE ``<name>`` with one row per record_hash: typed columns, least source_file."""
    name = name or f"silver_{spec.name}"
    cols = spec.silver_columns
    typed = ",\n    ".join(_typed(spec))
    return f"""{name}_rows AS (
  SELECT * FROM (
    SELECT {_machine(spec)} AS machine_id,
    {typed},
    source_file, ingest_date, {_hash(spec.raw_columns)} AS record_hash
    FROM bronze_{spec.name}) WHERE machine_id IS NOT NULL
),
{name} AS (
  SELECT {", ".join(f"any_value({c}) AS {c}" for c in cols)},
         min(source_file) AS source_file, record_hash
  FROM {name}_rows GROUP BY record_hash
)"""


def _select_silver(spec) -> str:
    return f"WITH {silver_cte(spec)}\nSELECT {', '.join(spec.silver_columns)}, source_file, record_hash FROM silver_{spec.name}"


SILVER_PRODUCT_SQL = _select_silver(PRODUCT)
SILVER_RINSE_SQL = _select_silver(RINSE)
SILVER_CLEANING_SQL = _select_silver(CLEANING)
SILVER_INFO_SQL = _select_silver(INFO)

# Keyed logs without ids: one row per natural key, least record_hash wins.
_LOG_KEYS = {"product": "machine_id, timestamp, prod_type, water_qnty",
             "cleaning": "machine_id, timestamp_start, timestamp_end",
             "info": "machine_id, timestamp, number, typography"}


def log_cte(feed: str) -> str:
    spec = FEEDS[feed]
    cols = ", ".join(spec.silver_columns)
    if feed == "rinse":
        return f"""rinse_log AS (SELECT {cols}, record_hash FROM silver_rinse WHERE timestamp IS NOT NULL)"""
    if feed == "cleaning":
        cond = "timestamp_start IS NOT NULL AND timestamp_end IS NOT NULL"
        src = "silver_cleaning"
    elif feed == "info":
        cond = "timestamp IS NOT NULL"
        src = ("(SELECT machine_id, timestamp, substr(number, 1, 50) AS number, "
               "substr(typography, 1, 10) AS typography, type_number, record_hash FROM silver_info)")
    else:
        cond = "timestamp IS NOT NULL"
        src = f"silver_{feed}"
    return f"""{feed}_log AS (
  SELECT {cols}, record_hash FROM {src} WHERE {cond}
  QUALIFY row_number() OVER (PARTITION BY {_LOG_KEYS[feed]} ORDER BY record_hash) = 1
)"""


# Members of the product code lists: seeds plus codes seen in the product log... as
# inferred from silver (after NULL defaults), labelled as generated.
_PRODUCT_MEMBERS = """inferred_product AS (
  SELECT DISTINCT list_name, code, word FROM (
    SELECT 'product_type' AS list_name, coalesce(prod_type, 255) AS code, 'Type' AS word FROM silver_product
    UNION ALL SELECT 'bean_hopper', coalesce(bean_hopper, 255), 'Hopper' FROM silver_product
    UNION ALL SELECT 'outlet_side', outlet_side, 'Outlet' FROM silver_product
    UNION ALL SELECT 'stopped', stopped, 'Stopped' FROM silver_product
  ) WHERE code IS NOT NULL
),
product_members AS (
  SELECT list_name, code FROM code_seeds
  UNION SELECT list_name, code FROM inferred_product
)"""


def _resolve(col: str, list_name: str, default: int, fallback: int, out: str) -> str:
    c = f"coalesce(l.{col}, {default})"
    return (f"CASE WHEN EXISTS (SELECT 1 FROM product_members m WHERE m.list_name = '{list_name}' "
            f"AND m.code = {c}) THEN {c} ELSE {fallback} END AS {out}")


FACT_PRODUCT_CTE = f"""fact_product AS (
  SELECT l.record_hash, l.machine_id,
    (year(l.timestamp) * 10000 + month(l.timestamp) * 100 + day(l.timestamp))::INTEGER AS date_id,
    (hour(l.timestamp) * 60 + minute(l.timestamp))::INTEGER AS time_id,
    {_resolve('prod_type', 'product_type', 255, 0, 'product_type_id')},
    {_resolve('bean_hopper', 'bean_hopper', 255, 255, 'bean_hopper_id')},
    {_resolve('outlet_side', 'outlet_side', 0, 0, 'outlet_side_id')},
    {_resolve('stopped', 'stopped', 0, 0, 'stopped_id')},
    coalesce(l.double_prod = 1, false) AS double_prod
  FROM product_log l
)"""

_PRODUCT_FACT_WITH = f"""WITH {silver_cte(PRODUCT)},
{log_cte('product')},
{_PRODUCT_MEMBERS},
{FACT_PRODUCT_CTE}"""

DAILY_PRODUCT_COUNTS_SQL = f"""{_PRODUCT_FACT_WITH}
SELECT date_id, product_type_id, count(*)::BIGINT AS product_count
FROM fact_product GROUP BY date_id, product_type_id"""

PRODUCT_POPULARITY_SQL = f"""{_PRODUCT_FACT_WITH},
counts AS (SELECT product_type_id, count(*) AS product_count FROM fact_product GROUP BY 1),
ranked AS (
  SELECT row_number() OVER (ORDER BY product_count DESC, product_type_id)::INTEGER AS rank,
         product_type_id, product_count::BIGINT AS product_count,
         product_count / sum(product_count) OVER () AS share
  FROM counts),
labels AS (
  SELECT code, label FROM code_seeds WHERE list_name = 'product_type'
  UNION ALL
  SELECT code, 'Auto-added Type ' || code FROM inferred_product
  WHERE list_name = 'product_type' AND code NOT IN
    (SELECT code FROM code_seeds WHERE list_name = 'product_type'))
SELECT rank, product_type_id, label, product_count, share::DOUBLE AS share
FROM ranked LEFT JOIN labels ON labels.code = ranked.product_type_id WHERE rank <= 10"""

QUALITY_METRICS_SQL = f"""WITH {silver_cte(PRODUCT)},
{log_cte('product')}
SELECT machine_id, coalesce(prod_type, 255) AS product_type, count(*)::BIGINT AS rows,
  count(water_temp)::BIGINT AS n_water_temp, min(water_temp)::DOUBLE AS min_water_temp,
  max(water_temp)::DOUBLE AS max_water_temp, avg(water_temp)::DOUBLE AS mean_water_temp,
  stddev_samp(water_temp)::DOUBLE AS sd_water_temp,
  count(boiler_temp)::BIGINT AS n_boiler_temp, min(boiler_temp)::DOUBLE AS min_boiler_temp,
  max(boiler_temp)::DOUBLE AS max_boiler_temp, avg(boiler_temp)::DOUBLE AS mean_boiler_temp,
  stddev_samp(boiler_temp)::DOUBLE AS sd_boiler_temp,
  count(press_final)::BIGINT AS n_press_final, min(press_final)::DOUBLE AS min_press_final,
  max(press_final)::DOUBLE AS max_press_final, avg(press_final)::DOUBLE AS mean_press_final,
  stddev_samp(press_final)::DOUBLE AS sd_press_final
FROM product_log GROUP BY 1, 2"""

MAINTENANCE_PATTERNS_SQL = f"""WITH {silver_cte(CLEANING)},
{log_cte('cleaning')},
agg AS (
  SELECT machine_id, count(*) AS cleanings, max(timestamp_start) AS last_cleaning,
         min(timestamp_start) AS first_cleaning FROM cleaning_log GROUP BY 1),
gaps AS (
  SELECT *, CASE WHEN cleanings > 1 THEN
      epoch(last_cleaning - first_cleaning) / 3600.0 / (cleanings - 1) END AS mean_gap_hours,
    CASE WHEN cleanings > 1 THEN last_cleaning + to_seconds(
      floor(epoch(last_cleaning - first_cleaning) / (cleanings - 1))::BIGINT) END AS next_due
  FROM agg)
SELECT machine_id, cleanings::BIGINT AS cleanings, last_cleaning, mean_gap_hours::DOUBLE AS mean_gap_hours,
  next_due, coalesce(next_due < TIMESTAMP '2024-07-01 00:00:00', false) AS overdue,
  row_number() OVER (ORDER BY cleanings DESC, machine_id)::INTEGER AS rank
FROM gaps"""


def _feeds_union(select_per_feed: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(select_per_feed.values())


PROFILE_PARSING_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS feed, count(*)::BIGINT AS total_rows,
  count(m)::BIGINT AS with_machine, (count(*) - count(m))::BIGINT AS without_machine,
  count(*) FILTER (WHERE m IS NOT NULL AND t IS NULL)::BIGINT AS without_timestamp,
  count(DISTINCT CASE WHEN m IS NOT NULL THEN h END)::BIGINT AS distinct_records
FROM (SELECT {_machine(s)} AS m, {_ts(_clean(s.event_time, s.keep_single_quote))} AS t,
             {_hash(s.raw_columns)} AS h FROM bronze_{s.name})"""
    for s in FEEDS.values())

DUPLICATE_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS feed, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_records,
  count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_records,
  count(*) FILTER (WHERE files > 1)::BIGINT AS cross_file_records,
  (sum(n) - count(*))::BIGINT AS surplus_rows
FROM (SELECT {_hash(s.raw_columns)} AS h, count(*) AS n, count(DISTINCT source_file) AS files
      FROM bronze_{s.name} GROUP BY 1)"""
    for s in FEEDS.values())

LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS feed, ingest_date, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE ingest_date - e > 1)::BIGINT AS late_rows,
  max(ingest_date - e)::INTEGER AS max_lateness_days,
  count(*) FILTER (WHERE e > ingest_date)::BIGINT AS early_rows
FROM (SELECT ingest_date, CAST({_ts(_clean(s.event_time, s.keep_single_quote))} AS DATE) AS e,
             {_machine(s)} AS m FROM bronze_{s.name})
WHERE m IS NOT NULL AND e IS NOT NULL GROUP BY ingest_date"""
    for s in FEEDS.values())

UNSEEN_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS feed, h AS record_hash, min(source_file) AS first_source, count(*)::BIGINT AS copies
FROM (SELECT {_hash(s.raw_columns)} AS h, source_file, ingest_date, {_machine(s)} AS m FROM bronze_{s.name})
WHERE m IS NOT NULL AND ingest_date > DATE '2024-06-15' AND h NOT IN (
  SELECT {_hash(s.raw_columns)} FROM bronze_{s.name}
  WHERE ingest_date <= DATE '2024-06-15' AND {_machine(s)} IS NOT NULL)
GROUP BY h"""
    for s in FEEDS.values())

SAMPLE_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT DISTINCT '{s.name}' AS feed, {_hash(s.raw_columns)} AS record_hash,
  concat_ws(';', {", ".join(f"coalesce({c}, '')" for c in s.raw_columns)}) AS raw,
  coalesce({s.raw_columns[0]}, '') AS first_field, coalesce({s.raw_columns[1]}, '') AS second_field,
  coalesce({s.raw_columns[-1]}, '') AS last_field
FROM bronze_{s.name} ORDER BY record_hash LIMIT 5)"""
    for s in FEEDS.values())

DAILY_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS feed, d.ingest_date AS snapshot_date,
  (SELECT count(*) FROM bronze_{s.name} b WHERE b.ingest_date <= d.ingest_date)::BIGINT AS row_count,
  (SELECT count(DISTINCT source_file) FROM bronze_{s.name} b WHERE b.ingest_date <= d.ingest_date)::BIGINT AS file_count
FROM (SELECT DISTINCT ingest_date FROM bronze_{s.name}) d"""
    for s in FEEDS.values())

INFER_MEMBERS_SQL = f"""WITH {silver_cte(PRODUCT)}, {silver_cte(CLEANING)}, {silver_cte(RINSE)},
found AS (
  SELECT 'product_type' AS list_name, coalesce(prod_type, 255) AS code, 'Type' AS word FROM silver_product
  UNION ALL SELECT 'bean_hopper', coalesce(bean_hopper, 255), 'Hopper' FROM silver_product
  UNION ALL SELECT 'outlet_side', outlet_side, 'Outlet' FROM silver_product
  UNION ALL SELECT 'stopped', stopped, 'Stopped' FROM silver_product
  UNION ALL SELECT 'powder_status', coalesce(powder_clean_status, 0), 'Powder Status' FROM silver_cleaning
  UNION ALL SELECT 'tabs_status', coalesce(tabs_status_left, 2), 'Tabs Status' FROM silver_cleaning
  UNION ALL SELECT 'tabs_status', coalesce(tabs_status_right, 2), 'Tabs Status' FROM silver_cleaning
  UNION ALL SELECT 'detergent_status', coalesce(detergent_status_left, 0), 'Status' FROM silver_cleaning
  UNION ALL SELECT 'detergent_status', coalesce(detergent_status_right, 0), 'Status' FROM silver_cleaning
  UNION ALL SELECT 'rinse_type', coalesce(rinse_type, 255), 'Rinse Type' FROM silver_rinse
  UNION ALL SELECT 'rinse_status', coalesce(status_left, 0), 'Status' FROM silver_rinse
  UNION ALL SELECT 'rinse_status', coalesce(status_right, 0), 'Status' FROM silver_rinse
  UNION ALL SELECT 'nozzle_status', coalesce(nozzle_status_left, 0), 'Nozzle Status' FROM silver_rinse
  UNION ALL SELECT 'nozzle_status', coalesce(nozzle_status_right, 0), 'Nozzle Status' FROM silver_rinse
)
SELECT DISTINCT list_name, code::INTEGER AS code, 'Auto-added ' || word || ' ' || code AS label,
  CASE WHEN list_name = 'product_type' THEN 'Automatically added product type ' || code END AS description
FROM found f WHERE code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM code_seeds s WHERE s.list_name = f.list_name AND s.code = f.code)"""

UPSERT_LOOKUPS_SQL = f"""WITH inferred AS ({INFER_MEMBERS_SQL.replace(chr(10), chr(10) + '  ')})
SELECT list_name, code::INTEGER AS code, label, description FROM code_seeds
UNION ALL SELECT list_name, code, label, description FROM inferred"""

DIM_DATE_SQL = f"""WITH {silver_cte(PRODUCT)}, {silver_cte(CLEANING)}, {silver_cte(RINSE)}, {silver_cte(INFO)},
ev AS (
  SELECT CAST(timestamp AS DATE) AS d FROM silver_product
  UNION ALL SELECT CAST(timestamp_start AS DATE) FROM silver_cleaning
  UNION ALL SELECT CAST(timestamp AS DATE) FROM silver_rinse
  UNION ALL SELECT CAST(timestamp AS DATE) FROM silver_info),
b AS (SELECT least(coalesce(min(d), DATE '2022-01-01'), DATE '2022-01-01') AS lo,
             greatest(coalesce(max(d), DATE '2025-12-31'), DATE '2025-12-31') AS hi FROM ev),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT (year(full_date) * 10000 + month(full_date) * 100 + day(full_date))::INTEGER AS date_id, full_date,
  day(full_date)::INTEGER AS day, month(full_date)::INTEGER AS month, quarter(full_date)::INTEGER AS quarter,
  year(full_date)::INTEGER AS year, dayofweek(full_date) IN (0, 6) AS is_weekend,
  (month(full_date), day(full_date)) IN ((1, 1), (7, 4), (12, 25)) AS is_holiday
FROM days"""

MACHINE_HISTORY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM machine_changes),
c AS (SELECT machine_id, changed_at, {_strip('machine_name')} AS machine_name, machine_type, manufacturer,
             model, location, installation_date FROM d),
o AS (SELECT *, lag(struct_pack(machine_name, machine_type, manufacturer, model, location, installation_date))
        OVER w AS prev,
        struct_pack(machine_name, machine_type, manufacturer, model, location, installation_date) AS cur
      FROM c WINDOW w AS (PARTITION BY machine_id ORDER BY changed_at, location NULLS FIRST, machine_name NULLS FIRST)),
v AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT machine_id, changed_at AS effective_from,
  lead(changed_at) OVER (PARTITION BY machine_id ORDER BY changed_at, location NULLS FIRST, machine_name NULLS FIRST) AS effective_to,
  lead(changed_at) OVER (PARTITION BY machine_id ORDER BY changed_at, location NULLS FIRST, machine_name NULLS FIRST) IS NULL AS is_current,
  machine_name, machine_type, manufacturer, model, location, installation_date
FROM v"""

LOAD_HISTORY_SQL = """SELECT r.run_id, j.name AS job_name, r.step_id,
  CASE r.run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry'
       WHEN 3 THEN 'Canceled' WHEN 4 THEN 'In Progress' ELSE 'Unknown' END AS status,
  strftime(strptime(CAST(r.run_date AS VARCHAR), '%Y%m%d'), '%Y-%m-%d') || ' ' ||
    lpad(CAST(r.run_time // 10000 AS VARCHAR), 2, '0') || ':' ||
    lpad(CAST((r.run_time // 100) % 100 AS VARCHAR), 2, '0') || ':' ||
    lpad(CAST(r.run_time % 100 AS VARCHAR), 2, '0') AS run_start,
  ((r.run_duration // 10000) * 3600 + ((r.run_duration // 100) % 100) * 60 + r.run_duration % 100)::INTEGER
    AS duration_seconds,
  r.message
FROM agent_job_runs r JOIN agent_jobs j ON j.job_id = r.job_id
WHERE j.name LIKE 'Fleet%' AND strptime(CAST(r.run_date AS VARCHAR), '%Y%m%d') >= DATE '2024-07-01' - INTERVAL 7 DAY
ORDER BY run_start DESC, r.run_id DESC"""

# Landing folder.
_DISCOVERED = """discovered AS (
  SELECT file_path AS file_name, size_bytes, modified_at FROM landing_files
  WHERE NOT contains(file_path, '/') AND ends_with(file_path, '.dat') AND size_bytes > 0)"""
_ROUTED = """routed AS (
  SELECT file_name, regexp_replace(string_split(file_name, '-')[-1], '\\.dat$', '') AS kind FROM discovered),
routed_feed AS (
  SELECT file_name, kind, CASE kind WHEN 'Product_History' THEN 'product' WHEN 'Rinse_History' THEN 'rinse'
    WHEN 'Cleaning_History' THEN 'cleaning' WHEN 'Info_Message_History' THEN 'info' END AS feed FROM routed)"""

DISCOVER_FILES_SQL = f"WITH {_DISCOVERED}\nSELECT * FROM discovered"
ROUTE_FEEDS_SQL = f"WITH {_DISCOVERED}, {_ROUTED}\nSELECT * FROM routed_feed"
_NEW = f"""{_DISCOVERED}, {_ROUTED},
new_files AS (
  SELECT file_name, feed FROM routed_feed
  WHERE feed IS NOT NULL AND file_name NOT IN (SELECT file_name FROM processed_files))"""
NEW_FILES_SQL = f"WITH {_NEW}\nSELECT * FROM new_files"

_LINES = f"""{_NEW},
lines AS (
  SELECT l.file_path AS file_name, l.line_no, n.feed, l.line AS raw_line, {_strip('l.line')} AS line
  FROM landing_lines l JOIN new_files n ON n.file_name = l.file_path),
marked AS (
  SELECT *, line = '' AS is_blank,
    line <> '' AND len(list_filter(string_split(line, ';'), lambda x: {_strip('x')} = 'machine_id')) > 0 AS is_header
  FROM lines)"""
SCAN_LINES_SQL = f"""WITH {_LINES}
SELECT file_name, line_no, feed, line FROM marked WHERE NOT is_blank AND NOT is_header"""

PARSE_POSITIONAL_SQL = f"""WITH {_LINES},
d AS (SELECT file_name, line_no, string_split(line, ';') AS f FROM marked
      WHERE NOT is_blank AND NOT is_header AND feed = 'info')
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(f[1], '{_INT}') AND TRY_CAST(f[1] AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647
       THEN TRY_CAST(f[1] AS DECIMAL(38,0))::INTEGER END AS machine_id,
  CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS timestamp,
  substr(f[3], 1, 50) AS number, substr(f[4], 1, 10) AS typography,
  CASE WHEN regexp_full_match(f[5], '{_NUM}') THEN TRY_CAST(f[5] AS DOUBLE) END AS type_number
FROM d"""

PROFILE_LINES_SQL = f"""WITH {_DISCOVERED},
lines AS (
  SELECT d.file_name, l.line AS raw_line, {_strip('l.line')} AS line
  FROM discovered d LEFT JOIN landing_lines l ON l.file_path = d.file_name),
marked AS (
  SELECT *, line = '' AS is_blank,
    line <> '' AND len(list_filter(string_split(line, ';'), lambda x: {_strip('x')} = 'machine_id')) > 0 AS is_header
  FROM lines)
SELECT file_name, count(raw_line)::BIGINT AS lines,
  count(*) FILTER (WHERE ends_with(raw_line, chr(13)))::BIGINT AS crlf_lines,
  count(*) FILTER (WHERE is_blank)::BIGINT AS blank_lines,
  count(*) FILTER (WHERE is_header)::BIGINT AS header_lines,
  (count(raw_line) - count(*) FILTER (WHERE is_blank) - count(*) FILTER (WHERE is_header))::BIGINT AS data_lines
FROM marked GROUP BY file_name"""

# Feature series from the logs.
_ALL_LOGS_WITH = f"""WITH {silver_cte(PRODUCT)}, {silver_cte(CLEANING)}, {silver_cte(RINSE)}, {silver_cte(INFO)},
{log_cte('product')}, {log_cte('cleaning')}, {log_cte('rinse')}, {log_cte('info')}"""

BUCKETS_5MIN_SQL = f"""WITH {silver_cte(PRODUCT)}, {log_cte('product')}
SELECT machine_id, time_bucket(INTERVAL 5 MINUTE, date_trunc('minute', timestamp)) AS bucket_start,
  count(*)::BIGINT AS product_count, coalesce(sum(water_qnty), 0)::BIGINT AS water_qnty_sum,
  avg(ext_time)::DOUBLE AS ext_time_mean
FROM product_log GROUP BY 1, 2"""

ALIGN_FEEDS_SQL = f"""{_ALL_LOGS_WITH},
ev AS (
  SELECT machine_id, date_trunc('hour', timestamp) AS b, 0 AS k, ext_time AS ext FROM product_log
  UNION ALL SELECT machine_id, date_trunc('hour', timestamp), 1, NULL FROM rinse_log
  UNION ALL SELECT machine_id, date_trunc('hour', timestamp_start), 2, NULL FROM cleaning_log
  UNION ALL SELECT machine_id, date_trunc('hour', timestamp), 3, NULL FROM info_log)
SELECT machine_id, b AS bucket_start,
  count(*) FILTER (WHERE k = 0)::BIGINT AS product_count, count(*) FILTER (WHERE k = 1)::BIGINT AS rinse_count,
  count(*) FILTER (WHERE k = 2)::BIGINT AS cleaning_count, count(*) FILTER (WHERE k = 3)::BIGINT AS info_count,
  avg(ext)::DOUBLE AS ext_time_mean
FROM ev GROUP BY 1, 2"""

BUCKETS_HOURLY_SQL = f"""WITH {silver_cte(CLEANING)}, {silver_cte(RINSE)}, {log_cte('cleaning')}, {log_cte('rinse')},
ev AS (
  SELECT machine_id, date_trunc('hour', timestamp_start) AS b, 0 AS k,
    date_diff('minute', timestamp_start, timestamp_end) AS mins FROM cleaning_log
  UNION ALL SELECT machine_id, date_trunc('hour', timestamp), 1, NULL FROM rinse_log)
SELECT machine_id, b AS bucket_start, count(*) FILTER (WHERE k = 0)::BIGINT AS cleaning_count,
  count(*) FILTER (WHERE k = 1)::BIGINT AS rinse_count, coalesce(sum(mins), 0)::BIGINT AS cleaning_minutes
FROM ev GROUP BY 1, 2"""

MACHINE_PERFORMANCE_SQL = f"""{_ALL_LOGS_WITH},
ev AS (SELECT machine_id, 0 AS k FROM cleaning_log UNION ALL SELECT machine_id, 1 FROM rinse_log
       UNION ALL SELECT machine_id, 2 FROM product_log)
SELECT machine_id, count(*) FILTER (WHERE k = 0)::BIGINT AS cleaning_count,
  count(*) FILTER (WHERE k = 1)::BIGINT AS rinse_count, count(*) FILTER (WHERE k = 2)::BIGINT AS product_count
FROM ev GROUP BY 1"""

REGISTER_MACHINES_SQL = f"""WITH {silver_cte(PRODUCT)}, {silver_cte(CLEANING)}, {silver_cte(RINSE)}, {silver_cte(INFO)}
SELECT machine_id, 'Machine ' || machine_id AS name FROM (
  SELECT machine_id FROM silver_product UNION SELECT machine_id FROM silver_cleaning
  UNION SELECT machine_id FROM silver_rinse UNION SELECT machine_id FROM silver_info)
WHERE machine_id NOT IN (SELECT machine_id FROM machine_changes)"""


def oracles() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "daily_product_counts": DAILY_PRODUCT_COUNTS_SQL,
        "product_popularity": PRODUCT_POPULARITY_SQL,
        "quality_metrics": QUALITY_METRICS_SQL,
        "maintenance_patterns": MAINTENANCE_PATTERNS_SQL,
        "profile_parsing": PROFILE_PARSING_SQL,
        "duplicate_records": DUPLICATE_RECORDS_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "unseen_records": UNSEEN_RECORDS_SQL,
        "sample_records": SAMPLE_RECORDS_SQL,
        "daily_snapshot": DAILY_SNAPSHOT_SQL,
        "infer_members": INFER_MEMBERS_SQL,
        "upsert_lookups": UPSERT_LOOKUPS_SQL,
        "dim_date": DIM_DATE_SQL,
        "machine_history": MACHINE_HISTORY_SQL,
        "load_history": LOAD_HISTORY_SQL,
        "discover_files": DISCOVER_FILES_SQL,
        "route_feeds": ROUTE_FEEDS_SQL,
        "new_files": NEW_FILES_SQL,
        "scan_lines": SCAN_LINES_SQL,
        "parse_positional": PARSE_POSITIONAL_SQL,
        "profile_lines": PROFILE_LINES_SQL,
        "buckets_5min": BUCKETS_5MIN_SQL,
        "buckets_hourly": BUCKETS_HOURLY_SQL,
        "align_feeds": ALIGN_FEEDS_SQL,
        "machine_performance": MACHINE_PERFORMANCE_SQL,
        "register_machines": REGISTER_MACHINES_SQL,
    }
