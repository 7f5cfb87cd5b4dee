"""Reference SQL (DuckDB) for the queries, as an independent statement of
what each returns. The source tables are registered as views under their
own names and the rules are evaluated as of 2025-06-30.

Each constant is one standalone query named for what it computes. They are
assembled from a few shared pieces (number parsing, the blank test, the
findings of all rules), written out in plain SQL.
"""

from __future__ import annotations

from recordsieve.presets.biochar import SPECS

AS_OF = "DATE '2025-06-30'"
FLAG = "'FLAGGED → VALIDATION_QUEUE'"
FIXED = "'AUTO-FIXED → CLEANED'"
ALLOWED = "('Application-Pure Biochar', 'Application-Charged Biochar', 'Sale-Pure Biochar', 'Sale-Charged Biochar')"


def trim_st(x: str) -> str:
    """Trim spaces and tabs only."""
    return rf"regexp_replace({x}, '^[ \t]+|[ \t]+$', '', 'g')"


def num(x: str) -> str:
    """Plain decimal with an optional decimal comma, else NULL."""
    t = f"replace({trim_st(x)}, ',', '.')"
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def blank(x: str) -> str:
    return f"({x} IS NULL OR lower({trim_st(x)}) IN ('', 'nan', 'none', 'nat'))"


def two(x: str) -> str:
    """A number as text with two decimals, ties away from zero."""
    return f"CAST(CAST(CAST(CAST({x} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR)"


def yield_pct(b: str = "biochar_amount_kg", f: str = "feedstock_amount") -> str:
    ok = f"{b} IS NOT NULL AND NOT isnan({b}) AND {f} IS NOT NULL AND NOT isnan({f}) AND {f} <> 0"
    return f"(CASE WHEN {ok} THEN round_even({b} / {f} * 100.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE END)"


def batch_date(x: str = "activity_id") -> str:
    head = f"substr({x}, 1, 6)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{6}}') THEN CAST(try_strptime("
            f"(CASE WHEN substr({x}, 1, 2) >= '69' THEN '19' ELSE '20' END) || {head}, '%Y%m%d') AS DATE) END)")


def last6(x: str) -> str:
    return f"(CASE WHEN length({x}) <= 6 THEN {x} ELSE right({x}, 6) END)"


def op_label(x: str = "username") -> str:
    m = rf"regexp_extract({x}, 'operator\.[0-9]+', 0)"
    return f"(CASE WHEN {m} <> '' THEN 'Op ' || substr({m}, 10) END)"


# ------------------------------------------------------------------ rules

RULE_COMMA_DECIMAL = f"""
SELECT 'bag_production' AS sheet, 'TYPE 1' AS anomaly_type, 'weight' AS field, bag_id AS record_id, sheet_row,
       weight AS original_value,
       CASE WHEN w IS NOT NULL THEN {FIXED} ELSE {FLAG} END AS action,
       CASE WHEN w IS NOT NULL THEN 'Decimal comma in weight ''' || weight || ''' repaired'
            ELSE 'Weight ''' || weight || ''' has a comma but is not a plain number' END AS description,
       'R1' AS rule_id, w AS suggested_value
FROM (SELECT *, {num('weight')} AS w FROM bag_production) b
WHERE contains(weight, ',')
"""


def _neg(table: str, key: str, field: str, value: str) -> str:
    return f"""
SELECT '{table}' AS sheet, 'TYPE 2' AS anomaly_type, '{field}' AS field, {key} AS record_id, sheet_row,
       CAST(value AS VARCHAR) AS original_value, {FLAG} AS action, '{field} is negative: ' || {two("value")} AS description, 'R2' AS rule_id,
       value
FROM (SELECT *, {value} AS value FROM {table}) x WHERE value < 0"""


RULE_NON_NEGATIVE = " UNION ALL ".join(
    [_neg("bag_production", "bag_id", "weight", num("weight"))]
    + [_neg("bag_production", "bag_id", c, c) for c in ("co2e_persistent", "co2e_100", "spc")]
    + [_neg("biochar_production", "activity_id", c, c) for c in ("co2e_persistent", "co2e_100", "spc")]
)

RULE_REQUIRED = f"""
SELECT 'bag_production' AS sheet, 'TYPE 3' AS anomaly_type, 'weight' AS field, bag_id AS record_id, sheet_row,
       '' AS original_value, {FLAG} AS action, 'Bag weight is missing' AS description, 'R3' AS rule_id
FROM bag_production WHERE {blank('weight')}
UNION ALL
SELECT 'biochar_production', 'TYPE 3', 'carbon_content_pct', activity_id, sheet_row, '', {FLAG},
       'Carbon content is missing', 'R3'
FROM biochar_production WHERE carbon_content_pct IS NULL OR isnan(carbon_content_pct)
"""

RULE_UNIQUE_KEY = f"""
WITH c AS (SELECT bag_id, count(*) AS copies FROM bag_production WHERE NOT {blank('bag_id')}
           GROUP BY bag_id HAVING count(*) >= 2)
SELECT 'bag_production' AS sheet, 'TYPE 4' AS anomaly_type, 'bag_id' AS field, b.bag_id AS record_id, b.sheet_row,
       b.bag_id AS original_value, {FLAG} AS action, 'Bag id appears in ' || c.copies || ' rows' AS description,
       'R4' AS rule_id, c.copies
FROM bag_production b JOIN c ON b.bag_id = c.bag_id
"""


def _future_ts(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS sheet, 'TYPE 5' AS anomaly_type, 'Timestamp' AS field, {key} AS record_id, sheet_row,
       strftime("Timestamp", '%Y-%m-%d %H:%M:%S') AS original_value, {FLAG} AS action,
       'Submitted after 2025-06-30' AS description, 'R5a' AS rule_id
FROM {table} WHERE CAST("Timestamp" AS DATE) > {AS_OF}"""


RULE_FUTURE_TIMESTAMP = " UNION ALL ".join([
    _future_ts("biochar_production", "activity_id"), _future_ts("bag_production", "bag_id"),
    _future_ts("biochar_application", "activity_id"), _future_ts("bag_application", "bag_id"),
])

RULE_FUTURE_EVENT_DATE = f"""
SELECT 'biochar_application' AS sheet, 'TYPE 5' AS anomaly_type, 'application_date' AS field, activity_id AS record_id,
       sheet_row, CAST(application_date AS VARCHAR) AS original_value, {FLAG} AS action,
       'Application dated after 2025-06-30' AS description, 'R5b' AS rule_id
FROM biochar_application WHERE application_date > {AS_OF}
"""

RULE_DATE_GAP = f"""
SELECT 'biochar_application' AS sheet, 'TYPE 5' AS anomaly_type, 'application_date' AS field, activity_id AS record_id,
       sheet_row, CAST(application_date AS VARCHAR) AS original_value, {FLAG} AS action,
       'Applied ' || gap || ' days after submission (limit 30)' AS description, 'R5c' AS rule_id,
       CAST(gap AS INTEGER) AS gap_days
FROM (SELECT *, date_diff('day', CAST("Timestamp" AS DATE), application_date) AS gap FROM biochar_application) a
WHERE gap > 30
"""

RULE_ALLOWED_VALUES = f"""
SELECT 'biochar_application' AS sheet, 'TYPE 6' AS anomaly_type, 'application_type' AS field, activity_id AS record_id,
       sheet_row, application_type AS original_value, {FLAG} AS action,
       'Application type is not one of the allowed values' AS description, 'R6' AS rule_id
FROM biochar_application WHERE NOT coalesce(application_type IN {ALLOWED}, false)
"""

RULE_FOREIGN_KEY = f"""
SELECT 'bag_application' AS sheet, 'TYPE 7' AS anomaly_type, 'bag_id' AS field, a.bag_id AS record_id, a.sheet_row,
       a.bag_id AS original_value, {FLAG} AS action, 'Applied bag was never produced' AS description, 'R7' AS rule_id
FROM bag_application a
WHERE NOT {blank('a.bag_id')}
  AND NOT EXISTS (SELECT 1 FROM bag_production p WHERE p.bag_id = a.bag_id AND NOT {blank('p.bag_id')})
"""

_REF_WEIGHT = f"""ref AS (
  SELECT bag_id, arg_max(w, sheet_row) AS w
  FROM (SELECT bag_id, sheet_row, {num('weight')} AS w FROM bag_production WHERE NOT {blank('bag_id')}) p
  WHERE w IS NOT NULL GROUP BY bag_id)"""

RULE_RELATIVE_DIFFERENCE = f"""
WITH {_REF_WEIGHT}
SELECT 'bag_application' AS sheet, 'TYPE 8' AS anomaly_type, 'bag_weight' AS field, a.bag_id AS record_id, a.sheet_row,
       CAST(a.bag_weight AS VARCHAR) AS original_value, {FLAG} AS action,
       'bag_weight is ' || {two('a.bag_weight')} || ' kg, the produced weight ' || {two('ref.w')} || ' kg: a difference of '
         || {two('a.bag_weight - ref.w')} || ' kg (limit 5%)' AS description, 'R8' AS rule_id,
       ref.w AS reference_weight, abs(a.bag_weight - ref.w) / ref.w AS relative_difference
FROM bag_application a JOIN ref ON a.bag_id = ref.bag_id
WHERE NOT {blank('a.bag_id')} AND a.bag_weight IS NOT NULL AND ref.w <> 0
  AND abs(a.bag_weight - ref.w) / ref.w > 0.05
"""

_BAG_SUMS = f"""s AS (
  SELECT production_id AS activity_id, SUM(CAST(w AS DECIMAL(28,6))) AS total
  FROM (SELECT production_id, {num('weight')} AS w FROM bag_production
        WHERE NOT {blank('bag_id')} AND NOT {blank('production_id')}) p
  WHERE w IS NOT NULL GROUP BY production_id)"""

RULE_SUM_RECONCILIATION = f"""
WITH {_BAG_SUMS}
SELECT 'bag_production' AS sheet, 'TYPE 9' AS anomaly_type, 'biochar_amount_kg vs sum(bag weights)' AS field,
       b.activity_id AS record_id, b.sheet_row, 'bags_sum=' || CAST(CAST(s.total AS DECIMAL(38,2)) AS VARCHAR) AS original_value, {FLAG} AS action,
       'biochar_amount_kg vs sum(bag weights): ' || {two('b.biochar_amount_kg')} || ' kg declared, ' || {two('s.total')}
         || ' kg in bags, a difference of ' || {two('CAST(s.total AS DOUBLE) - b.biochar_amount_kg')} || ' kg (limit 0.01 kg)' AS description, 'R9' AS rule_id,
       CAST(s.total AS DOUBLE) AS bag_total, b.biochar_amount_kg AS declared
FROM biochar_production b JOIN s ON b.activity_id = s.activity_id
WHERE NOT {blank('b.activity_id')} AND b.biochar_amount_kg IS NOT NULL AND NOT isnan(b.biochar_amount_kg)
  AND abs(s.total - CAST(b.biochar_amount_kg AS DECIMAL(28,6))) > 0.01
"""

_SHARED = f"""pairs AS (
  SELECT DISTINCT bag_id, application_id FROM bag_application
  WHERE NOT {blank('bag_id')} AND NOT {blank('application_id')}),
shared AS (SELECT bag_id, list_sort(list(application_id)) AS ids FROM pairs GROUP BY bag_id HAVING count(*) >= 2)"""

RULE_SINGLE_OWNER = f"""
WITH {_SHARED}
SELECT 'bag_application' AS sheet, 'TYPE 10' AS anomaly_type, 'bag_id / application_id' AS field, a.bag_id AS record_id,
       a.sheet_row, a.bag_id AS original_value, {FLAG} AS action,
       'Bag is used by ' || len(s.ids) || ' applications' AS description, 'R10' AS rule_id, s.ids AS application_ids
FROM bag_application a JOIN shared s ON a.bag_id = s.bag_id
WHERE NOT {blank('a.bag_id')}
"""

RULE_SQL = {
    "R1": RULE_COMMA_DECIMAL, "R2": RULE_NON_NEGATIVE, "R3": RULE_REQUIRED, "R4": RULE_UNIQUE_KEY,
    "R5a": RULE_FUTURE_TIMESTAMP, "R5b": RULE_FUTURE_EVENT_DATE, "R5c": RULE_DATE_GAP, "R6": RULE_ALLOWED_VALUES,
    "R7": RULE_FOREIGN_KEY, "R8": RULE_RELATIVE_DIFFERENCE, "R9": RULE_SUM_RECONCILIATION, "R10": RULE_SINGLE_OWNER,
}

# Every finding in the combined shape, as one CTE body.
_ALL_FINDINGS = " UNION ALL ".join(
    f"""SELECT '{rid}' AS rule_id, {i + 1} AS rule_order, sheet, anomaly_type, field, record_id, sheet_row,
       original_value, action, description, {'suggested_value' if rid == 'R1' else 'CAST(NULL AS DOUBLE)'} AS suggested_value
FROM ({sql}) r{i}"""
    for i, (rid, sql) in enumerate(RULE_SQL.items())
)


def with_findings(body: str) -> str:
    """A query over the findings; a comma in front adds more named tables."""
    return f"WITH findings AS ({_ALL_FINDINGS})\n{body}"


_SOURCE_ROWS = f"""source_rows AS (
  SELECT 'biochar_production' AS sheet, sheet_row, activity_id AS record_key, CAST(NULL AS DOUBLE) AS weight, username
  FROM biochar_production
  UNION ALL SELECT 'bag_production', sheet_row, bag_id, {num('weight')}, username FROM bag_production
  UNION ALL SELECT 'biochar_application', sheet_row, activity_id, NULL, username FROM biochar_application
  UNION ALL SELECT 'bag_application', sheet_row, bag_id, NULL, username FROM bag_application)"""

_REMOVED = f"""removed AS (
  SELECT DISTINCT sheet, sheet_row FROM findings WHERE action = {FLAG} AND rule_id <> 'R9')"""

_COUNTS = """counts AS (
  SELECT 'biochar_production' AS sheet, count(*) AS n FROM biochar_production
  UNION ALL SELECT 'bag_production', count(*) FROM bag_production
  UNION ALL SELECT 'biochar_application', count(*) FROM biochar_application
  UNION ALL SELECT 'bag_application', count(*) FROM bag_application)"""

UNION_FINDINGS = with_findings("""
SELECT rule_id, CAST(rule_order AS INTEGER) AS rule_order, sheet, anomaly_type, field, record_id, sheet_row,
       original_value, action, description FROM findings""")

SPLIT_BY_ACTION = with_findings(f"""
SELECT rule_id, sheet, field, sheet_row, action, action = {FLAG} AS needs_review FROM findings""")

ROUTE_BY_ROW = with_findings(f""", {_SOURCE_ROWS}, {_REMOVED}
SELECT r.sheet, r.sheet_row, r.weight,
       CASE WHEN EXISTS (SELECT 1 FROM findings f WHERE f.rule_id = 'R1' AND f.sheet = r.sheet AND f.sheet_row = r.sheet_row)
            THEN 'Passed validation; weight comma repaired' ELSE 'Passed validation' END AS cleaning_note
FROM source_rows r
WHERE NOT EXISTS (SELECT 1 FROM removed x WHERE x.sheet = r.sheet AND x.sheet_row = r.sheet_row)""")

REJECTED_ROWS = with_findings(f"""
SELECT sheet, sheet_row, list(rule_id ORDER BY rule_order) AS rule_ids
FROM (SELECT DISTINCT sheet, sheet_row, rule_id, rule_order FROM findings WHERE action = {FLAG} AND rule_id <> 'R9') d
GROUP BY sheet, sheet_row""")

ROUTE_BY_RECORD = with_findings(f""", {_SOURCE_ROWS},
bad AS (SELECT * FROM findings WHERE action = {FLAG} AND rule_id <> 'R9')
SELECT r.sheet, r.sheet_row, r.weight FROM source_rows r
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.sheet = r.sheet AND NOT {blank('b.record_id')}
                  AND NOT {blank('r.record_key')} AND b.record_id = r.record_key)
  AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.sheet = r.sheet AND {blank('b.record_id')} AND b.sheet_row = r.sheet_row)""")

BEFORE_AFTER_COUNTS = with_findings(f""", {_REMOVED}, {_COUNTS}
SELECT c.sheet, c.n AS input_rows, c.n - coalesce(x.k, 0) AS cleaned_rows, coalesce(x.k, 0) AS removed_rows
FROM counts c LEFT JOIN (SELECT sheet, count(*) AS k FROM removed GROUP BY sheet) x ON c.sheet = x.sheet""")

WRITE_CLEANED = with_findings(f""", {_REMOVED}, {_COUNTS}
SELECT CASE c.sheet WHEN 'biochar_production' THEN 'CLEANED_prod_batch' WHEN 'bag_production' THEN 'CLEANED_bag_prod'
       WHEN 'biochar_application' THEN 'CLEANED_app_batch' ELSE 'CLEANED_bag_app' END AS table_name,
       c.n - coalesce(x.k, 0) AS rows
FROM counts c LEFT JOIN (SELECT sheet, count(*) AS k FROM removed GROUP BY sheet) x ON c.sheet = x.sheet""")

FINDINGS_BY_RULE = with_findings(f"""
SELECT rule_id, CAST(rule_order AS INTEGER) AS rule_order, anomaly_type, count(*) AS findings,
       count(*) FILTER (WHERE action = {FIXED}) AS auto_fixed, count(*) FILTER (WHERE action = {FLAG}) AS flagged,
       (SELECT list(s ORDER BY p)[1:2] FROM (SELECT DISTINCT sheet AS s,
            CASE sheet WHEN 'biochar_production' THEN 0 WHEN 'bag_production' THEN 1
                       WHEN 'biochar_application' THEN 2 ELSE 3 END AS p
            FROM findings f2 WHERE f2.rule_id = f.rule_id) t) AS tables
FROM findings f GROUP BY rule_id, rule_order, anomaly_type""")

FINDINGS_BY_TABLE = with_findings("""
SELECT sheet, count(*) AS findings, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM findings) AS share_pct
FROM findings GROUP BY sheet""")

FINDINGS_TOTALS = with_findings(f"""
SELECT count(*) AS total, count(*) FILTER (WHERE action = {FIXED}) AS auto_fixed,
       count(*) FILTER (WHERE action = {FLAG}) AS needs_review, count(DISTINCT anomaly_type) AS rule_types_hit
FROM findings""")

TOP_OFFENDING_RECORDS = with_findings(f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, record_id) AS INTEGER) AS rank, record_id, n AS findings
FROM (SELECT record_id, count(*) AS n FROM findings WHERE NOT {blank('record_id')} GROUP BY record_id) t
ORDER BY n DESC, record_id LIMIT 10""")

FINDINGS_PER_BATCH = with_findings(f""",
ids AS (SELECT DISTINCT activity_id AS batch_id FROM biochar_production WHERE NOT {blank('activity_id')}),
bagn AS (SELECT production_id AS batch_id, count(*) AS bags FROM bag_production GROUP BY production_id),
parts AS (
  SELECT b.activity_id AS batch_id FROM findings f JOIN biochar_production b ON f.sheet = 'biochar_production'
    AND f.sheet_row = b.sheet_row
  UNION ALL SELECT p.production_id FROM findings f JOIN bag_production p ON f.sheet = 'bag_production'
    AND f.rule_id <> 'R9' AND f.sheet_row = p.sheet_row
  UNION ALL SELECT record_id FROM findings WHERE rule_id = 'R9'),
fb AS (SELECT batch_id, count(*) AS findings FROM parts GROUP BY batch_id)
SELECT i.batch_id, coalesce(bagn.bags, 0) AS bags, coalesce(fb.findings, 0) AS findings
FROM ids i LEFT JOIN bagn ON i.batch_id = bagn.batch_id LEFT JOIN fb ON i.batch_id = fb.batch_id""")

REVIEW_PREVIEW = with_findings(f""",
flagged AS (SELECT * FROM findings WHERE action = {FLAG})
SELECT CAST(row_number() OVER (ORDER BY rule_order, sheet, sheet_row, field) AS INTEGER) AS position, rule_id, sheet,
       sheet_row, record_id, description,
       CASE WHEN length(description) <= 70 THEN description ELSE substr(description, 1, 67) || '...' END
         AS short_description,
       greatest((SELECT count(*) FROM flagged) - 10, 0) AS remaining
FROM flagged ORDER BY rule_order, sheet, sheet_row, field LIMIT 10""")

ALERT_DIGEST = with_findings(f""",
new AS (SELECT * FROM findings f WHERE NOT EXISTS (
  SELECT 1 FROM validation_queue q WHERE q.Sheet IS NOT DISTINCT FROM f.sheet
    AND q.anomaly_type IS NOT DISTINCT FROM f.anomaly_type AND q.Record_ID IS NOT DISTINCT FROM f.record_id))
SELECT (SELECT count(*) FROM new) AS new_findings, anomaly_type, count(*) AS flagged
FROM findings WHERE action = {FLAG} AND (SELECT count(*) FROM new) > 0
GROUP BY anomaly_type""")

FINDINGS_BY_OPERATOR = with_findings(f""", {_SOURCE_ROWS},
att AS (SELECT f.action, f.rule_id, r.sheet, r.sheet_row, r.username FROM findings f
        JOIN source_rows r ON r.sheet = CASE WHEN f.rule_id = 'R9' THEN 'biochar_production' ELSE f.sheet END
         AND r.sheet_row = f.sheet_row),
ent AS (SELECT username, count(*) AS rows_entered FROM source_rows GROUP BY username)
SELECT a.username, count(*) AS findings, count(*) FILTER (WHERE action = {FLAG}) AS flagged,
       count(DISTINCT CASE WHEN action = {FLAG} THEN a.sheet || '#' || a.sheet_row END) AS rows_flagged,
       coalesce(max(e.rows_entered), 0) AS rows_entered
FROM att a LEFT JOIN ent e ON a.username IS NOT DISTINCT FROM e.username
GROUP BY a.username""")

RUN_LOG_BY_RULE_COUNTS = with_findings(f""", {_REMOVED}, {_COUNTS}
SELECT c.sheet AS Sheet_Processed, c.n AS Records_In, c.n - coalesce((SELECT count(*) FROM removed x WHERE x.sheet = c.sheet), 0)
         AS Records_Clean,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.action = {FLAG}) AS Records_Flagged,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.rule_id = 'R1') AS Errors_Comma_Decimal,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.rule_id = 'R2') AS Errors_Negative,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.rule_id = 'R3') AS Errors_Missing_Critical,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.rule_id = 'R4') AS Errors_Duplicate_Bag,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.rule_id = 'R7') AS Errors_Orphan_Bag,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.rule_id = 'R8') AS Errors_Weight_Discrepancy,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.rule_id IN ('R5a', 'R5b', 'R5c'))
         AS Errors_Future_Date,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.rule_id = 'R6') AS Errors_Invalid_Category
FROM counts c""")

RUN_LOG_SUMMARY_COUNTS = with_findings(f""", {_COUNTS}
SELECT c.sheet AS sheet_processed, c.n AS total_rows_input,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet) AS anomalies_detected,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.action = {FIXED}) AS auto_fixed,
       (SELECT count(*) FROM findings f WHERE f.sheet = c.sheet AND f.action = {FLAG}) AS flagged_for_review,
       coalesce((SELECT string_agg(t, ', ' ORDER BY CAST(substr(t, 6) AS INTEGER)) FROM
                 (SELECT DISTINCT anomaly_type AS t FROM findings f WHERE f.sheet = c.sheet) d), '')
         AS anomaly_types_found
FROM counts c""")

# --------------------------------------------------------------- lookups

KEY_COUNTS = f"SELECT bag_id, count(*) AS rows FROM bag_production WHERE NOT {blank('bag_id')} GROUP BY bag_id"

KEY_SET = f"SELECT DISTINCT bag_id FROM bag_production WHERE NOT {blank('bag_id')}"

LAST_VALUE_BY_KEY = f"""
SELECT bag_id, max(sheet_row) AS sheet_row, arg_max(w, sheet_row) AS weight
FROM (SELECT bag_id, sheet_row, {num('weight')} AS w FROM bag_production WHERE NOT {blank('bag_id')}) p
WHERE w IS NOT NULL GROUP BY bag_id"""

CHILD_SUMS = f"""
SELECT production_id, count(*) AS bags, CAST(SUM(CAST(w AS DECIMAL(28,6))) AS DOUBLE) AS total_weight
FROM (SELECT production_id, {num('weight')} AS w FROM bag_production
      WHERE NOT {blank('bag_id')} AND NOT {blank('production_id')}) p
WHERE w IS NOT NULL GROUP BY production_id"""

OWNERS_BY_KEY = f"""
SELECT bag_id, list_sort(list(application_id)) AS application_ids, count(*) AS owners
FROM (SELECT DISTINCT bag_id, application_id FROM bag_application
      WHERE NOT {blank('bag_id')} AND NOT {blank('application_id')}) p
GROUP BY bag_id"""

DEDUP_KEEP_FIRST = f"""
SELECT * FROM bag_production b
WHERE {blank('b.bag_id')}
   OR b.sheet_row = (SELECT min(sheet_row) FROM bag_production c WHERE c.bag_id = b.bag_id)"""

DECLARED_KEY_CHECK = f"""
SELECT 'bag_production.production_id' AS relation, sheet_row, production_id AS key_value FROM bag_production b
WHERE NOT {blank('production_id')} AND NOT EXISTS (
  SELECT 1 FROM biochar_production p WHERE p.activity_id = b.production_id AND NOT {blank('p.activity_id')})
UNION ALL
SELECT 'bag_application.application_id', sheet_row, application_id FROM bag_application a
WHERE NOT {blank('application_id')} AND NOT EXISTS (
  SELECT 1 FROM biochar_application p WHERE p.activity_id = a.application_id AND NOT {blank('p.activity_id')})"""

# --------------------------------------------------------- normalisation

NORMALIZE_NUMBERS = f"SELECT sheet_row, weight, {num('weight')} AS weight_value FROM bag_production"

NORMALIZE_BLANKS = f"""
SELECT sheet_row, {blank('bag_id')} AS bag_id_blank, {blank('production_id')} AS production_id_blank,
       {blank('weight')} AS weight_blank FROM bag_production"""

NORMALIZE_DATES = """
SELECT 'biochar_production' AS sheet, sheet_row, CAST("Timestamp" AS DATE) AS day, CAST(NULL AS DATE) AS event_date
FROM biochar_production
UNION ALL SELECT 'bag_production', sheet_row, CAST("Timestamp" AS DATE), NULL FROM bag_production
UNION ALL SELECT 'biochar_application', sheet_row, CAST("Timestamp" AS DATE), application_date FROM biochar_application
UNION ALL SELECT 'bag_application', sheet_row, CAST("Timestamp" AS DATE), NULL FROM bag_application"""

DERIVE_YIELD = f"SELECT sheet_row, activity_id, {yield_pct()} AS yield_pct FROM biochar_production"

DERIVE_ID_PARTS = f"""
SELECT sheet_row, activity_id, {batch_date()} AS batch_date, {last6('activity_id')} AS label FROM biochar_production"""

DERIVE_OPERATOR = rf"""
SELECT sheet_row, username, NULLIF(regexp_extract(username, 'operator\.[0-9]+', 0), '') AS operator,
       {op_label()} AS operator_label FROM biochar_production"""

CONFORM_COLUMNS = f"""
SELECT strftime("Timestamp", '%Y-%m-%d %H:%M:%S') AS "Timestamp", username, bag_id, production_id,
       {num('weight')} AS weight, co2e_persistent, co2e_100, ch4, spc, margin_of_safety, electricity_emission,
       feedstock_type, sheet_row FROM bag_production"""

SCAN_TABLE_SET = """
SELECT 'biochar_production' AS table_name, count(*) AS rows, 24 AS columns FROM biochar_production
UNION ALL SELECT 'bag_production', count(*), 13 FROM bag_production
UNION ALL SELECT 'biochar_application', count(*), 22 FROM biochar_application
UNION ALL SELECT 'bag_application', count(*), 16 FROM bag_application"""

# -------------------------------------------------------- queue and log

_RES = f"NULLIF(lower({trim_st('Resolution')}), '')"

REVIEW_BACKLOG = f"""
SELECT Sheet, anomaly_type, count(*) FILTER (WHERE r IS NULL) AS open_items,
       count(*) FILTER (WHERE r = 'approved') AS approved, count(*) FILTER (WHERE r = 'rejected') AS rejected,
       count(*) FILTER (WHERE r = 'corrected') AS corrected,
       count(*) FILTER (WHERE r IS NOT NULL AND r NOT IN ('approved', 'rejected', 'corrected')) AS other_resolution,
       min(detected_at) FILTER (WHERE r IS NULL) AS oldest_open
FROM (SELECT *, {_RES} AS r FROM validation_queue) q GROUP BY Sheet, anomaly_type"""

QUEUE_TREND = f"""
SELECT CAST(detected_at AS DATE) AS day, anomaly_type, count(*) AS queued,
       count(*) FILTER (WHERE action = {FIXED}) AS auto_fixed, count(*) FILTER (WHERE r IS NULL) AS open
FROM (SELECT *, {_RES} AS r FROM validation_queue) q GROUP BY CAST(detected_at AS DATE), anomaly_type"""

QUEUE_CURRENT_VIEW = f"""
WITH q AS (SELECT *, {_RES} AS r FROM validation_queue),
ids AS (SELECT activity_id AS id FROM biochar_production UNION SELECT bag_id FROM bag_production
        UNION SELECT activity_id FROM biochar_application UNION SELECT bag_id FROM bag_application),
latest AS (
  SELECT Sheet, anomaly_type, Record_ID, r FROM (
    SELECT Sheet, anomaly_type, Record_ID, r, row_number() OVER (
      PARTITION BY Sheet, anomaly_type, Record_ID
      ORDER BY detected_at DESC, Resolved_At DESC NULLS LAST, r ASC) AS k
    FROM q WHERE r IS NOT NULL) t WHERE k = 1)
SELECT g.Sheet, g.anomaly_type, g.Record_ID, g.times_queued, g.first_detected, g.last_detected,
       l.r AS latest_resolution, EXISTS (SELECT 1 FROM ids WHERE ids.id = g.Record_ID) AS record_exists
FROM (SELECT Sheet, anomaly_type, Record_ID, count(*) AS times_queued, min(detected_at) AS first_detected,
             max(detected_at) AS last_detected FROM q GROUP BY Sheet, anomaly_type, Record_ID) g
LEFT JOIN latest l ON g.Sheet IS NOT DISTINCT FROM l.Sheet AND g.anomaly_type IS NOT DISTINCT FROM l.anomaly_type
  AND g.Record_ID IS NOT DISTINCT FROM l.Record_ID"""

RUN_LOG_TREND = """
SELECT CAST(date_trunc('month', Run_Timestamp) AS DATE) AS month, Sheet_Processed AS sheet,
       count(DISTINCT Run_Timestamp) AS runs, sum(Records_In) AS records_in, sum(Records_Clean) AS records_clean,
       sum(Records_Flagged) AS records_flagged,
       CASE WHEN sum(Records_In) = 0 THEN NULL ELSE CAST(sum(Records_Flagged) AS DOUBLE) / sum(Records_In) END
         AS flagged_share
FROM (SELECT DISTINCT * FROM automation_log) l
GROUP BY CAST(date_trunc('month', Run_Timestamp) AS DATE), Sheet_Processed"""

# ------------------------------------------------------------ profiling

PROFILE_NUMERIC = f"""
WITH v AS (
  SELECT 'biochar_production' AS table_name, 'biochar_amount_kg' AS column_name, biochar_amount_kg AS x FROM biochar_production
  UNION ALL SELECT 'biochar_production', 'carbon_content_pct', carbon_content_pct FROM biochar_production
  UNION ALL SELECT 'biochar_production', 'feedstock_amount', feedstock_amount FROM biochar_production
  UNION ALL SELECT 'biochar_production', 'co2e_persistent', co2e_persistent FROM biochar_production
  UNION ALL SELECT 'biochar_production', 'co2e_100', co2e_100 FROM biochar_production
  UNION ALL SELECT 'bag_production', 'weight', {num('weight')} FROM bag_production)
SELECT table_name, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)) t GROUP BY table_name, column_name"""

PROFILE_DIRTY_NUMBERS = f"""
SELECT (SELECT min({num('weight')}) FROM bag_production) AS min_weight,
       (SELECT count(*) FROM bag_production WHERE contains(weight, ',')) AS comma_rows,
       coalesce((SELECT list_sort(list(DISTINCT weight)) FROM bag_production WHERE contains(weight, ',')), [])
         AS comma_values"""

PROFILE_VALUE_COUNTS = """
SELECT column_name, value, count, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER)
         AS rank
FROM (SELECT 'feedstock_type' AS column_name, feedstock_type AS value, count(*) AS count FROM biochar_production
      WHERE feedstock_type IS NOT NULL GROUP BY feedstock_type
      UNION ALL
      SELECT 'application_type', application_type, count(*) FROM biochar_application
      WHERE application_type IS NOT NULL GROUP BY application_type) t"""

PROFILE_HISTOGRAM = f"""
WITH v AS (SELECT feedstock_type, {num('weight')} AS x FROM bag_production),
v2 AS (SELECT * FROM v WHERE x IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v2),
b AS (SELECT feedstock_type, CAST(CASE WHEN r.hi = r.lo THEN 1
            ELSE least(20, 1 + floor((x - r.lo) / ((r.hi - r.lo) / 20.0::DOUBLE))) END AS INTEGER) AS bin
      FROM v2, r WHERE feedstock_type IS NOT NULL),
g AS (SELECT DISTINCT feedstock_type FROM b)
SELECT g.feedstock_type, CAST(s.bin AS INTEGER) AS bin, r.lo + (s.bin - 1) * ((r.hi - r.lo) / 20.0::DOUBLE) AS lower,
       r.lo + s.bin * ((r.hi - r.lo) / 20.0::DOUBLE) AS upper,
       (SELECT count(*) FROM b WHERE b.feedstock_type = g.feedstock_type AND b.bin = s.bin) AS count
FROM g, r, range(1, 21) s(bin)"""

PROFILE_FILTER_DOMAINS = f"""
SELECT (SELECT list_sort(list(DISTINCT feedstock_type)) FROM biochar_production WHERE feedstock_type IS NOT NULL)
         AS feedstocks,
       (SELECT list_sort(list(DISTINCT username)) FROM biochar_production WHERE username IS NOT NULL) AS users,
       (SELECT min({batch_date()}) FROM biochar_production) AS first_batch_date,
       (SELECT max({batch_date()}) FROM biochar_production) AS last_batch_date"""


# ------------------------------------------------------------- analytics

YIELD_BY_FEEDSTOCK = f"""
SELECT feedstock_type, avg({yield_pct()}) AS mean_yield, coalesce(sum(biochar_amount_kg), 0) AS total_kg,
       avg(CASE WHEN NOT isnan(carbon_content_pct) THEN carbon_content_pct END) AS mean_carbon,
       coalesce(sum(co2e_persistent), 0) AS total_co2e, count(activity_id) AS batches
FROM biochar_production WHERE feedstock_type IS NOT NULL GROUP BY feedstock_type"""

BEST_FEEDSTOCK = f"""
WITH y AS ({YIELD_BY_FEEDSTOCK})
SELECT (SELECT feedstock_type FROM y WHERE mean_yield IS NOT NULL ORDER BY mean_yield DESC, feedstock_type LIMIT 1)
         AS best_yield_feedstock,
       (SELECT max(mean_yield) FROM y) AS best_yield_pct,
       (SELECT feedstock_type FROM y WHERE mean_carbon IS NOT NULL ORDER BY mean_carbon DESC, feedstock_type LIMIT 1)
         AS best_carbon_feedstock,
       (SELECT max(mean_carbon) FROM y) AS best_carbon_pct"""

BATCH_DETAIL = f"""
SELECT sheet_row, activity_id, feedstock_type, biochar_amount_kg,
       CASE WHEN NOT isnan(carbon_content_pct) THEN carbon_content_pct END AS carbon, co2e_persistent,
       {yield_pct()} AS yield_pct, number_of_bags, {op_label()} AS operator_label,
       (carbon_content_pct IS NULL OR isnan(carbon_content_pct)) AS missing_carbon
FROM biochar_production"""

APPLICATION_MIX = f"""
SELECT application_type, count(activity_id) AS events, coalesce(sum(total_weight), 0) AS weight,
       CAST(coalesce(sum(number_of_bags), 0) AS BIGINT) AS bags, application_type IN {ALLOWED} AS valid
FROM biochar_application WHERE application_type IS NOT NULL GROUP BY application_type"""

_FILTERED = f"""kept AS (
  SELECT *, {batch_date()} AS batch_date FROM biochar_production
  WHERE feedstock_type IN ('Rice straw', 'Sawdust')
    AND {batch_date()} BETWEEN DATE '2023-07-01' AND DATE '2024-06-30')"""

FILTER_BATCHES = f"""WITH {_FILTERED}
SELECT sheet_row, activity_id, feedstock_type, username, batch_date FROM kept"""

BAGS_OF_BATCHES = f"""WITH {_FILTERED}
SELECT sheet_row, bag_id, production_id FROM bag_production b
WHERE EXISTS (SELECT 1 FROM kept k WHERE k.activity_id = b.production_id)"""

HEADLINE_KPIS = f"""WITH {_FILTERED},
kb AS (SELECT * FROM bag_production b WHERE EXISTS (SELECT 1 FROM kept k WHERE k.activity_id = b.production_id))
SELECT coalesce((SELECT sum(biochar_amount_kg) FROM kept), 0) AS total_kg,
       coalesce((SELECT sum(co2e_persistent) FROM kept), 0) AS total_co2e_kg,
       coalesce((SELECT sum(co2e_persistent) FROM kept), 0) / 1000.0::DOUBLE AS total_co2e_t,
       (SELECT avg({yield_pct()}) FROM kept) AS mean_yield,
       (SELECT count(*) FROM kept) AS batches, (SELECT count(*) FROM kb) AS bags,
       coalesce((SELECT sum(total_weight) FROM biochar_application), 0) AS applied_kg,
       CAST(coalesce((SELECT sum(number_of_bags) FROM biochar_application), 0) AS BIGINT) AS applied_bags"""

PRODUCTION_TREND = f"""
SELECT batch_date, feedstock_type, coalesce(sum(biochar_amount_kg), 0) AS output_kg,
       coalesce(sum(co2e_persistent), 0) AS co2e_kg, count(*) AS batches
FROM (SELECT *, {batch_date()} AS batch_date FROM biochar_production) b
WHERE batch_date IS NOT NULL AND feedstock_type IS NOT NULL GROUP BY batch_date, feedstock_type"""

FEEDSTOCK_SHARE = """
WITH per AS (SELECT feedstock_type, coalesce(sum(biochar_amount_kg), 0) AS total_kg FROM biochar_production
             WHERE feedstock_type IS NOT NULL GROUP BY feedstock_type)
SELECT feedstock_type, total_kg,
       CASE WHEN (SELECT sum(total_kg) FROM per) = 0 THEN NULL
            ELSE 100.0::DOUBLE * total_kg / (SELECT sum(total_kg) FROM per) END AS share_pct
FROM per"""

CARBON_RANKING = f"""
SELECT row_number() OVER (ORDER BY c DESC NULLS LAST, sheet_row) AS rank, sheet_row, activity_id,
       {last6('activity_id')} AS label, coalesce(c, 0.0) AS carbon_shown, c IS NULL AS missing,
       coalesce(c > 50, false) AS above_line
FROM (SELECT *, CASE WHEN NOT isnan(carbon_content_pct) THEN carbon_content_pct END AS c FROM biochar_production) b"""

CO2E_BY_OPERATOR = f"""
SELECT username, coalesce(sum(co2e_persistent), 0) AS total_co2e, count(activity_id) AS batches,
       {op_label()} AS operator_label
FROM biochar_production WHERE username IS NOT NULL GROUP BY username"""

APPLICATION_EVENTS = f"""
SELECT sheet_row, activity_id, application_type,
       replace(replace(application_type, 'Application-', ''), 'Sale-', 'Sale: ') AS type_label,
       number_of_bags, total_weight, application_date, coalesce(application_type IN {ALLOWED}, false) AS valid
FROM biochar_application"""

BAGS_PER_EVENT = f"""
SELECT application_id, count(bag_id) AS bags, coalesce(sum(bag_weight), 0) AS total_weight,
       {last6('application_id')} AS event_label
FROM bag_application WHERE application_id IS NOT NULL GROUP BY application_id"""

SIZE_YIELD_CORRELATION_STATS = f"""
WITH p AS (SELECT CAST(number_of_bags AS DOUBLE) AS x, {yield_pct()} AS y FROM biochar_production),
q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
a AS (SELECT count(*) AS n, CASE WHEN stddev_samp(x) * stddev_samp(y) = 0 THEN NULL
                                 ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r FROM q)
SELECT n, r, CASE WHEN n >= 3 AND r IS NOT NULL AND abs(r) <> 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t,
       CASE WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.7 THEN 'medium' WHEN r IS NOT NULL THEN 'strong' END AS strength
FROM a"""

CARBON_CO2E_TREND = """
WITH p AS (SELECT carbon_content_pct AS x, co2e_persistent AS y FROM biochar_production
           WHERE carbon_content_pct IS NOT NULL AND NOT isnan(carbon_content_pct)
             AND co2e_persistent IS NOT NULL AND NOT isnan(co2e_persistent)),
f AS (SELECT count(*) AS n, CASE WHEN var_samp(x) = 0 THEN NULL ELSE covar_samp(x, y) / var_samp(x) END AS slope,
             avg(x) AS mx, avg(y) AS my, min(x) AS lo, max(x) AS hi FROM p)
SELECT CAST(s.step AS INTEGER) AS step, lo + s.step * (hi - lo) / 49.0::DOUBLE AS x,
       slope * (lo + s.step * (hi - lo) / 49.0::DOUBLE) + (my - slope * mx) AS y,
       n, slope, my - slope * mx AS intercept
FROM f, range(0, 50) s(step) WHERE n > 0"""

SIZE_RISK_TREND = with_findings(f""",
ids AS (SELECT DISTINCT activity_id AS batch_id FROM biochar_production WHERE NOT {blank('activity_id')}),
bagn AS (SELECT production_id AS batch_id, count(*) AS bags FROM bag_production GROUP BY production_id),
parts AS (
  SELECT b.activity_id AS batch_id FROM findings f JOIN biochar_production b ON f.sheet = 'biochar_production'
    AND f.sheet_row = b.sheet_row
  UNION ALL SELECT p.production_id FROM findings f JOIN bag_production p ON f.sheet = 'bag_production'
    AND f.rule_id <> 'R9' AND f.sheet_row = p.sheet_row
  UNION ALL SELECT record_id FROM findings WHERE rule_id = 'R9'),
fb AS (SELECT batch_id, count(*) AS findings FROM parts GROUP BY batch_id),
pts AS (SELECT CAST(coalesce(bagn.bags, 0) AS DOUBLE) AS x, CAST(coalesce(fb.findings, 0) AS DOUBLE) AS y
        FROM ids i LEFT JOIN bagn ON i.batch_id = bagn.batch_id LEFT JOIN fb ON i.batch_id = fb.batch_id),
f2 AS (SELECT count(*) AS n, CASE WHEN var_samp(x) = 0 THEN NULL ELSE covar_samp(x, y) / var_samp(x) END AS slope,
              avg(x) AS mx, avg(y) AS my FROM pts)
SELECT n, slope, my - slope * mx AS intercept FROM f2""")

BATCH_MASS_BALANCE = f"""
WITH ids AS (SELECT activity_id AS batch_id,
                    sum(CASE WHEN NOT isnan(biochar_amount_kg) THEN biochar_amount_kg END) AS declared
             FROM biochar_production WHERE NOT {blank('activity_id')} GROUP BY activity_id),
bg AS (SELECT production_id AS batch_id, sum(w) AS bagged_kg, count(*) AS bags
       FROM (SELECT production_id, {num('weight')} AS w FROM bag_production) p WHERE w IS NOT NULL GROUP BY production_id),
ap AS (SELECT production_id AS batch_id, coalesce(sum(bag_weight), 0) AS applied_kg, count(*) AS applied_bags
       FROM bag_application GROUP BY production_id)
SELECT i.batch_id, i.declared, coalesce(bg.bagged_kg, 0) AS bagged_kg, coalesce(bg.bags, 0) AS bags,
       coalesce(ap.applied_kg, 0) AS applied_kg, coalesce(ap.applied_bags, 0) AS applied_bags
FROM ids i LEFT JOIN bg ON i.batch_id = bg.batch_id LEFT JOIN ap ON i.batch_id = ap.batch_id"""


APPLICATION_RECONCILIATION = f"""
WITH used AS (SELECT application_id AS activity_id, count(*) AS applied_bags,
                     sum(CAST(bag_weight AS DECIMAL(28,6))) AS applied_kg
              FROM bag_application WHERE NOT {blank('application_id')} GROUP BY application_id)
SELECT a.sheet_row, a.activity_id, a.number_of_bags AS declared_bags, coalesce(u.applied_bags, 0) AS applied_bags,
       a.total_weight AS declared_kg, CAST(coalesce(u.applied_kg, 0) AS DOUBLE) AS applied_kg,
       coalesce(a.number_of_bags <> coalesce(u.applied_bags, 0), coalesce(u.applied_bags, 0) > 0) AS bags_differ,
       coalesce(abs(CAST(a.total_weight AS DECIMAL(28,6)) - coalesce(u.applied_kg, 0)) > 0.01,
                coalesce(u.applied_kg, 0) <> 0) AS weight_differs
FROM biochar_application a LEFT JOIN used u ON a.activity_id = u.activity_id
WHERE NOT {blank('a.activity_id')}"""

DECLARED_BAG_COUNT_CHECK = f"""
WITH counted AS (SELECT production_id AS activity_id, count(*) AS bag_rows FROM bag_production
                 WHERE NOT {blank('production_id')} GROUP BY production_id)
SELECT * FROM (
  SELECT b.sheet_row, b.activity_id, b.number_of_bags AS declared_bags, coalesce(c.bag_rows, 0) AS bag_rows,
         coalesce(c.bag_rows, 0) - b.number_of_bags AS difference
  FROM biochar_production b LEFT JOIN counted c ON b.activity_id = c.activity_id
  WHERE NOT {blank('b.activity_id')}) t
WHERE coalesce(declared_bags <> bag_rows, bag_rows > 0)"""


def _resubmitted(table: str) -> str:
    cols = [c for c in SPECS[table].columns if c != "sheet_row"]
    q = ", ".join(f'"{c}"' for c in cols)
    same = " AND ".join(f't."{c}" IS NOT DISTINCT FROM g."{c}"' for c in cols)
    return f"""
SELECT '{table}' AS sheet, t.sheet_row, g.first_row AS original_sheet_row, g.copies
FROM {table} t JOIN (SELECT {q}, min(sheet_row) AS first_row, count(*) AS copies FROM {table}
                     GROUP BY {q} HAVING count(*) > 1) g ON {same}
WHERE t.sheet_row <> g.first_row"""


RESUBMITTED_ROWS = " UNION ALL ".join(_resubmitted(n) for n in
                                      ("biochar_production", "bag_production", "biochar_application", "bag_application"))

# Query name -> reference SQL.
MEASURED_FINDINGS = f"""
SELECT r.rule_id, r.sheet, r.field, r.sheet_row, r.record_id, r.value AS measured, CAST(NULL AS DOUBLE) AS expected,
       CAST(NULL AS DOUBLE) AS difference, CASE r.sheet WHEN 'bag_production' THEN b.username ELSE p.username END AS username, r.description
FROM ({RULE_NON_NEGATIVE}) r LEFT JOIN bag_production b ON r.sheet_row = b.sheet_row AND r.sheet = 'bag_production'
LEFT JOIN biochar_production p ON r.sheet_row = p.sheet_row AND r.sheet = 'biochar_production'
UNION ALL
SELECT r.rule_id, r.sheet, r.field, r.sheet_row, r.record_id, a.bag_weight, r.reference_weight, a.bag_weight - r.reference_weight,
       a.username, r.description
FROM ({RULE_RELATIVE_DIFFERENCE}) r JOIN bag_application a ON r.sheet_row = a.sheet_row
UNION ALL
SELECT r.rule_id, r.sheet, r.field, r.sheet_row, r.record_id, r.bag_total, r.declared, r.bag_total - r.declared, p.username, r.description
FROM ({RULE_SUM_RECONCILIATION}) r JOIN biochar_production p ON r.sheet_row = p.sheet_row
"""

QUEUE_RECHECK = with_findings(f"""
SELECT q.Sheet, q.anomaly_type, q.Record_ID, q.open_items, q.now AS findings_now,
       CASE WHEN q.open_items > 0 AND q.now > 0 THEN 'open' WHEN q.open_items > 0 THEN 'closable' WHEN q.now > 0 THEN 'recurring' ELSE 'closed' END AS status
FROM (SELECT Sheet, anomaly_type, Record_ID, count(*) FILTER ({_RES} IS NULL) AS open_items,
             (SELECT count(*) FROM findings f WHERE f.sheet IS NOT DISTINCT FROM v.Sheet AND f.anomaly_type IS NOT DISTINCT FROM v.anomaly_type
                AND f.record_id IS NOT DISTINCT FROM v.Record_ID) AS now
      FROM validation_queue v GROUP BY Sheet, anomaly_type, Record_ID) q""")

APPLY_REVIEW_DECISIONS = with_findings(f"""
SELECT f.sheet, f.sheet_row, count(*) AS findings, count(v.latest_resolution) AS approved, count(*) = count(v.latest_resolution) AS released
FROM findings f LEFT JOIN (SELECT * FROM ({QUEUE_CURRENT_VIEW}) c WHERE latest_resolution = 'approved') v
  ON f.sheet = v.Sheet AND f.anomaly_type = v.anomaly_type AND f.record_id = v.Record_ID
WHERE f.action = {FLAG} AND f.rule_id <> 'R9' GROUP BY f.sheet, f.sheet_row""")

CO2E_CLAIM_REPORT = with_findings(f"""
, {_REMOVED},
latest AS (SELECT * FROM biochar_production WHERE NOT {blank('activity_id')}
           QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY sheet_row DESC) = 1),
b AS (SELECT CAST(date_trunc('month', {batch_date()}) AS DATE) AS month, carbon_content_pct IS NULL OR isnan(carbon_content_pct) AS no_carbon,
             CASE WHEN co2e_persistent >= 0 AND NOT isnan(co2e_persistent) THEN co2e_persistent END AS v,
             EXISTS (SELECT 1 FROM removed r WHERE r.sheet = 'biochar_production' AND r.sheet_row = l.sheet_row) AS held FROM latest l)
SELECT month, count(*) AS batches, coalesce(sum(v) FILTER (NOT held), 0) AS claimable_co2e, coalesce(sum(v) FILTER (held), 0) AS withheld_co2e,
       coalesce(sum(v) FILTER (held AND no_carbon), 0) AS missing_carbon_co2e, count(*) - count(v) AS unknown_co2e
FROM b GROUP BY month""".lstrip())

QUALITY_SCORECARD = with_findings(f"""
, {_REMOVED},
s AS (SELECT 'biochar_production' AS sheet, sheet_row, activity_id AS batch, "Timestamp" AS ts FROM biochar_production
      UNION ALL SELECT 'bag_production', sheet_row, production_id, "Timestamp" FROM bag_production
      UNION ALL SELECT 'biochar_application', sheet_row, NULL, "Timestamp" FROM biochar_application
      UNION ALL SELECT 'bag_application', sheet_row, production_id, "Timestamp" FROM bag_application),
m AS (SELECT s.*, r.sheet_row IS NULL AS clean FROM s LEFT JOIN removed r ON s.sheet = r.sheet AND s.sheet_row = r.sheet_row)
SELECT 'batch' AS level, batch AS name, count(*) AS rows, count(*) FILTER (clean) AS clean_rows, 100.0::DOUBLE * count(*) FILTER (clean) / count(*) AS score
FROM m WHERE NOT {blank('batch')} AND batch IN (SELECT activity_id FROM biochar_production WHERE activity_id IS NOT NULL) GROUP BY batch
UNION ALL
SELECT 'month', coalesce(strftime(ts, '%Y-%m'), 'unknown'), count(*), count(*) FILTER (clean), 100.0::DOUBLE * count(*) FILTER (clean) / count(*)
FROM m GROUP BY 2""".lstrip())

BAG_CUSTODY_TRACE = f"""
WITH ids AS (SELECT bag_id FROM bag_production UNION SELECT bag_id FROM bag_application),
p AS (SELECT bag_id, coalesce(list_sort(list(DISTINCT production_id) FILTER (NOT {blank('production_id')})), []) AS ids FROM bag_production GROUP BY bag_id),
a AS (SELECT bag_id, coalesce(list_sort(list(DISTINCT application_id) FILTER (NOT {blank('application_id')})), []) AS ids FROM bag_application GROUP BY bag_id)
SELECT i.bag_id, coalesce(p.ids, []) AS batch_ids, coalesce(a.ids, []) AS application_ids,
       CASE WHEN p.bag_id IS NULL THEN 'never produced' WHEN a.bag_id IS NULL THEN 'in stock' WHEN len(a.ids) >= 2 THEN 'several applications'
            WHEN len(p.ids) = 1 AND len(a.ids) = 1 AND p.ids[1] IN (SELECT activity_id FROM biochar_production WHERE activity_id IS NOT NULL)
             AND a.ids[1] IN (SELECT activity_id FROM biochar_application WHERE activity_id IS NOT NULL) THEN 'traced' ELSE 'broken' END AS status
FROM ids i LEFT JOIN p ON i.bag_id = p.bag_id LEFT JOIN a ON i.bag_id = a.bag_id WHERE NOT {blank('i.bag_id')}"""


def _changes(spec) -> str:
    """Changed cells of one table, column by column. Values are left out, as
    engines write numbers and times in different ways."""
    key = spec.record_key
    return " UNION ALL ".join(f"""
SELECT '{spec.name}' AS sheet, {key} AS record_id, sheet_row, before AS previous_sheet_row, '{c}' AS column_name
FROM (SELECT {key}, sheet_row, "{c}" AS new, lag(sheet_row) OVER w AS before, lag("{c}") OVER w AS old FROM {spec.name}
      WHERE NOT {blank(key)} WINDOW w AS (PARTITION BY {key} ORDER BY sheet_row)) x
WHERE before IS NOT NULL AND old IS DISTINCT FROM new""" for c in spec.columns if c not in (key, "sheet_row"))


REENTRY_CHANGES = " UNION ALL ".join(_changes(SPECS[n]) for n in ("biochar_production", "bag_production", "biochar_application", "bag_application"))

SCAN_VERDICTS = f"""
WITH s AS (SELECT *, NOT {blank('bag_id')} AND NOT {blank('application_id')} AS valid FROM bag_application),
f AS (SELECT bag_id, min(sheet_row) AS sheet_row, arg_min(application_id, sheet_row) AS application_id FROM s
      WHERE valid AND bag_id IN (SELECT bag_id FROM bag_production WHERE bag_id IS NOT NULL) GROUP BY bag_id)
SELECT s.sheet_row, s.application_id, s.bag_id, CASE WHEN NOT s.valid THEN 'no id' WHEN f.bag_id IS NULL THEN 'unknown bag'
       WHEN f.sheet_row = s.sheet_row THEN 'accepted' WHEN f.application_id = s.application_id THEN 'repeat' ELSE 'conflict' END AS verdict
FROM s LEFT JOIN f ON s.bag_id = f.bag_id"""

REFERENCE_SQL = {
    "measured_findings": MEASURED_FINDINGS,
    "queue_recheck": QUEUE_RECHECK,
    "apply_review_decisions": APPLY_REVIEW_DECISIONS,
    "co2e_claim_report": CO2E_CLAIM_REPORT,
    "quality_scorecard": QUALITY_SCORECARD,
    "bag_custody_trace": BAG_CUSTODY_TRACE,
    "reentry_changes": REENTRY_CHANGES,
    "rule_comma_decimal": RULE_COMMA_DECIMAL,
    "rule_non_negative": RULE_NON_NEGATIVE,
    "rule_required": RULE_REQUIRED,
    "rule_unique_key": RULE_UNIQUE_KEY,
    "rule_future_timestamp": RULE_FUTURE_TIMESTAMP,
    "rule_future_event_date": RULE_FUTURE_EVENT_DATE,
    "rule_date_gap": RULE_DATE_GAP,
    "rule_allowed_values": RULE_ALLOWED_VALUES,
    "rule_foreign_key": RULE_FOREIGN_KEY,
    "rule_relative_difference": RULE_RELATIVE_DIFFERENCE,
    "rule_sum_reconciliation": RULE_SUM_RECONCILIATION,
    "rule_single_owner": RULE_SINGLE_OWNER,
    "union_findings": UNION_FINDINGS,
    "split_by_action": SPLIT_BY_ACTION,
    "route_by_row": ROUTE_BY_ROW,
    "rejected_rows": REJECTED_ROWS,
    "route_by_record": ROUTE_BY_RECORD,
    "before_after_counts": BEFORE_AFTER_COUNTS,
    "write_cleaned": WRITE_CLEANED,
    "findings_by_rule": FINDINGS_BY_RULE,
    "findings_by_table": FINDINGS_BY_TABLE,
    "findings_totals": FINDINGS_TOTALS,
    "top_offending_records": TOP_OFFENDING_RECORDS,
    "findings_per_batch": FINDINGS_PER_BATCH,
    "review_preview": REVIEW_PREVIEW,
    "alert_digest": ALERT_DIGEST,
    "findings_by_operator": FINDINGS_BY_OPERATOR,
    "run_log_by_rule": RUN_LOG_BY_RULE_COUNTS,
    "run_log_summary": RUN_LOG_SUMMARY_COUNTS,
    "key_counts": KEY_COUNTS,
    "key_set": KEY_SET,
    "last_value_by_key": LAST_VALUE_BY_KEY,
    "child_sums": CHILD_SUMS,
    "owners_by_key": OWNERS_BY_KEY,
    "dedup_keep_first": DEDUP_KEEP_FIRST,
    "declared_key_check": DECLARED_KEY_CHECK,
    "normalize_numbers": NORMALIZE_NUMBERS,
    "normalize_blanks": NORMALIZE_BLANKS,
    "normalize_dates": NORMALIZE_DATES,
    "derive_yield": DERIVE_YIELD,
    "derive_id_parts": DERIVE_ID_PARTS,
    "derive_operator": DERIVE_OPERATOR,
    "conform_columns": CONFORM_COLUMNS,
    "scan_table_set": SCAN_TABLE_SET,
    "review_backlog": REVIEW_BACKLOG,
    "queue_trend": QUEUE_TREND,
    "queue_current_view": QUEUE_CURRENT_VIEW,
    "run_log_trend": RUN_LOG_TREND,
    "profile_numeric": PROFILE_NUMERIC,
    "profile_dirty_numbers": PROFILE_DIRTY_NUMBERS,
    "profile_value_counts": PROFILE_VALUE_COUNTS,
    "profile_histogram": PROFILE_HISTOGRAM,
    "profile_filter_domains": PROFILE_FILTER_DOMAINS,
    "yield_by_feedstock": YIELD_BY_FEEDSTOCK,
    "best_feedstock": BEST_FEEDSTOCK,
    "batch_detail": BATCH_DETAIL,
    "application_mix": APPLICATION_MIX,
    "filter_batches": FILTER_BATCHES,
    "bags_of_batches": BAGS_OF_BATCHES,
    "headline_kpis": HEADLINE_KPIS,
    "production_trend": PRODUCTION_TREND,
    "feedstock_share": FEEDSTOCK_SHARE,
    "carbon_ranking": CARBON_RANKING,
    "co2e_by_operator": CO2E_BY_OPERATOR,
    "application_events": APPLICATION_EVENTS,
    "bags_per_event": BAGS_PER_EVENT,
    "size_yield_correlation": SIZE_YIELD_CORRELATION_STATS,
    "carbon_co2e_trend": CARBON_CO2E_TREND,
    "size_risk_trend": SIZE_RISK_TREND,
    "batch_mass_balance": BATCH_MASS_BALANCE,
    "application_reconciliation": APPLICATION_RECONCILIATION,
    "declared_bag_count_check": DECLARED_BAG_COUNT_CHECK,
    "resubmitted_rows": RESUBMITTED_ROWS,
}

# Columns a query fills with run-specific text or clock values (or that the
# reference SQL leaves out); comparisons skip them.
UNCOMPARED = {
    "reentry_changes": ("old_value", "new_value"),
    "run_log_by_rule": ("Run_Timestamp", "Action_Taken", "Notes"),
    "run_log_summary": ("run_timestamp", "duration_seconds", "status", "error_message"),
    "size_yield_correlation": ("p_value",),
}


def fully_comparable() -> dict[str, str]:
    """The reference SQL of queries whose every column it states (no clock
    values or run-specific text)."""
    return {name: sql for name, sql in REFERENCE_SQL.items() if name not in UNCOMPARED}
