"""Independent statements of what the deterministic queries return, as DuckDB SQL.

Each constant is a complete DuckDB query over the tables registered as views
under their own names (``customer_details``, ``purchases``, ``feedback``,
``landed_objects``, ``run_events``, ``ops_metrics``, ``tone_labels``). They are
written from the queries' definitions, not from the Spark code, and the tests
compare every Spark query with its statement here. Shared steps are SQL
fragments joined into each statement.

Unicode whitespace is spelled out as ``[\\t\\n\\x{0B}\\f\\r\\x{85}\\p{Z}]``
because DuckDB's ``\\s`` only covers ASCII.
"""

from __future__ import annotations

import re

WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
NON_WS = r"[^\t\n\x{0B}\f\r\x{85}\p{Z}]"

CUSTOMERS_CHECKED = rf"""
cust_base AS (
  SELECT source_file, uploaded_at, record_pos, CustomerID, Name, City, Email,
         regexp_replace(CustomerID, '^{WS}+|{WS}+$', '', 'g') AS id_s
  FROM customer_details),
cust_key AS (
  SELECT *, CASE WHEN regexp_full_match(id_s, '[0-9]+') THEN TRY_CAST(id_s AS BIGINT) END AS k
  FROM cust_base),
cust_checked AS (
  SELECT source_file, uploaded_at, record_pos, CustomerID, Name, City, Email, k AS customer_key,
    CASE WHEN CustomerID IS NULL OR Name IS NULL OR City IS NULL THEN 'missing_field'
         WHEN k IS NULL THEN 'bad_id'
         WHEN NOT regexp_matches(Name, '{NON_WS}') THEN 'blank_name'
         WHEN NOT regexp_matches(City, '{NON_WS}') THEN 'blank_city' END AS reject_reason
  FROM cust_key)"""

PURCHASES_CHECKED = rf"""
pur_base AS (
  SELECT source_file, uploaded_at, record_pos, element,
         COALESCE(json_valid(element) AND json_type(element) = 'OBJECT', false) AS is_obj
  FROM purchases),
pur_fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(element, '$.CustomerID') END AS id_t,
    CASE WHEN is_obj THEN element->>'$.CustomerID' END AS id_x,
    CASE WHEN is_obj THEN json_type(element, '$.Amount') END AS amt_t,
    CASE WHEN is_obj THEN element->>'$.Amount' END AS amt_x,
    CASE WHEN is_obj THEN json_type(element, '$.Product') END AS prod_t,
    CASE WHEN is_obj THEN element->>'$.Product' END AS prod_x,
    CASE WHEN is_obj THEN json_type(element, '$.Date') END AS date_t,
    CASE WHEN is_obj THEN element->>'$.Date' END AS date_x
  FROM pur_base),
pur_typed AS (
  SELECT *,
    CASE WHEN id_t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(id_x AS BIGINT) >= 0 THEN TRY_CAST(id_x AS BIGINT)
         WHEN id_t = 'VARCHAR' AND regexp_full_match(id_x, '[0-9]+') THEN TRY_CAST(id_x AS BIGINT) END AS k,
    CASE WHEN amt_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(amt_x AS DOUBLE)
         WHEN amt_t = 'VARCHAR' AND regexp_full_match(amt_x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(amt_x AS DOUBLE) END AS amt,
    CASE WHEN date_t = 'VARCHAR' AND regexp_full_match(date_x, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
           AND TRY_CAST(split_part(date_x, '-', 1) AS INT) >= 1
         THEN make_date(TRY_CAST(split_part(date_x, '-', 1) AS INT), 1, 1) END AS y1
  FROM pur_fields),
pur_dates AS (
  SELECT *,
    CASE WHEN y1 IS NOT NULL
          AND TRY_CAST(split_part(date_x, '-', 2) AS INT) BETWEEN 1 AND 12
          AND TRY_CAST(split_part(date_x, '-', 3) AS INT) BETWEEN 1 AND
              day(last_day(make_date(year(y1), TRY_CAST(split_part(date_x, '-', 2) AS INT), 1)))
         THEN make_date(year(y1), TRY_CAST(split_part(date_x, '-', 2) AS INT), TRY_CAST(split_part(date_x, '-', 3) AS INT))
    END AS d
  FROM pur_typed),
pur_checked AS (
  SELECT source_file, uploaded_at, record_pos, element, k AS customer_key,
    CASE WHEN NOT is_obj THEN 'not_object'
         WHEN k IS NULL THEN 'bad_id'
         WHEN NOT COALESCE(amt > 0 AND isfinite(amt), false) THEN 'bad_amount'
         WHEN NOT COALESCE(prod_t = 'VARCHAR' AND regexp_matches(prod_x, '{NON_WS}'), false) THEN 'bad_product'
         WHEN d IS NULL THEN 'bad_date' END AS reject_reason,
    amt, prod_x, date_x, d, id_t, id_x, amt_t, date_t
  FROM pur_dates),
pur_valid AS (
  SELECT source_file, uploaded_at, record_pos, customer_key, amt AS Amount, prod_x AS Product,
         date_x AS PurchaseRawDate, d AS PurchaseDate
  FROM pur_checked WHERE reject_reason IS NULL)"""

FEEDBACK_CHECKED = rf"""
fb_base AS (
  SELECT source_file, uploaded_at, record_pos, CustomerID, Rating AS RawRating, Feedback, Channel,
    CASE WHEN regexp_full_match(CustomerID, '[0-9]+') THEN TRY_CAST(CustomerID AS BIGINT) END AS k,
    regexp_extract(Rating, '^{WS}*\+?([0-9]+){WS}*$', 1) AS r_digits
  FROM feedback),
fb_checked AS (
  SELECT source_file, uploaded_at, record_pos, CustomerID, RawRating, Feedback, Channel,
    CASE WHEN k IS NULL THEN 'bad_id'
         WHEN NOT COALESCE(r_digits <> '' AND TRY_CAST(r_digits AS INT) BETWEEN 1 AND 5, false) THEN 'bad_rating'
         WHEN Feedback IS NULL OR NOT regexp_matches(Feedback, '{NON_WS}') THEN 'blank_feedback' END AS reject_reason,
    k, TRY_CAST(r_digits AS INT) AS r
  FROM fb_base)"""


def _current(table: str, suffix: str) -> str:
    return f"""(SELECT * FROM {table} t WHERE ends_with(source_file, '{suffix}') AND uploaded_at =
      (SELECT max(uploaded_at) FROM {table} u WHERE u.source_file = t.source_file))"""


CLEAN = rf"""
cur_cust AS (SELECT c.* FROM cust_checked c JOIN (SELECT DISTINCT source_file, uploaded_at FROM {_current('customer_details', '.xml')}) v USING (source_file, uploaded_at)),
cur_pur AS (SELECT p.* FROM pur_checked p JOIN (SELECT DISTINCT source_file, uploaded_at FROM {_current('purchases', '.json')}) v USING (source_file, uploaded_at)),
cur_fb AS (SELECT f.* FROM fb_checked f JOIN (SELECT DISTINCT source_file, uploaded_at FROM {_current('feedback', '.csv')}) v USING (source_file, uploaded_at)),
d_cust AS (
  SELECT customer_key, Name, City, source_file, uploaded_at, record_pos FROM cur_cust WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY uploaded_at, source_file, record_pos) = 1),
d_pur AS (
  SELECT customer_key, prod_x AS Product, d AS PurchaseDate, amt AS Amount, date_x AS PurchaseRawDate,
         source_file, uploaded_at, record_pos
  FROM cur_pur WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY customer_key, prod_x, d ORDER BY uploaded_at, source_file, record_pos) = 1),
d_fb AS (
  SELECT k AS customer_key, Feedback, r AS Rating, source_file, uploaded_at, record_pos
  FROM cur_fb WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY k, Feedback ORDER BY uploaded_at, source_file, record_pos) = 1),
ids AS (SELECT DISTINCT customer_key FROM d_cust),
k_pur AS (SELECT * FROM d_pur WHERE customer_key IN (SELECT customer_key FROM ids)),
k_fb AS (SELECT * FROM d_fb WHERE customer_key IN (SELECT customer_key FROM ids)),
p_roll AS (
  SELECT customer_key AS CustomerID,
         CAST(sum(CAST(Amount AS DECIMAL(38, 12))) AS DOUBLE) AS TotalSpend,
         count(*) AS PurchaseCount, max(PurchaseDate) AS LastPurchaseDate
  FROM k_pur GROUP BY customer_key),
f_roll AS (
  SELECT customer_key AS CustomerID, CAST(avg(Rating) AS DOUBLE) AS AvgRating, count(Feedback) AS FeedbackCount
  FROM k_fb GROUP BY customer_key),
wide AS (
  SELECT c.customer_key AS CustomerID, c.Name, c.City, p.Amount, p.Product, p.PurchaseRawDate, p.PurchaseDate,
         f.Rating, f.Feedback
  FROM d_cust c LEFT JOIN k_pur p ON p.customer_key = c.customer_key
                LEFT JOIN k_fb f ON f.customer_key = c.customer_key),
wide_r AS (
  SELECT w.*, pr.TotalSpend, pr.PurchaseCount, pr.LastPurchaseDate, fr.AvgRating, fr.FeedbackCount
  FROM wide w LEFT JOIN p_roll pr USING (CustomerID) LEFT JOIN f_roll fr USING (CustomerID)),
complete AS (
  SELECT * FROM wide_r WHERE Name IS NOT NULL AND City IS NOT NULL AND Amount IS NOT NULL AND NOT isnan(Amount)
    AND Product IS NOT NULL AND PurchaseRawDate IS NOT NULL AND PurchaseDate IS NOT NULL AND Rating IS NOT NULL
    AND Feedback IS NOT NULL AND TotalSpend IS NOT NULL AND PurchaseCount IS NOT NULL AND LastPurchaseDate IS NOT NULL
    AND AvgRating IS NOT NULL AND NOT isnan(AvgRating) AND FeedbackCount IS NOT NULL),
lex AS (
  SELECT Feedback,
    CAST(len(list_filter(regexp_extract_all(lower(Feedback), '\p{{L}}+'), lambda w: w IN ('great', 'love', 'good', 'excellent')))
       - len(list_filter(regexp_extract_all(lower(Feedback), '\p{{L}}+'), lambda w: w IN ('terrible', 'poor', 'bad'))) AS INT) AS score
  FROM (SELECT DISTINCT Feedback FROM k_fb)),
labels AS (SELECT Feedback, CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS Sentiment FROM lex),
golden AS (SELECT c.*, l.Sentiment FROM complete c LEFT JOIN labels l USING (Feedback))"""

ALL = "WITH " + ",".join([CUSTOMERS_CHECKED, PURCHASES_CHECKED, FEEDBACK_CHECKED, CLEAN])

RECORDS = r"""
recs AS (
  SELECT 'customer_details' AS dataset, source_file, uploaded_at, record_pos, reject_reason FROM cur_cust
  UNION ALL SELECT 'purchases', source_file, uploaded_at, record_pos, reject_reason FROM cur_pur
  UNION ALL SELECT 'feedback', source_file, uploaded_at, record_pos, reject_reason FROM cur_fb)"""

WITH_RECORDS = ALL + "," + RECORDS

VALIDATE_CUSTOMERS = "WITH " + CUSTOMERS_CHECKED + """
SELECT source_file, uploaded_at, record_pos, CustomerID, Name, City,
       CASE WHEN customer_key IS NOT NULL THEN customer_key END AS customer_key, reject_reason
FROM cust_checked"""

VALIDATE_PURCHASES = "WITH " + PURCHASES_CHECKED + """
SELECT source_file, uploaded_at, record_pos, customer_key,
       CASE WHEN reject_reason IS NULL THEN amt END AS Amount,
       CASE WHEN reject_reason IS NULL THEN prod_x END AS Product,
       CASE WHEN reject_reason IS NULL THEN date_x END AS PurchaseRawDate,
       CASE WHEN reject_reason IS NULL THEN d END AS PurchaseDate,
       reject_reason
FROM pur_checked"""

VALIDATE_FEEDBACK = "WITH " + FEEDBACK_CHECKED + """
SELECT source_file, uploaded_at, record_pos,
       CASE WHEN reject_reason IS NULL THEN k END AS customer_key,
       CASE WHEN reject_reason IS NULL THEN r END AS Rating,
       Feedback, reject_reason
FROM fb_checked"""

RULE_POSITIVE_AMOUNT = "WITH " + PURCHASES_CHECKED + """
SELECT source_file, uploaded_at, record_pos, COALESCE(amt > 0 AND isfinite(amt), false) AS ok,
       CASE WHEN amt > 0 AND isfinite(amt) THEN amt END AS amount
FROM pur_checked"""

RULE_VALID_DATE = "WITH " + PURCHASES_CHECKED + """
SELECT source_file, uploaded_at, record_pos, CASE WHEN date_t = 'VARCHAR' THEN date_x END AS raw_date,
       d IS NOT NULL AS ok
FROM pur_checked"""

PARSE_PURCHASE_DATE = "WITH " + PURCHASES_CHECKED + """
SELECT source_file, uploaded_at, record_pos, CASE WHEN date_t = 'VARCHAR' THEN date_x END AS PurchaseRawDate,
       d AS PurchaseDate
FROM pur_checked"""

RULE_INT_RANGE = "WITH " + FEEDBACK_CHECKED + """
SELECT source_file, uploaded_at, record_pos, RawRating AS Rating,
       COALESCE(r_ok, false) AS ok, CASE WHEN r_ok THEN r END AS value
FROM (SELECT *, (TRY_CAST(r AS INT) BETWEEN 1 AND 5) AS r_ok FROM fb_checked)"""

RULE_DIGITS_ID = "WITH " + CUSTOMERS_CHECKED + "," + FEEDBACK_CHECKED + """
SELECT 'customer_details' AS dataset, source_file, uploaded_at, record_pos, CustomerID,
       k IS NOT NULL AS ok, k AS value FROM cust_key
UNION ALL
SELECT 'feedback', source_file, uploaded_at, record_pos, CustomerID, k IS NOT NULL, k FROM fb_base"""

RULE_NON_BLANK = rf"""
SELECT 'customer_details' AS dataset, source_file, uploaded_at, record_pos, 'Name' AS field,
       COALESCE(regexp_matches(Name, '{NON_WS}'), false) AS ok FROM customer_details
UNION ALL SELECT 'customer_details', source_file, uploaded_at, record_pos, 'City',
       COALESCE(regexp_matches(City, '{NON_WS}'), false) FROM customer_details
UNION ALL SELECT 'feedback', source_file, uploaded_at, record_pos, 'Feedback',
       COALESCE(regexp_matches(Feedback, '{NON_WS}'), false) FROM feedback"""

RULE_REQUIRED_FIELDS = r"""
SELECT 'customer_details' AS dataset, source_file, uploaded_at, record_pos,
       CustomerID IS NOT NULL AND Name IS NOT NULL AND City IS NOT NULL AS present FROM customer_details
UNION ALL
SELECT 'purchases', source_file, uploaded_at, record_pos,
       COALESCE(json_valid(element) AND json_type(element) = 'OBJECT'
         AND json_exists(element, '$.CustomerID') AND json_exists(element, '$.Amount')
         AND json_exists(element, '$.Product') AND json_exists(element, '$.Date'), false) FROM purchases
UNION ALL
SELECT 'feedback', source_file, uploaded_at, record_pos,
       CustomerID IS NOT NULL AND Rating IS NOT NULL AND Feedback IS NOT NULL FROM feedback"""

DEDUP_CUSTOMERS = ALL + " SELECT * FROM d_cust"
DEDUP_PURCHASES = ALL + " SELECT * FROM d_pur"
DEDUP_FEEDBACK = ALL + " SELECT * FROM d_fb"
DISTINCT_CUSTOMER_IDS = ALL + " SELECT * FROM ids"
KNOWN_CUSTOMER_PURCHASES = ALL + " SELECT * FROM k_pur"
KNOWN_CUSTOMER_FEEDBACK = ALL + " SELECT * FROM k_fb"
PURCHASE_ROLLUP = ALL + " SELECT * FROM p_roll"
FEEDBACK_ROLLUP = ALL + " SELECT * FROM f_roll"
RENAME_RAW_DATE = ALL + """ SELECT source_file, uploaded_at, record_pos, customer_key, prod_x AS Product, amt AS Amount,
  date_x AS PurchaseRawDate, d AS PurchaseDate FROM cur_pur WHERE reject_reason IS NULL"""
JOIN_CUSTOMER_DETAILS = ALL + " SELECT * FROM wide"
ATTACH_ROLLUPS = ALL + " SELECT * FROM wide_r"
DROP_INCOMPLETE_ROWS = ALL + " SELECT * FROM complete"
ATTACH_SENTIMENT = ALL + " SELECT * FROM golden"
GOLDEN_TABLE = ALL + " SELECT * FROM golden"
CLEAN_RECORD_COUNT = ALL + """ SELECT CAST((SELECT count(*) FROM d_cust) + (SELECT count(*) FROM k_pur)
  + (SELECT count(*) FROM k_fb) AS BIGINT) AS record_count"""
REPORT_CUSTOMER_PROFILES = ALL + """ SELECT c.customer_key AS CustomerID, c.Name, c.City, p.TotalSpend, p.PurchaseCount,
  p.LastPurchaseDate, f.AvgRating, f.FeedbackCount
  FROM d_cust c LEFT JOIN p_roll p ON p.CustomerID = c.customer_key LEFT JOIN f_roll f ON f.CustomerID = c.customer_key"""
REPORT_TOTAL_SPEND = ALL + """ SELECT City, count(*) AS customers,
  CAST(sum(CAST(TotalSpend AS DECIMAL(38, 12))) AS DOUBLE) AS total_spend
  FROM (SELECT DISTINCT CustomerID, City, TotalSpend FROM golden) GROUP BY City"""
REPORT_AVG_RATING = ALL + """ SELECT City, count(*) AS ratings, CAST(avg(Rating) AS DOUBLE) AS avg_rating
  FROM (SELECT DISTINCT CustomerID, Feedback, City, Rating FROM golden) GROUP BY City"""
REPORT_SENTIMENT_DISTRIBUTION = ALL + """ SELECT Sentiment, count(*) AS n,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
  FROM (SELECT DISTINCT CustomerID, Feedback, Sentiment FROM golden) GROUP BY Sentiment"""
CITY_MONTHLY_SPEND = ALL + """ SELECT c.City, CAST(date_trunc('month', p.PurchaseDate) AS DATE) AS month,
  CAST(sum(CAST(p.Amount AS DECIMAL(38, 12))) AS DOUBLE) AS spend, count(*) AS purchases,
  count(DISTINCT p.customer_key) AS buyers
  FROM k_pur p JOIN d_cust c ON c.customer_key = p.customer_key GROUP BY 1, 2"""
CUSTOMER_RFM_SCORES = ALL + """ SELECT CustomerID,
  CAST(max(LastPurchaseDate) OVER () - LastPurchaseDate AS INT) AS recency_days,
  CAST(1 + 5 * (rank() OVER (ORDER BY LastPurchaseDate) - 1) // count(*) OVER () AS INT) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY PurchaseCount) - 1) // count(*) OVER () AS INT) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY TotalSpend) - 1) // count(*) OVER () AS INT) AS monetary_score
  FROM p_roll"""
CUSTOMER_HISTORY = ALL + """,
states AS (
  SELECT customer_key, uploaded_at, Name, City, Email FROM cur_cust WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY customer_key, uploaded_at ORDER BY source_file DESC, record_pos DESC) = 1),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY customer_key ORDER BY uploaded_at)
  QUALIFY lag(uploaded_at) OVER w IS NULL OR Name IS DISTINCT FROM lag(Name) OVER w
    OR City IS DISTINCT FROM lag(City) OVER w OR Email IS DISTINCT FROM lag(Email) OVER w)
SELECT customer_key, CAST(row_number() OVER w AS INT) AS version, Name, City, Email,
  uploaded_at AS valid_from, lead(uploaded_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY customer_key ORDER BY uploaded_at)"""
# The profiles of all records stored before 2025.
EARLIER_PROFILES = re.sub(
    r"FROM (customer_details|purchases|feedback)\b",
    r"FROM (SELECT * FROM \1 WHERE uploaded_at < TIMESTAMP '2025-01-01')",
    REPORT_CUSTOMER_PROFILES,
)
CUSTOMER_CHANGE_FEED = f"""
SELECT coalesce(a.CustomerID, b.CustomerID) AS CustomerID,
  CASE WHEN b.CustomerID IS NULL THEN 'added' WHEN a.CustomerID IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.Name, a.City, a.TotalSpend, a.PurchaseCount, a.LastPurchaseDate, a.AvgRating, a.FeedbackCount
FROM ({EARLIER_PROFILES}) b FULL JOIN ({REPORT_CUSTOMER_PROFILES}) a ON a.CustomerID = b.CustomerID
WHERE a IS DISTINCT FROM b"""

SENTIMENT_LABEL_STORE = ALL + " SELECT * FROM labels"

LEXICON_SENTIMENT = "WITH " + FEEDBACK_CHECKED + r""",
lex AS (
  SELECT Feedback,
    CAST(len(list_filter(regexp_extract_all(lower(Feedback), '\p{L}+'), lambda w: w IN ('great', 'love', 'good', 'excellent')))
       - len(list_filter(regexp_extract_all(lower(Feedback), '\p{L}+'), lambda w: w IN ('terrible', 'poor', 'bad'))) AS INT) AS score
  FROM (SELECT DISTINCT Feedback FROM fb_checked WHERE reject_reason IS NULL))
SELECT Feedback, score, CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS Sentiment
FROM lex"""

NORMALIZE_SENTIMENT_LABEL = r"""
SELECT line, CASE WHEN contains(lower(line), 'positive') THEN 'Positive'
                  WHEN contains(lower(line), 'negative') THEN 'Negative'
                  WHEN contains(lower(line), 'neutral') THEN 'Neutral' ELSE 'Unknown' END AS Sentiment
FROM (SELECT text AS line FROM tone_labels UNION SELECT label FROM tone_labels)"""

SENTIMENT_AGREEMENT = r"""
WITH p AS (
  SELECT label,
    len(list_filter(regexp_extract_all(lower(text), '\p{L}+'), lambda w: w IN ('great', 'love', 'good', 'excellent')))
    - len(list_filter(regexp_extract_all(lower(text), '\p{L}+'), lambda w: w IN ('terrible', 'poor', 'bad'))) AS score
  FROM tone_labels)
SELECT label, count(*) AS labelled,
  count(*) FILTER (WHERE label = CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END) AS agreed,
  CAST(count(*) FILTER (WHERE label = CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END) AS DOUBLE) / count(*) AS share
FROM p GROUP BY label"""

DQ_SCORE = WITH_RECORDS + """ SELECT count(*) FILTER (WHERE reject_reason IS NULL) AS valid_records,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid_records,
  COALESCE(100.0 * count(*) FILTER (WHERE reject_reason IS NULL) / NULLIF(count(*), 0), 0.0) AS dq_score FROM recs"""
ZONE_RECORD_TOTALS = WITH_RECORDS + """ SELECT dataset, count(*) FILTER (WHERE reject_reason IS NULL) AS valid_records,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid_records FROM recs GROUP BY dataset"""
DQ_SCORE_PER_FILE = WITH_RECORDS + """ SELECT dataset, source_file, uploaded_at,
  count(*) FILTER (WHERE reject_reason IS NULL) AS valid_records,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid_records,
  100.0 * count(*) FILTER (WHERE reject_reason IS NULL) / count(*) AS dq_score
  FROM recs GROUP BY dataset, source_file, uploaded_at"""
QUARANTINE_REASON_SUMMARY = WITH_RECORDS + """ SELECT dataset, reject_reason, count(*) AS records,
  count(DISTINCT source_file) AS files FROM recs WHERE reject_reason IS NOT NULL GROUP BY dataset, reject_reason"""
VALIDATION_FAILURE_METRICS = WITH_RECORDS + """ SELECT 'DataLake/Validation' AS namespace, 'ValidationFailures' AS metric,
  1.0 AS value, 'Count' AS unit, source_file, uploaded_at AS event_time
  FROM recs GROUP BY source_file, uploaded_at HAVING count(*) FILTER (WHERE reject_reason IS NOT NULL) > 0"""
RAW_ZONE_BACKFILL = WITH_RECORDS + """ SELECT dataset, count(DISTINCT source_file) AS files,
  count(*) FILTER (WHERE reject_reason IS NULL) AS valid_records,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid_records FROM recs GROUP BY dataset"""
ROUTE_TO_ZONES = WITH_RECORDS + """ SELECT zone, regexp_replace(source_file, '^raw/', zone || '/') AS object_key, source_file, records
  FROM (SELECT CASE WHEN reject_reason IS NULL THEN 'validated' ELSE 'error' END AS zone, source_file, count(*) AS records
        FROM recs GROUP BY ALL)"""
REFRESH_WHEN_VALID = WITH_RECORDS + """ SELECT valid_records, invalid_records,
  COALESCE(100.0 * valid_records / NULLIF(valid_records + invalid_records, 0), 0.0) AS dq_score,
  invalid_records AS error_count, valid_records > 0 AS refreshed
  FROM (SELECT count(*) FILTER (WHERE reject_reason IS NULL) AS valid_records,
               count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid_records FROM recs)"""
RECORD_RECONCILIATION = WITH_RECORDS + """,
agg AS (SELECT dataset, count(*) AS raw_records, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid_records,
               count(*) FILTER (WHERE reject_reason IS NULL) AS valid_records FROM recs GROUP BY dataset),
dd AS (SELECT 'customer_details' AS dataset, count(*) AS n FROM d_cust UNION ALL SELECT 'purchases', count(*) FROM d_pur
       UNION ALL SELECT 'feedback', count(*) FROM d_fb),
kk AS (SELECT 'customer_details' AS dataset, count(*) AS n FROM d_cust UNION ALL SELECT 'purchases', count(*) FROM k_pur
       UNION ALL SELECT 'feedback', count(*) FROM k_fb)
SELECT a.dataset, raw_records, invalid_records, valid_records, valid_records - dd.n AS duplicate_records,
       dd.n - kk.n AS orphan_records, kk.n AS kept_records
FROM agg a JOIN dd USING (dataset) JOIN kk USING (dataset)"""
DUPLICATE_KEY_CONFLICTS = ALL + """,
v AS (
  SELECT 'customer_details' AS dataset, customer_key, NULL::VARCHAR AS item, NULL::DATE AS item_date,
         to_json(struct_pack(n := Name, c := City))::VARCHAR AS val FROM cur_cust WHERE reject_reason IS NULL
  UNION ALL SELECT 'purchases', customer_key, prod_x, d, CAST(amt AS VARCHAR) FROM cur_pur WHERE reject_reason IS NULL
  UNION ALL SELECT 'feedback', k, Feedback, NULL::DATE, CAST(r AS VARCHAR) FROM cur_fb WHERE reject_reason IS NULL)
SELECT dataset, customer_key, item, item_date, count(*) AS records, count(DISTINCT val) AS variants
FROM v GROUP BY dataset, customer_key, item, item_date HAVING count(DISTINCT val) >= 2"""

DEDUPE_NOTIFICATIONS = "SELECT DISTINCT * FROM landed_objects"
CURRENT_OBJECT_VERSIONS = """
SELECT object_key, arg_max(etag, (event_time, notice_id)) AS etag, max(event_time) AS event_time,
       arg_max(size_bytes, (event_time, notice_id)) AS size_bytes, count(DISTINCT (event_time, etag)) AS versions
FROM landed_objects GROUP BY object_key"""
SCAN_ZONE_BY_FORMAT = r"""
SELECT object_key,
  CASE WHEN strpos(substr(object_key, 5), '/') > 1 THEN split_part(substr(object_key, 5), '/', 1) END AS dataset,
  CASE WHEN ends_with(object_key, '.xml') THEN 'xml' WHEN ends_with(object_key, '.json') THEN 'json'
       WHEN ends_with(object_key, '.csv') THEN 'csv' ELSE 'unsupported' END AS format
FROM (SELECT DISTINCT object_key FROM landed_objects)
WHERE starts_with(object_key, 'raw/') AND NOT ends_with(object_key, '/')"""
UNSUPPORTED_ARRIVALS = r"""
SELECT object_key, reason, count(DISTINCT notice_id) AS notices FROM (
  SELECT object_key, notice_id,
    CASE WHEN ends_with(object_key, '/') THEN 'folder_marker'
         WHEN NOT starts_with(object_key, 'raw/') THEN 'outside_raw'
         WHEN NOT (ends_with(object_key, '.xml') OR ends_with(object_key, '.json') OR ends_with(object_key, '.csv'))
           THEN 'unsupported_suffix' END AS reason
  FROM landed_objects) WHERE reason IS NOT NULL GROUP BY object_key, reason"""

RUN_LEDGER = r"""
WITH e AS (SELECT DISTINCT * FROM run_events),
o AS (SELECT *, CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END AS rk FROM e)
SELECT job_id,
  arg_max(status, (written_at, rk)) AS status,
  CAST(arg_max(start_time, (written_at, rk)) FILTER (WHERE start_time IS NOT NULL) || 'Z' AS TIMESTAMPTZ) AS start_time,
  CAST(arg_max(end_time, (written_at, rk)) FILTER (WHERE end_time IS NOT NULL) || 'Z' AS TIMESTAMPTZ) AS end_time,
  arg_max(dq_score, (written_at, rk)) FILTER (WHERE dq_score IS NOT NULL) AS dq_score,
  arg_max(error_count, (written_at, rk)) FILTER (WHERE error_count IS NOT NULL) AS error_count,
  arg_max(record_count, (written_at, rk)) FILTER (WHERE record_count IS NOT NULL) AS record_count,
  arg_max(xml_path, (written_at, rk)) FILTER (WHERE xml_path IS NOT NULL) AS xml_path,
  arg_max(json_path, (written_at, rk)) FILTER (WHERE json_path IS NOT NULL) AS json_path,
  arg_max(csv_path, (written_at, rk)) FILTER (WHERE csv_path IS NOT NULL) AS csv_path,
  arg_max(error_message, (written_at, rk)) FILTER (WHERE error_message IS NOT NULL) AS error_message
FROM o GROUP BY job_id"""

STALE_RUNNING_RUNS = "WITH l AS (" + RUN_LEDGER + r""")
SELECT job_id, start_time,
  (epoch_us((SELECT max(written_at) FROM run_events)) - epoch_us(start_time)) / 3600000000.0 AS hours_running
FROM l WHERE status = 'RUNNING'
  AND (epoch_us((SELECT max(written_at) FROM run_events)) - epoch_us(start_time)) / 3600000000.0 > 24"""

THRESHOLD_ALERTS = r"""
WITH m AS (SELECT DISTINCT * FROM ops_metrics
           -- DuckDB's isnan misses some NaN bit patterns; the text form names them all
           WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'),
h AS (SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start FROM m)
SELECT 'validator_errors' AS alert, window_start, sum(value) AS value FROM h
  WHERE metric = 'Errors' AND dimension = 'validator' GROUP BY window_start HAVING sum(value) > 5
UNION ALL
SELECT 'write_failures', window_start, sum(value) FROM h WHERE metric = 'WriteFailures'
  GROUP BY window_start HAVING sum(value) > 0
UNION ALL
SELECT 'dq_failure_high', window_start, max(value) FROM h WHERE metric = 'DQFailurePercent'
  GROUP BY window_start HAVING max(value) > 20
UNION ALL
SELECT 'run_failed', to_timestamp(floor(epoch(written_at) / 3600) * 3600), CAST(count(DISTINCT job_id) AS DOUBLE)
  FROM run_events WHERE status = 'FAILED' GROUP BY 2"""

LATE_FILE_UPLOADS = WITH_RECORDS + r""" SELECT dataset, source_file, folder_month, uploaded_at, months_late FROM (
  SELECT dataset, source_file, uploaded_at,
    make_date(CAST(regexp_extract(source_file, '^raw/[^/]+/([0-9]{4})/([0-9]{2})/', 1) AS INT),
              CAST(regexp_extract(source_file, '^raw/[^/]+/([0-9]{4})/([0-9]{2})/', 2) AS INT), 1) AS folder_month
  FROM (SELECT DISTINCT dataset, source_file, uploaded_at FROM recs)
  WHERE regexp_matches(source_file, '^raw/[^/]+/[0-9]{4}/[0-9]{2}/')),
  LATERAL (SELECT CAST((year(CAST(uploaded_at AS DATE)) * 12 + month(CAST(uploaded_at AS DATE)))
                     - (year(folder_month) * 12 + month(folder_month)) AS INT) AS months_late)
  WHERE months_late >= 1"""
PURCHASE_BACKFILLS = ALL + r""" SELECT source_file, uploaded_at, count(*) AS valid_records,
  count(*) FILTER (WHERE CAST(uploaded_at AS DATE) - d > 90) AS backfilled_records,
  min(d) FILTER (WHERE CAST(uploaded_at AS DATE) - d > 90) AS oldest_purchase_date
  FROM cur_pur WHERE reject_reason IS NULL GROUP BY source_file, uploaded_at
  HAVING count(*) FILTER (WHERE CAST(uploaded_at AS DATE) - d > 90) > 0"""
NOTICE_DELIVERY_LAG = r"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS notices,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_notices,
  max((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS max_lag_seconds
FROM (SELECT DISTINCT * FROM landed_objects) GROUP BY 1"""

VALIDATE_ARRIVAL_JOB = "WITH " + ",".join([CUSTOMERS_CHECKED, PURCHASES_CHECKED, FEEDBACK_CHECKED]) + r""",
counts AS (
  SELECT source_file, uploaded_at, count(*) FILTER (WHERE reject_reason IS NULL) AS v,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS i
  FROM (SELECT source_file, uploaded_at, reject_reason FROM cust_checked WHERE ends_with(source_file, '.xml')
        UNION ALL SELECT source_file, uploaded_at, reject_reason FROM pur_checked WHERE ends_with(source_file, '.json')
        UNION ALL SELECT source_file, uploaded_at, reject_reason FROM fb_checked WHERE ends_with(source_file, '.csv'))
  GROUP BY source_file, uploaded_at),
n AS (
  SELECT DISTINCT ON (notice_id) notice_id, object_key, event_time, received_at,
    CASE WHEN starts_with(object_key, 'raw/') AND (ends_with(object_key, '.xml') OR ends_with(object_key, '.json')
              OR ends_with(object_key, '.csv')) THEN 'processed' ELSE 'unsupported' END AS status
  FROM landed_objects),
nc AS (
  SELECT n.*, CASE WHEN status = 'processed' THEN COALESCE(c.v, 0) END AS valid_records,
              CASE WHEN status = 'processed' THEN COALESCE(c.i, 0) END AS invalid_records
  FROM n LEFT JOIN counts c ON c.source_file = n.object_key AND c.uploaded_at = n.event_time),
seen AS (
  SELECT cur.notice_id, p.object_key, arg_max(p.valid_records, p.event_time) AS v, arg_max(p.invalid_records, p.event_time) AS i
  FROM nc cur JOIN nc p ON p.status = 'processed' AND (p.received_at, p.notice_id) <= (cur.received_at, cur.notice_id)
  GROUP BY cur.notice_id, p.object_key),
totals AS (SELECT notice_id, sum(v) AS tv, sum(i) AS ti FROM seen GROUP BY notice_id)
SELECT nc.notice_id, object_key, status, valid_records, invalid_records,
  CAST(COALESCE(tv, 0) AS BIGINT) AS total_valid, CAST(COALESCE(ti, 0) AS BIGINT) AS total_invalid,
  COALESCE(100.0 * tv / NULLIF(tv + ti, 0), 0.0) AS dq_score, COALESCE(tv, 0) > 0 AS launch
FROM nc LEFT JOIN totals USING (notice_id)"""

SCAN_CSV_FEEDBACK = f"""
SELECT source_file, record_pos, NULLIF(CustomerID, '') AS CustomerID, NULLIF(Rating, '') AS Rating,
       NULLIF(Feedback, '') AS Feedback, NULLIF(Channel, '') AS Channel
FROM {_current('feedback', '.csv')}"""

QUARANTINE_SPLIT = "WITH " + ",".join([CUSTOMERS_CHECKED, PURCHASES_CHECKED, FEEDBACK_CHECKED]) + r"""
SELECT 'customer_details' AS dataset, c.source_file, c.uploaded_at, c.record_pos,
  CASE WHEN c.reject_reason IS NULL THEN 'valid' ELSE 'quarantine' END AS side, c.reject_reason,
  CAST(json_object('CustomerID', d.CustomerID, 'Name', d.Name, 'City', d.City, 'Email', d.Email) AS VARCHAR) AS raw
FROM cust_checked c JOIN customer_details d USING (source_file, uploaded_at, record_pos)
UNION ALL
SELECT 'purchases', source_file, uploaded_at, record_pos,
  CASE WHEN reject_reason IS NULL THEN 'valid' ELSE 'quarantine' END, reject_reason, element
FROM pur_checked
UNION ALL
SELECT 'feedback', source_file, uploaded_at, record_pos,
  CASE WHEN reject_reason IS NULL THEN 'valid' ELSE 'quarantine' END, reject_reason,
  CAST(json_object('CustomerID', CustomerID, 'Rating', RawRating, 'Feedback', Feedback, 'Channel', Channel) AS VARCHAR)
FROM fb_checked"""

# The sinks number records by their order within the written file, which holds
# only the valid records of the current version.
SINK_CSV = ALL + r""" SELECT source_file,
  CAST(row_number() OVER (PARTITION BY source_file ORDER BY record_pos) AS INT) AS record_pos,
  NULLIF(CustomerID, '') AS CustomerID, NULLIF(RawRating, '') AS Rating, NULLIF(Feedback, '') AS Feedback,
  NULLIF(Channel, '') AS Channel
FROM cur_fb WHERE reject_reason IS NULL"""
SINK_JSON = ALL + r""" SELECT source_file,
  CAST(row_number() OVER (PARTITION BY source_file ORDER BY record_pos) AS INT) AS record_pos, element
FROM cur_pur WHERE reject_reason IS NULL"""
SINK_XML = ALL + r""" SELECT c.source_file,
  CAST(row_number() OVER (PARTITION BY c.source_file ORDER BY c.record_pos) AS INT) AS record_pos,
  c.CustomerID, c.Name, c.City, NULLIF(d.Email, '') AS Email,
  CASE WHEN len(d.Phones) > 0 THEN d.Phones END AS Phones,
  CASE WHEN coalesce(d.Address.Street, d.Address.PostalCode, d.Address.Country) IS NOT NULL THEN d.Address END AS Address
FROM cur_cust c JOIN customer_details d USING (source_file, uploaded_at, record_pos)
WHERE c.reject_reason IS NULL"""

# An empty child reads back as empty text; a missing child as null.
SCAN_XML_CUSTOMERS = f"""
SELECT source_file, record_pos, CustomerID, Name, City, Email
FROM {_current('customer_details', '.xml')}"""

PERSONS = ALL.replace("WITH ", "WITH RECURSIVE ", 1) + rf""",
person_records AS (
  SELECT r.customer_key, r.Name, r.City, r.Email, r.source_file, r.uploaded_at, r.record_pos,
    list_filter(list_transform(coalesce(c.Phones, []), lambda p: regexp_replace(p, '[^0-9]', '', 'g')), lambda p: p <> '') AS digits
  FROM cur_cust r JOIN customer_details c USING (source_file, uploaded_at, record_pos) WHERE r.reject_reason IS NULL),
told AS (
  SELECT DISTINCT customer_key, 'e' || lower(regexp_replace(Email, '^{WS}+|{WS}+$', '', 'g')) AS v FROM person_records
    WHERE regexp_matches(Email, '{NON_WS}')
  UNION SELECT customer_key, 'p' || unnest(digits) FROM person_records
  UNION SELECT customer_key, 'n' || lower(regexp_replace(Name, '^{WS}+|{WS}+$', '', 'g')) || chr(0)
    || lower(regexp_replace(City, '^{WS}+|{WS}+$', '', 'g')) FROM person_records),
person_links AS (SELECT DISTINCT a.customer_key AS a, b.customer_key AS b FROM told a JOIN told b USING (v)),
reached AS (SELECT a, b FROM person_links UNION SELECT r.a, l.b FROM reached r JOIN person_links l ON l.a = r.b),
persons AS (SELECT a AS customer_key, min(b) AS person_key, count(DISTINCT b) AS members FROM reached GROUP BY a)"""
CUSTOMER_IDENTITY_GROUPS = PERSONS + " SELECT * FROM persons"
PERSON_PROFILES = PERSONS + rf""",
person_details AS (
  SELECT person_key, list_sort(list_distinct(list(customer_key))) AS ids,
    arg_max(Name, (uploaded_at, source_file, record_pos)) AS Name,
    arg_max(City, (uploaded_at, source_file, record_pos)) AS City,
    arg_max(Email, (uploaded_at, source_file, record_pos)) FILTER (WHERE regexp_matches(Email, '{NON_WS}')) AS Email,
    list_sort(list_distinct(flatten(list(digits)))) AS phones
  FROM person_records JOIN persons USING (customer_key) GROUP BY person_key),
person_purchases AS (
  SELECT person_key, count(*) AS purchases, CAST(sum(CAST(Amount AS DECIMAL(38, 12))) AS DOUBLE) AS spend,
    max(PurchaseDate) AS last_purchase FROM k_pur JOIN persons USING (customer_key) GROUP BY person_key),
person_feedback AS (
  SELECT person_key, count(*) AS feedbacks, CAST(avg(Rating) AS DOUBLE) AS avg_rating
  FROM k_fb JOIN persons USING (customer_key) GROUP BY person_key)
SELECT d.*, coalesce(purchases, 0) AS purchases, spend, last_purchase, coalesce(feedbacks, 0) AS feedbacks, avg_rating
FROM person_details d LEFT JOIN person_purchases USING (person_key) LEFT JOIN person_feedback USING (person_key)"""
# A month's close is asked of each version anew: was it the last one stored before?
MONTH_CLOSE_RESTATEMENT = ALL + """,
closes AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month FROM pur_checked WHERE reject_reason IS NULL),
pur_versions AS (SELECT DISTINCT source_file, uploaded_at FROM purchases WHERE ends_with(source_file, '.json')),
cust_versions AS (SELECT DISTINCT source_file, uploaded_at FROM customer_details WHERE ends_with(source_file, '.xml')),
pur_then AS (
  SELECT month, source_file, max(uploaded_at) AS uploaded_at FROM closes, pur_versions
  WHERE uploaded_at < CAST(month AS TIMESTAMP) + INTERVAL 1 MONTH GROUP BY ALL),
cust_then AS (
  SELECT month, source_file, max(uploaded_at) AS uploaded_at FROM closes, cust_versions
  WHERE uploaded_at < CAST(month AS TIMESTAMP) + INTERVAL 1 MONTH GROUP BY ALL),
ids_then AS (
  SELECT DISTINCT month, customer_key FROM cust_then JOIN cust_checked USING (source_file, uploaded_at) WHERE reject_reason IS NULL),
bought_then AS (
  SELECT month, customer_key, amt FROM pur_then JOIN pur_checked USING (source_file, uploaded_at)
  WHERE reject_reason IS NULL AND date_trunc('month', d) = month
  QUALIFY row_number() OVER (PARTITION BY month, customer_key, prod_x, d ORDER BY uploaded_at, source_file, record_pos) = 1),
sums_then AS (
  SELECT month, count(*) AS n, CAST(sum(CAST(amt AS DECIMAL(38, 12))) AS DOUBLE) AS spend
  FROM bought_then SEMI JOIN ids_then USING (month, customer_key) GROUP BY month),
sums_now AS (
  SELECT CAST(date_trunc('month', PurchaseDate) AS DATE) AS month, count(*) AS n,
    CAST(sum(CAST(Amount AS DECIMAL(38, 12))) AS DOUBLE) AS spend FROM k_pur GROUP BY 1)
SELECT month, coalesce(t.n, 0) AS purchases_at_close, coalesce(w.n, 0) AS purchases_now,
  coalesce(t.spend, 0) AS spend_at_close, coalesce(w.spend, 0) AS spend_now
FROM sums_then t FULL JOIN sums_now w USING (month)"""

QUERIES = {
    "scan_xml_customers": SCAN_XML_CUSTOMERS,
    "sink_csv": SINK_CSV,
    "sink_json": SINK_JSON,
    "sink_xml": SINK_XML,
    "quarantine_split": QUARANTINE_SPLIT,
    "scan_csv_feedback": SCAN_CSV_FEEDBACK,
    "stream_running_dq": DQ_SCORE,
    "late_file_uploads": LATE_FILE_UPLOADS,
    "purchase_backfills": PURCHASE_BACKFILLS,
    "notice_delivery_lag": NOTICE_DELIVERY_LAG,
    "validate_customers": VALIDATE_CUSTOMERS,
    "validate_purchases": VALIDATE_PURCHASES,
    "validate_feedback": VALIDATE_FEEDBACK,
    "rule_positive_amount": RULE_POSITIVE_AMOUNT,
    "rule_valid_date": RULE_VALID_DATE,
    "parse_purchase_date": PARSE_PURCHASE_DATE,
    "rule_int_range": RULE_INT_RANGE,
    "rule_digits_id": RULE_DIGITS_ID,
    "rule_non_blank": RULE_NON_BLANK,
    "rule_required_fields": RULE_REQUIRED_FIELDS,
    "dedup_customers": DEDUP_CUSTOMERS,
    "dedup_purchases": DEDUP_PURCHASES,
    "dedup_feedback": DEDUP_FEEDBACK,
    "distinct_customer_ids": DISTINCT_CUSTOMER_IDS,
    "known_customer_purchases": KNOWN_CUSTOMER_PURCHASES,
    "known_customer_feedback": KNOWN_CUSTOMER_FEEDBACK,
    "purchase_rollup": PURCHASE_ROLLUP,
    "feedback_rollup": FEEDBACK_ROLLUP,
    "rename_raw_date": RENAME_RAW_DATE,
    "join_customer_details": JOIN_CUSTOMER_DETAILS,
    "attach_rollups": ATTACH_ROLLUPS,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
    "attach_sentiment": ATTACH_SENTIMENT,
    "golden_table": GOLDEN_TABLE,
    "clean_record_count": CLEAN_RECORD_COUNT,
    "report_customer_profiles": REPORT_CUSTOMER_PROFILES,
    "report_total_spend": REPORT_TOTAL_SPEND,
    "city_monthly_spend": CITY_MONTHLY_SPEND,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "customer_history": CUSTOMER_HISTORY,
    "customer_change_feed": CUSTOMER_CHANGE_FEED,
    "customer_identity_groups": CUSTOMER_IDENTITY_GROUPS,
    "person_profiles": PERSON_PROFILES,
    "month_close_restatement": MONTH_CLOSE_RESTATEMENT,
    "report_avg_rating": REPORT_AVG_RATING,
    "report_sentiment_distribution": REPORT_SENTIMENT_DISTRIBUTION,
    "sentiment_label_store": SENTIMENT_LABEL_STORE,
    "lexicon_sentiment": LEXICON_SENTIMENT,
    "normalize_sentiment_label": NORMALIZE_SENTIMENT_LABEL,
    "sentiment_agreement": SENTIMENT_AGREEMENT,
    "dq_score": DQ_SCORE,
    "zone_record_totals": ZONE_RECORD_TOTALS,
    "dq_score_per_file": DQ_SCORE_PER_FILE,
    "quarantine_reason_summary": QUARANTINE_REASON_SUMMARY,
    "validation_failure_metrics": VALIDATION_FAILURE_METRICS,
    "record_reconciliation": RECORD_RECONCILIATION,
    "duplicate_key_conflicts": DUPLICATE_KEY_CONFLICTS,
    "dedupe_notifications": DEDUPE_NOTIFICATIONS,
    "current_object_versions": CURRENT_OBJECT_VERSIONS,
    "scan_zone_by_format": SCAN_ZONE_BY_FORMAT,
    "unsupported_arrivals": UNSUPPORTED_ARRIVALS,
    "run_ledger": RUN_LEDGER,
    "stale_running_runs": STALE_RUNNING_RUNS,
    "threshold_alerts": THRESHOLD_ALERTS,
}
