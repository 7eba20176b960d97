"""The warehouse's facts, dimensions and reports stated as DuckDB SQL.

Each constant computes the same result as the Spark job of the same name, over
the input tables registered as views under their table names. The SQL is written
from the definitions of the results, independently of the Spark plans, and the
test suite compares the two. The run time of a build is 03:00 on the latest
pipelines fetch date.
"""

import re

RUN_TS = "(SELECT MAX(extract_date) FROM pipeline_pages) + INTERVAL 3 HOUR"

_CAR_DAYS = """
  rentals AS (
    SELECT id, plate, rental_start, rental_end FROM lead_history
    WHERE is_current AND rental_end > rental_start),
  cars AS (SELECT id AS car_id, plate FROM car_history WHERE is_current),
  matched AS (SELECT r.id, c.car_id, c.plate, r.rental_start, r.rental_end FROM rentals r JOIN cars c ON r.plate = c.plate),
  car_days AS (
    SELECT id, car_id, plate, CAST(UNNEST(generate_series(CAST(rental_start AS DATE),
           CAST(rental_end - INTERVAL 1 SECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS usage_date
    FROM matched WHERE CAST(rental_end - INTERVAL 1 SECOND AS DATE) >= CAST(rental_start AS DATE))
"""

_OUTCOME = """
  outcome AS (
    SELECT status_id, CASE WHEN status_sort = 10000 THEN 'won' WHEN status_sort = 11000 THEN 'lost' ELSE 'open' END AS outcome
    FROM status_dict)
"""

_TRANSITIONS = """
  versions AS (
    SELECT id, valid_from, status_id,
           LAG(status_id) OVER (PARTITION BY id ORDER BY valid_from) AS prev_status,
           LAG(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS prev_from
    FROM lead_history),
  transitions AS (
    SELECT id AS lead_id, valid_from AS change_ts, prev_status AS from_status_id, status_id AS to_status_id,
           CAST((epoch_us(valid_from) - epoch_us(prev_from) + 500000) // 1000000 AS BIGINT) AS dwell_seconds
    FROM versions WHERE prev_from IS NOT NULL AND prev_status IS NOT NULL AND status_id IS DISTINCT FROM prev_status)
"""

_CLIENT_OF_LEAD = """
  clients AS (
    SELECT license, MIN(id) AS client_id FROM client_history
    WHERE is_current AND license IS NOT NULL AND license <> '' GROUP BY license),
  lead_clients AS (
    SELECT l.*, c.client_id FROM lead_history l LEFT JOIN clients c ON l.license = c.license WHERE l.is_current)
"""

BUILD_FACT_FLEET_USAGE_DAY = f"""
WITH {_CAR_DAYS}
SELECT usage_date, car_id, plate, COUNT(*)::BIGINT AS rentals_cnt, TRUE AS is_rented, {RUN_TS} AS load_date
FROM car_days GROUP BY usage_date, car_id, plate
"""

BUILD_FACT_LEAD_STATUS_CHANGE = f"""
WITH {_TRANSITIONS}
SELECT *, {RUN_TS} AS load_date FROM transitions
"""

BUILD_FACT_RENTALS = f"""
WITH cars AS (
    SELECT plate, MIN(id) AS car_id FROM car_history
    WHERE is_current AND plate IS NOT NULL AND plate <> '' GROUP BY plate),
  {_CLIENT_OF_LEAD}
SELECT l.id AS lead_id, c.car_id, l.client_id, l.status_id, s.status_name, l.created_at, l.updated_at,
       l.rental_start, l.rental_end, l.budget, l.dailyrate AS dailyrate_text, {RUN_TS} AS load_date
FROM lead_clients l LEFT JOIN cars c ON l.plate = c.plate LEFT JOIN status_dict s ON l.status_id = s.status_id
"""

BUILD_DIM_CAR = f"""
SELECT id, model, color, year, plate, vin, dailyrate, {RUN_TS} AS load_date FROM car_history WHERE is_current
"""

BUILD_DIM_CLIENT = f"""
SELECT id, gender, phone, email, nationality, birth_date, license, client_name, {RUN_TS} AS load_date
FROM client_history WHERE is_current
"""

BUILD_DIM_STATUS = f"""
SELECT status_id, pipeline_id, pipeline_name, status_name, status_sort, is_archive, {RUN_TS} AS load_date FROM status_dict
"""

FLEET_UTILIZATION_BY_MONTH = f"""
WITH {_CAR_DAYS},
  distinct_days AS (SELECT DISTINCT car_id, usage_date FROM car_days)
SELECT car_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, COUNT(*)::BIGINT AS rented_days,
       CAST(day(last_day(MIN(usage_date))) AS INTEGER) AS days_in_month,
       COUNT(*) / day(last_day(MIN(usage_date)))::DOUBLE AS utilization
FROM distinct_days GROUP BY car_id, CAST(date_trunc('month', usage_date) AS DATE)
"""

DAILY_FLEET_OCCUPANCY = f"""
WITH {_CAR_DAYS},
  usage AS (SELECT usage_date, car_id, COUNT(*) AS rentals_cnt FROM car_days GROUP BY usage_date, car_id),
  fleet AS (SELECT COUNT(DISTINCT id) AS n FROM car_history WHERE is_current)
SELECT usage_date, COUNT(DISTINCT car_id)::BIGINT AS cars_rented, SUM(rentals_cnt)::BIGINT AS rentals,
       (SELECT n FROM fleet)::BIGINT AS fleet_size, COUNT(DISTINCT car_id) / (SELECT n FROM fleet)::DOUBLE AS occupancy
FROM usage GROUP BY usage_date
"""

RENTED_DAYS_BY_MODEL_MONTH = f"""
WITH {_CAR_DAYS},
  distinct_days AS (SELECT DISTINCT car_id, usage_date FROM car_days),
  models AS (SELECT id AS car_id, model FROM car_history WHERE is_current)
SELECT m.model, CAST(date_trunc('month', d.usage_date) AS DATE) AS month, COUNT(*)::BIGINT AS car_days,
       COUNT(DISTINCT d.car_id)::BIGINT AS cars
FROM distinct_days d LEFT JOIN models m USING (car_id) GROUP BY ALL
"""

TOP_CARS_BY_RENTED_DAYS = f"""
WITH {_CAR_DAYS},
  per_car AS (SELECT car_id, MIN(plate) AS plate, COUNT(DISTINCT usage_date)::BIGINT AS rented_days FROM car_days GROUP BY car_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rented_days DESC, car_id) AS INTEGER) AS rank, car_id, plate, rented_days
FROM per_car ORDER BY rented_days DESC, car_id LIMIT 10
"""

TOP_CLIENTS_BY_RENTALS = f"""
WITH {_CLIENT_OF_LEAD},
  per_client AS (SELECT client_id, COUNT(*)::BIGINT AS rentals FROM lead_clients WHERE client_id IS NOT NULL GROUP BY client_id),
  names AS (SELECT id AS client_id, client_name FROM client_history WHERE is_current)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rentals DESC, client_id) AS INTEGER) AS rank, p.client_id, n.client_name, p.rentals
FROM per_client p LEFT JOIN names n USING (client_id) ORDER BY rentals DESC, client_id LIMIT 10
"""

CLIENT_RENTAL_SUMMARY = f"""
WITH {_CLIENT_OF_LEAD}, {_OUTCOME}
SELECT client_id, COUNT(*)::BIGINT AS rentals, MIN(rental_start) AS first_rental_start, MAX(rental_end) AS last_rental_end,
       CAST(SUM(budget) AS DECIMAL(38, 9)) AS total_budget, COUNT(*) FILTER (WHERE o.outcome = 'won')::BIGINT AS won
FROM lead_clients l LEFT JOIN outcome o USING (status_id) WHERE client_id IS NOT NULL GROUP BY client_id
"""

UNMATCHED_RENTAL_PLATES = """
SELECT plate, COUNT(*)::BIGINT AS leads FROM lead_history l
WHERE is_current AND plate IS NOT NULL AND plate <> ''
  AND NOT EXISTS (SELECT 1 FROM car_history c WHERE c.is_current AND c.plate = l.plate)
GROUP BY plate
"""

DUPLICATE_FLEET_PLATES = """
SELECT plate, list_sort(list(DISTINCT id)) AS car_ids FROM car_history
WHERE is_current AND plate IS NOT NULL GROUP BY plate HAVING COUNT(DISTINCT id) > 1
"""

DUPLICATE_CLIENT_LICENSES = """
WITH keyed AS (
  SELECT regexp_replace(license, '[\\s\\p{Z}]+', '', 'g') AS license_key, id FROM client_history WHERE is_current AND license IS NOT NULL)
SELECT license_key, list_sort(list(DISTINCT id)) AS client_ids FROM keyed
WHERE license_key <> '' GROUP BY license_key HAVING COUNT(DISTINCT id) > 1
"""

CURRENT_LEAD_VERSIONS = """
SELECT id AS lead_id, name, status_id, created_at, updated_at, model, plate, dailyrate, client_name, license,
       rental_start, rental_end, budget, valid_from AS version_since
FROM lead_history WHERE is_current
"""

LEAD_STATE_AS_OF = """
SELECT id AS lead_id, status_id, updated_at, plate, license, rental_start, rental_end, budget, valid_from
FROM lead_history
WHERE valid_from <= TIMESTAMP '2025-10-01 00:00:00' AND (valid_to IS NULL OR TIMESTAMP '2025-10-01 00:00:00' < valid_to)
"""

RENTALS_WITH_CAR_AS_OF_START = """
WITH rentals AS (
  SELECT id AS lead_id, plate, rental_start FROM lead_history
  WHERE is_current AND rental_start IS NOT NULL AND plate IS NOT NULL AND plate <> '')
SELECT r.lead_id, r.rental_start, c.id AS car_id, c.dailyrate AS car_dailyrate, c.color AS car_color
FROM rentals r LEFT JOIN car_history c
  ON c.plate = r.plate AND c.valid_from <= r.rental_start AND (c.valid_to IS NULL OR r.rental_start < c.valid_to)
"""

STALLED_OPEN_LEADS = f"""
WITH {_OUTCOME},
  v AS (
    SELECT id, status_id, valid_from, is_current,
           LAG(status_id) OVER (PARTITION BY id ORDER BY valid_from) AS prev_status,
           ROW_NUMBER() OVER (PARTITION BY id ORDER BY valid_from) AS rn
    FROM lead_history),
  runs AS (
    SELECT *, SUM(CASE WHEN rn = 1 OR status_id IS DISTINCT FROM prev_status THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
    FROM v),
  since AS (SELECT id, run_no, MIN(valid_from) AS since FROM runs GROUP BY id, run_no),
  cur AS (
    SELECT r.id, r.status_id, s.since FROM runs r JOIN since s USING (id, run_no)
    LEFT JOIN outcome o ON r.status_id = o.status_id
    WHERE r.is_current AND COALESCE(o.outcome, 'open') = 'open')
SELECT id AS lead_id, status_id, since,
       CAST(floor((epoch({RUN_TS}) - epoch(since)) / 86400) AS INTEGER) AS days_in_status
FROM cur WHERE floor((epoch({RUN_TS}) - epoch(since)) / 86400) >= 30
"""

COLUMN_CHANGE_FREQUENCY = """
WITH p AS (
  SELECT
    LAG(valid_from) OVER w IS NOT NULL AS has_prev,
    (name IS DISTINCT FROM LAG(name) OVER w)::INT AS name,
    (status_id IS DISTINCT FROM LAG(status_id) OVER w)::INT AS status_id,
    (created_at IS DISTINCT FROM LAG(created_at) OVER w)::INT AS created_at,
    (updated_at IS DISTINCT FROM LAG(updated_at) OVER w)::INT AS updated_at,
    (model IS DISTINCT FROM LAG(model) OVER w)::INT AS model,
    (plate IS DISTINCT FROM LAG(plate) OVER w)::INT AS plate,
    (dailyrate IS DISTINCT FROM LAG(dailyrate) OVER w)::INT AS dailyrate,
    (client_name IS DISTINCT FROM LAG(client_name) OVER w)::INT AS client_name,
    (license IS DISTINCT FROM LAG(license) OVER w)::INT AS license,
    (rental_start IS DISTINCT FROM LAG(rental_start) OVER w)::INT AS rental_start,
    (rental_end IS DISTINCT FROM LAG(rental_end) OVER w)::INT AS rental_end,
    (budget IS DISTINCT FROM LAG(budget) OVER w)::INT AS budget
  FROM lead_history WINDOW w AS (PARTITION BY id ORDER BY valid_from)),
  pairs AS (SELECT * EXCLUDE (has_prev) FROM p WHERE has_prev),
  n AS (SELECT COUNT(*) AS pairs FROM pairs)
SELECT column_name, SUM(changed)::BIGINT AS changes, (SELECT pairs FROM n)::BIGINT AS pairs
FROM (UNPIVOT pairs ON COLUMNS(*) INTO NAME column_name VALUE changed) GROUP BY column_name
"""

LEAD_VERSION_STATS = f"""
WITH {_OUTCOME},
  per_lead AS (
    SELECT id, COUNT(*) AS versions, MAX(CASE WHEN is_current THEN status_id END) AS status_id,
           BOOL_OR(is_current) AS has_current
    FROM lead_history GROUP BY id)
SELECT versions::BIGINT AS versions, COUNT(*)::BIGINT AS leads,
       COUNT(*) FILTER (WHERE has_current AND COALESCE(o.outcome, 'open') = 'open')::BIGINT AS open_leads
FROM per_lead p LEFT JOIN outcome o USING (status_id) GROUP BY versions
"""

STATUS_CHANGE_MATRIX = f"""
WITH {_TRANSITIONS}
SELECT from_status_id, to_status_id, COUNT(*)::BIGINT AS transitions, COUNT(DISTINCT lead_id)::BIGINT AS leads
FROM transitions GROUP BY from_status_id, to_status_id
"""

STATUS_DWELL_SUMMARY = f"""
WITH {_TRANSITIONS},
  ranked AS (
    SELECT from_status_id, dwell_seconds,
           ROW_NUMBER() OVER (PARTITION BY from_status_id ORDER BY dwell_seconds) AS r,
           COUNT(*) OVER (PARTITION BY from_status_id) AS n
    FROM transitions)
SELECT from_status_id, MAX(n)::BIGINT AS transitions, AVG(dwell_seconds)::DOUBLE AS avg_dwell_seconds,
       MAX(CASE WHEN r = CAST(ceil(n / 2.0) AS BIGINT) THEN dwell_seconds END)::BIGINT AS median_dwell_seconds,
       MAX(dwell_seconds)::BIGINT AS max_dwell_seconds
FROM ranked GROUP BY from_status_id
"""

STATUS_FUNNEL = """
WITH reached AS (SELECT status_id, COUNT(DISTINCT id) AS n FROM lead_history GROUP BY status_id)
SELECT s.status_id, s.status_name, s.status_sort, COALESCE(r.n, 0)::BIGINT AS leads_reached
FROM status_dict s LEFT JOIN reached r USING (status_id) WHERE s.pipeline_id = 9877710
"""

LEAD_CONVERSION_BY_MONTH = f"""
WITH {_OUTCOME},
  l AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, COALESCE(o.outcome, 'open') AS outcome
    FROM lead_history h LEFT JOIN outcome o USING (status_id) WHERE is_current AND created_at IS NOT NULL)
SELECT month, COUNT(*)::BIGINT AS leads, COUNT(*) FILTER (WHERE outcome = 'won')::BIGINT AS won,
       COUNT(*) FILTER (WHERE outcome = 'lost')::BIGINT AS lost, COUNT(*) FILTER (WHERE outcome = 'open')::BIGINT AS open,
       CASE WHEN COUNT(*) FILTER (WHERE outcome <> 'open') > 0
            THEN COUNT(*) FILTER (WHERE outcome = 'won') / (COUNT(*) FILTER (WHERE outcome <> 'open'))::DOUBLE END AS win_rate
FROM l GROUP BY month
"""

WON_BUDGET_BY_MONTH = f"""
WITH {_OUTCOME}
SELECT CAST(date_trunc('month', rental_start) AS DATE) AS month, COUNT(*)::BIGINT AS won_deals,
       CAST(COALESCE(SUM(budget), 0) AS DECIMAL(38, 9)) AS budget,
       COUNT(*) FILTER (WHERE budget IS NULL)::BIGINT AS deals_without_budget
FROM lead_history h JOIN outcome o USING (status_id)
WHERE is_current AND rental_start IS NOT NULL AND o.outcome = 'won' GROUP BY ALL
"""

OVERLAPPING_CAR_BOOKINGS = """
WITH r AS (
  SELECT l.id AS lead_id, c.id AS car_id, l.rental_start AS s, l.rental_end AS e
  FROM lead_history l JOIN car_history c ON c.is_current AND c.plate = l.plate
  WHERE l.is_current AND l.rental_end > l.rental_start AND l.plate <> '')
SELECT a.car_id, a.lead_id AS lead_id_a, b.lead_id AS lead_id_b, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM r a JOIN r b ON a.car_id = b.car_id AND a.lead_id < b.lead_id AND a.s < b.e AND b.s < a.e
"""

CAR_IDLE_GAPS = """
WITH r AS (
  SELECT l.id AS lead_id, c.id AS car_id, l.rental_start AS s, l.rental_end AS e
  FROM lead_history l JOIN car_history c ON c.is_current AND c.plate = l.plate
  WHERE l.is_current AND l.rental_end > l.rental_start AND l.plate <> ''),
  flagged AS (
    SELECT *, MAX(e) OVER (PARTITION BY car_id ORDER BY s, lead_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM r),
  numbered AS (
    SELECT *, SUM(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY car_id ORDER BY s, lead_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM flagged),
  periods AS (SELECT car_id, period, MIN(s) AS ps, MAX(e) AS pe FROM numbered GROUP BY car_id, period)
SELECT a.car_id, a.pe AS idle_start, b.ps AS idle_end, (epoch_us(b.ps) - epoch_us(a.pe)) / 3600000000.0 AS idle_hours
FROM periods a JOIN periods b ON a.car_id = b.car_id AND b.period = a.period + 1
"""

LEAD_DAILYRATE_PARSED = """
WITH t AS (
  SELECT id, dailyrate,
         regexp_replace(regexp_replace(dailyrate, '[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{2000}-\\x{200A}\\x{3000}\\x{205F}\\x{1680}\\x{2028}\\x{2029}]', '', 'g'),
                        '(руб/сут|руб)$', '', 'i') AS bare
  FROM lead_history WHERE is_current)
SELECT id AS lead_id, dailyrate AS dailyrate_text,
       CASE WHEN regexp_full_match(bare, '[0-9]{1,9}') THEN CAST(bare AS DECIMAL(38, 9)) END AS dailyrate_value
FROM t
"""

NORMALIZED_PLATE_MATCHING = """
WITH cars AS (SELECT id, plate FROM car_history WHERE is_current AND plate IS NOT NULL),
  norm_cars AS (
    SELECT id, translate(regexp_replace(upper(plate), '\\s', '', 'g'), 'ABEKMHOPCTYX', 'АВЕКМНОРСТУХ') AS np FROM cars),
  leads AS (
    SELECT id AS lead_id, plate,
           translate(regexp_replace(upper(plate), '\\s', '', 'g'), 'ABEKMHOPCTYX', 'АВЕКМНОРСТУХ') AS np
    FROM lead_history WHERE is_current),
  ex AS (SELECT l.lead_id, COUNT(c.id) AS n, MIN(c.id) AS car FROM leads l LEFT JOIN cars c ON c.plate = l.plate GROUP BY l.lead_id),
  nm AS (SELECT l.lead_id, COUNT(c.id) AS n, MIN(c.id) AS car FROM leads l LEFT JOIN norm_cars c ON c.np = l.np GROUP BY l.lead_id)
SELECT l.lead_id, l.plate,
  CASE WHEN l.plate IS NULL OR l.np = '' THEN 'none' WHEN ex.n = 1 THEN 'exact' WHEN ex.n > 1 THEN 'ambiguous'
       WHEN nm.n = 1 THEN 'normalized' WHEN nm.n > 1 THEN 'ambiguous' ELSE 'none' END AS match_kind,
  CASE WHEN l.plate IS NULL OR l.np = '' THEN NULL WHEN ex.n = 1 THEN ex.car WHEN ex.n = 0 AND nm.n = 1 THEN nm.car END AS car_id
FROM leads l JOIN ex USING (lead_id) JOIN nm USING (lead_id)
"""

HISTORY_INTEGRITY_CHECK = """
WITH h AS (
  SELECT 'car_history' AS table_name, id, valid_from, valid_to, is_current FROM car_history
  UNION ALL SELECT 'client_history', id, valid_from, valid_to, is_current FROM client_history
  UNION ALL SELECT 'lead_history', id, valid_from, valid_to, is_current FROM lead_history),
  copies AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name, id, valid_from ORDER BY valid_to) AS c FROM h),
  seq AS (SELECT *, LEAD(valid_from) OVER (PARTITION BY table_name, id ORDER BY valid_from) AS next_from FROM copies WHERE c = 1),
  per_id AS (SELECT table_name, id, SUM(is_current::INT) AS n FROM h GROUP BY table_name, id)
SELECT table_name, id, valid_from, 'duplicate_version' AS rule FROM copies WHERE c > 1
UNION ALL SELECT table_name, id, NULL, 'no_current' FROM per_id WHERE n = 0
UNION ALL SELECT table_name, id, NULL, 'many_current' FROM per_id WHERE n > 1
UNION ALL SELECT table_name, id, valid_from, 'current_closed' FROM h
  WHERE (is_current AND valid_to IS NOT NULL) OR (NOT is_current AND valid_to IS NULL)
UNION ALL SELECT table_name, id, valid_from, 'bad_interval' FROM h WHERE valid_to <= valid_from
UNION ALL SELECT table_name, id, valid_from, 'gap_or_overlap' FROM seq WHERE valid_to IS NOT NULL AND next_from IS NOT NULL AND valid_to <> next_from
"""

LATE_LEAD_UPDATES = """
WITH recs AS (
  SELECT extract_date, page, pos, id, make_timestamp(updated_at * 1000000) AS record_updated_at
  FROM lead_records WHERE pipeline_id = 9877710 AND updated_at IS NOT NULL),
  hist AS (SELECT id, MAX(updated_at) AS h FROM lead_history WHERE is_current GROUP BY id),
  known AS (
    SELECT r.*, (SELECT MAX(e.record_updated_at) FROM recs e WHERE e.id = r.id AND e.extract_date < r.extract_date) AS earlier,
           hist.h
    FROM recs r LEFT JOIN hist USING (id))
SELECT extract_date, page, pos, id, record_updated_at,
       CASE WHEN h IS NULL THEN earlier WHEN earlier IS NULL THEN h ELSE greatest(h, earlier) END AS known_updated_at
FROM known
WHERE record_updated_at < CASE WHEN h IS NULL THEN earlier WHEN earlier IS NULL THEN h ELSE greatest(h, earlier) END
"""

DUPLICATE_LEAD_RECORDS = """
SELECT extract_date, id, COUNT(*)::BIGINT AS copies,
       arg_min(page, (page, pos)) AS first_page, arg_min(pos, (page, pos)) AS first_pos,
       COUNT(DISTINCT (name, status_id, pipeline_id, price, created_at, updated_at, custom_fields_values)) = 1 AS identical
FROM lead_records GROUP BY extract_date, id HAVING COUNT(*) > 1
"""

CLIENT_IDENTITY_CLUSTERS = """
WITH RECURSIVE clients AS (SELECT id, license, phone, email FROM client_history WHERE is_current),
  keys AS (
    SELECT id, 'license:' || regexp_replace(license, '[\\s\\p{Z}]', '', 'g') AS k FROM clients
      WHERE regexp_replace(license, '[\\s\\p{Z}]', '', 'g') <> ''
    UNION ALL SELECT id, 'phone:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM clients
      WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
    UNION ALL SELECT id, 'email:' || lower(trim(email)) FROM clients WHERE lower(trim(email)) <> ''),
  edges AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b ON a.k = b.k),
  reach(a, b) AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a),
  comp AS (SELECT c.id, COALESCE(MIN(r.b), c.id) AS cluster_id FROM clients c LEFT JOIN reach r ON r.a = c.id GROUP BY c.id)
SELECT id AS client_id, LEAST(cluster_id, id) AS cluster_id, COUNT(*) OVER (PARTITION BY LEAST(cluster_id, id))::BIGINT AS cluster_size
FROM comp
"""

FLATTEN_LEAD_STATUSES = """
WITH p AS (SELECT extract_date, UNNEST(from_json(body, '{"_embedded": {"pipelines": [{"id": "BIGINT", "name": "VARCHAR", "_embedded": {"statuses": [{"id": "BIGINT", "name": "VARCHAR", "sort": "INTEGER", "is_archive": "BOOLEAN"}]}}]}}')._embedded.pipelines) AS pl
           FROM pipeline_pages WHERE json_valid(body) AND trim(body) <> ''),
  s AS (SELECT extract_date, pl.id AS pipeline_id, pl.name AS pipeline_name, UNNEST(pl._embedded.statuses) AS st FROM p)
SELECT extract_date, st.id AS status_id, pipeline_id, pipeline_name, st.name AS status_name, st.sort AS status_sort,
       COALESCE(st.is_archive, FALSE) AS is_archive
FROM s
"""

ALL = {
    "build_fact_fleet_usage_day": BUILD_FACT_FLEET_USAGE_DAY,
    "build_fact_lead_status_change": BUILD_FACT_LEAD_STATUS_CHANGE,
    "build_fact_rentals": BUILD_FACT_RENTALS,
    "build_dim_car": BUILD_DIM_CAR,
    "build_dim_client": BUILD_DIM_CLIENT,
    "build_dim_status": BUILD_DIM_STATUS,
    "fleet_utilization_by_month": FLEET_UTILIZATION_BY_MONTH,
    "daily_fleet_occupancy": DAILY_FLEET_OCCUPANCY,
    "rented_days_by_model_month": RENTED_DAYS_BY_MODEL_MONTH,
    "top_cars_by_rented_days": TOP_CARS_BY_RENTED_DAYS,
    "top_clients_by_rentals": TOP_CLIENTS_BY_RENTALS,
    "client_rental_summary": CLIENT_RENTAL_SUMMARY,
    "unmatched_rental_plates": UNMATCHED_RENTAL_PLATES,
    "duplicate_fleet_plates": DUPLICATE_FLEET_PLATES,
    "duplicate_client_licenses": DUPLICATE_CLIENT_LICENSES,
    "current_lead_versions": CURRENT_LEAD_VERSIONS,
    "lead_state_as_of": LEAD_STATE_AS_OF,
    "rentals_with_car_as_of_start": RENTALS_WITH_CAR_AS_OF_START,
    "stalled_open_leads": STALLED_OPEN_LEADS,
    "column_change_frequency": COLUMN_CHANGE_FREQUENCY,
    "lead_version_stats": LEAD_VERSION_STATS,
    "status_change_matrix": STATUS_CHANGE_MATRIX,
    "status_dwell_summary": STATUS_DWELL_SUMMARY,
    "status_funnel": STATUS_FUNNEL,
    "lead_conversion_by_month": LEAD_CONVERSION_BY_MONTH,
    "won_budget_by_month": WON_BUDGET_BY_MONTH,
    "overlapping_car_bookings": OVERLAPPING_CAR_BOOKINGS,
    "car_idle_gaps": CAR_IDLE_GAPS,
    "lead_dailyrate_parsed": LEAD_DAILYRATE_PARSED,
    "normalized_plate_matching": NORMALIZED_PLATE_MATCHING,
    "history_integrity_check": HISTORY_INTEGRITY_CHECK,
    "late_lead_updates": LATE_LEAD_UPDATES,
    "duplicate_lead_records": DUPLICATE_LEAD_RECORDS,
    "client_identity_clusters": CLIENT_IDENTITY_CLUSTERS,
    "flatten_lead_statuses": FLATTEN_LEAD_STATUSES,
}


# ---------------------------------------------------------------- landed pages and staging

_BAG_TYPE = '[{"field_id": "BIGINT", "values": [{"value": "VARCHAR"}]}]'
_CATALOG_JSON = '{"_embedded": {"elements": [{"id": "BIGINT", "custom_fields_values": ' + _BAG_TYPE + "}]}}"


def _elements(pages: str) -> str:
    return f"""
  bodies AS (
    SELECT extract_date, page, landing, json_transform(body, '{_CATALOG_JSON}')._embedded.elements AS els
    FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY body) AS landing FROM {pages}) WHERE trim(body) <> '' AND json_valid(body)),
  elements AS (
    SELECT extract_date, page, landing, CAST(UNNEST(range(len(els))) AS INTEGER) AS pos, UNNEST(els) AS e FROM bodies
    WHERE els IS NOT NULL)
"""


def _field(fid: int) -> str:
    return f"list_filter(e.custom_fields_values, lambda x: x.field_id = {fid})[-1]['values'][1]['value']"


def _int_text(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"


_CAR_DECODED = f"""
  decoded AS (
    SELECT extract_date, page, pos, e.id AS id, landing,
           {_field(883383)} AS model, {_field(883385)} AS color,
           TRY_CAST({_int_text(_field(883387))} AS INTEGER) AS year,
           {_field(883389)} AS plate, {_field(883391)} AS vin,
           TRY_CAST({_field(883393)} AS DECIMAL(38, 9)) AS dailyrate,
           list_filter([CASE WHEN {_field(883387)} IS NOT NULL AND TRY_CAST({_int_text(_field(883387))} AS INTEGER) IS NULL THEN 'year' END,
                        CASE WHEN {_field(883393)} IS NOT NULL AND TRY_CAST({_field(883393)} AS DECIMAL(38, 9)) IS NULL THEN 'dailyrate' END],
                       lambda x: x IS NOT NULL) AS bad_fields
    FROM elements)
"""

_BIRTH_DAYS = f"(({_int_text(_field(883529))}) // 86400)"
_BIRTH_OK = f"{_BIRTH_DAYS} BETWEEN -25567 AND 47481"

_CLIENT_DECODED = f"""
  decoded AS (
    SELECT extract_date, page, pos, e.id AS id, landing,
           {_field(883521)} AS gender, {_field(883523)} AS phone, {_field(883525)} AS email, {_field(883527)} AS nationality,
           CASE WHEN {_BIRTH_OK} THEN DATE '1970-01-01' + CAST({_BIRTH_DAYS} AS INTEGER) END AS birth_date,
           {_field(883531)} AS license, {_field(883533)} AS client_name,
           CASE WHEN {_field(883529)} IS NOT NULL AND NOT COALESCE({_BIRTH_OK}, FALSE) THEN ['birth_date'] ELSE [] END AS bad_fields
    FROM elements)
"""


def _lead_ts(v: str) -> str:
    return f"make_timestamp(({v}) * 1000000)"


_LEAD_DECODED = f"""
  elements AS (
    SELECT *, {{'custom_fields_values': custom_fields_values}} AS e
    FROM (SELECT *, ROW_NUMBER() OVER () AS landing FROM lead_records) WHERE pipeline_id = 9877710),
  decoded AS (
    SELECT extract_date, page, pos, id, landing, name, status_id,
           {_lead_ts('created_at')} AS created_at, {_lead_ts('updated_at')} AS updated_at,
           {_field(884377)} AS model, {_field(884379)} AS plate, {_field(884381)} AS dailyrate,
           {_field(884383)} AS client_name, {_field(884385)} AS license,
           {_lead_ts(_int_text(_field(883843)))} AS rental_start, {_lead_ts(_int_text(_field(883845)))} AS rental_end,
           price AS budget,
           list_filter([CASE WHEN status_id IS NULL THEN 'status_id' END, CASE WHEN created_at IS NULL THEN 'created_at' END,
                        CASE WHEN updated_at IS NULL THEN 'updated_at' END,
                        CASE WHEN {_field(883843)} IS NOT NULL AND {_int_text(_field(883843))} IS NULL THEN 'rental_start' END,
                        CASE WHEN {_field(883845)} IS NOT NULL AND {_int_text(_field(883845))} IS NULL THEN 'rental_end' END],
                       lambda x: x IS NOT NULL) AS bad_fields
    FROM elements)
"""

READ_CAR_PAGES = f"""
WITH {_elements('car_pages')}
SELECT extract_date, page, pos, e.id AS id, e.custom_fields_values AS custom_fields_values FROM elements
"""

READ_CLIENT_PAGES = f"""
WITH {_elements('client_pages')}
SELECT extract_date, page, pos, e.id AS id, e.custom_fields_values AS custom_fields_values FROM elements
"""

PARSE_CAR_ELEMENTS = f"WITH {_elements('car_pages')}, {_CAR_DECODED} SELECT * EXCLUDE (landing) FROM decoded"
PARSE_CLIENT_ELEMENTS = f"WITH {_elements('client_pages')}, {_CLIENT_DECODED} SELECT * EXCLUDE (landing) FROM decoded"
PARSE_LEAD_RECORDS = f"WITH {_LEAD_DECODED} SELECT * EXCLUDE (landing) FROM decoded"


def _staged(columns: str) -> str:
    return f"""
SELECT {columns}, CAST(extract_date AS TIMESTAMP) + INTERVAL 3 HOUR AS load_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY extract_date, page, pos, landing) AS rn
  FROM decoded WHERE len(bad_fields) = 0 AND id IS NOT NULL) WHERE rn = 1
"""


LOAD_CAR_STAGING = f"WITH {_elements('car_pages')}, {_CAR_DECODED}" + _staged("id, model, color, year, plate, vin, dailyrate")
LOAD_CLIENT_STAGING = f"WITH {_elements('client_pages')}, {_CLIENT_DECODED}" + _staged(
    "id, gender, phone, email, nationality, birth_date, license, client_name"
)
_LEAD_COLUMNS = "id, name, status_id, created_at, updated_at, model, plate, dailyrate, client_name, license, rental_start, rental_end, budget"
LOAD_LEAD_STAGING = f"WITH {_LEAD_DECODED}" + _staged(_LEAD_COLUMNS)


def _counts(entity: str) -> str:
    return f"""
  {entity}_valid AS (SELECT extract_date, id FROM decoded_{entity} WHERE len(bad_fields) = 0 AND id IS NOT NULL),
  {entity}_first AS (SELECT id, MIN(extract_date) AS extract_date FROM {entity}_valid GROUP BY id),
  {entity}_counts AS (
    SELECT '{entity}' AS entity, v.extract_date, COUNT(*)::BIGINT AS extracted,
           (SELECT COUNT(*) FROM {entity}_first f WHERE f.extract_date = v.extract_date)::BIGINT AS inserted
    FROM {entity}_valid v GROUP BY v.extract_date)
"""


def _renamed(block: str, suffix: str) -> str:
    """The same CTEs with their names suffixed, so several entities share one statement."""
    for name in ("bodies", "elements", "decoded"):
        block = re.sub(rf"(?<![.\w\"]){name}\b", f"{name}_{suffix}", block)
    return block


STAGING_LOAD_COUNTS = (
    "WITH "
    + _renamed(_elements("car_pages"), "cars") + ", " + _renamed(_CAR_DECODED, "cars") + ", "
    + _renamed(_elements("client_pages"), "clients") + ", " + _renamed(_CLIENT_DECODED, "clients") + ", "
    + _renamed(_LEAD_DECODED, "leads") + ", "
    + _counts("cars") + ", " + _counts("clients") + ", " + _counts("leads")
    + " SELECT * FROM cars_counts UNION ALL SELECT * FROM clients_counts UNION ALL SELECT * FROM leads_counts"
)

QUARANTINE_BAD_RECORDS = (
    "WITH "
    + _renamed(_elements("car_pages"), "cars") + ", " + _renamed(_CAR_DECODED, "cars") + ", "
    + _renamed(_elements("client_pages"), "clients") + ", " + _renamed(_CLIENT_DECODED, "clients") + ", "
    + _renamed(_LEAD_DECODED, "leads")
    + """
SELECT 'cars' AS entity, extract_date, page, pos, id, bad_fields AS reasons FROM decoded_cars WHERE len(bad_fields) > 0
UNION ALL SELECT 'clients', extract_date, page, pos, id, bad_fields FROM decoded_clients WHERE len(bad_fields) > 0
UNION ALL SELECT 'leads', extract_date, page, pos, id, bad_fields FROM decoded_leads WHERE len(bad_fields) > 0
"""
)

MALFORMED_PAGE_REPORT = """
SELECT 'cars' AS source, extract_date, page, length(body)::BIGINT AS body_chars FROM car_pages WHERE trim(body) <> '' AND NOT json_valid(body)
UNION ALL SELECT 'clients', extract_date, page, length(body)::BIGINT FROM client_pages WHERE trim(body) <> '' AND NOT json_valid(body)
UNION ALL SELECT 'pipelines', extract_date, page, length(body)::BIGINT FROM pipeline_pages WHERE trim(body) <> '' AND NOT json_valid(body)
"""


def _unknown(entity: str, source: str, known: str) -> str:
    return f"""
  {entity}_entries AS (
    SELECT row_no, UNNEST(bag).field_id AS field_id FROM (SELECT ROW_NUMBER() OVER () AS row_no, bag FROM {source})),
  {entity}_unknown AS (
    SELECT '{entity}' AS entity, field_id, COUNT(DISTINCT row_no)::BIGINT AS records, COUNT(*)::BIGINT AS entries
    FROM {entity}_entries WHERE field_id NOT IN ({known}) GROUP BY field_id)
"""


UNKNOWN_CUSTOM_FIELDS = (
    "WITH "
    + _renamed(_elements("car_pages"), "cars") + ", "
    + _renamed(_elements("client_pages"), "clients") + ", "
    + "car_bags AS (SELECT e.custom_fields_values AS bag FROM elements_cars), "
    + "client_bags AS (SELECT e.custom_fields_values AS bag FROM elements_clients), "
    + "lead_bags AS (SELECT custom_fields_values AS bag FROM lead_records), "
    + _unknown("cars", "car_bags", "883383, 883385, 883387, 883389, 883391, 883393") + ", "
    + _unknown("clients", "client_bags", "883521, 883523, 883525, 883527, 883529, 883531, 883533") + ", "
    + _unknown("leads", "lead_bags", "884377, 884379, 884381, 884383, 884385, 883843, 883845")
    + " SELECT * FROM cars_unknown UNION ALL SELECT * FROM clients_unknown UNION ALL SELECT * FROM leads_unknown"
)

ALL.update(
    {
        "read_car_pages": READ_CAR_PAGES,
        "read_client_pages": READ_CLIENT_PAGES,
        "parse_car_elements": PARSE_CAR_ELEMENTS,
        "parse_client_elements": PARSE_CLIENT_ELEMENTS,
        "parse_lead_records": PARSE_LEAD_RECORDS,
        "load_car_staging": LOAD_CAR_STAGING,
        "load_client_staging": LOAD_CLIENT_STAGING,
        "load_lead_staging": LOAD_LEAD_STAGING,
        "staging_load_counts": STAGING_LOAD_COUNTS,
        "quarantine_bad_records": QUARANTINE_BAD_RECORDS,
        "malformed_page_report": MALFORMED_PAGE_REPORT,
        "unknown_custom_fields": UNKNOWN_CUSTOM_FIELDS,
    }
)


# ---------------------------------------------------------------- histories

_LATEST = "(SELECT MAX(extract_date) FROM pipeline_pages)"

_SENTINEL = {"text": "''", "num": "-1", "date": "DATE '1900-01-01'", "ts": "TIMESTAMP '1970-01-01 00:00:00'"}
_CAR_TRACKED = [("model", "text"), ("color", "text"), ("year", "num"), ("plate", "text"), ("vin", "text"), ("dailyrate", "num")]
_CLIENT_TRACKED = [
    ("gender", "text"), ("phone", "text"), ("email", "text"), ("nationality", "text"), ("birth_date", "date"),
    ("license", "text"), ("client_name", "text"),
]
_LEAD_TRACKED = [
    ("name", "text"), ("status_id", "num"), ("created_at", "ts"), ("updated_at", "ts"), ("model", "text"),
    ("plate", "text"), ("dailyrate", "text"), ("client_name", "text"), ("license", "text"), ("rental_start", "ts"),
    ("rental_end", "ts"), ("budget", "num"),
]


def _differs(a: str, b: str, col: str, kind: str) -> str:
    s = _SENTINEL[kind]
    return f"COALESCE({a}.{col}, {s}) <> COALESCE({b}.{col}, {s})"


def _source(decoded_block: str, day: str = _LATEST) -> str:
    return f"""{decoded_block},
  src AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY extract_date, page, pos, landing) AS rn
      FROM decoded WHERE len(bad_fields) = 0 AND id IS NOT NULL AND extract_date = {day}) WHERE rn = 1)
"""


def _merge(history: str, decoded_block: str, tracked: list[tuple[str, str]], day: str = _LATEST) -> str:
    cols = ", ".join(c for c, _ in tracked)
    changed = " OR ".join(_differs("c", "s", c, k) for c, k in tracked)
    run = f"(CAST({day} AS TIMESTAMP) + INTERVAL 3 HOUR)"
    return f"""
WITH {_source(decoded_block, day)},
  cur AS (SELECT * FROM {history} WHERE is_current),
  changed AS (SELECT c.id FROM cur c JOIN src s USING (id) WHERE {changed}),
  kept AS (
    SELECT id, {cols}, valid_from,
           CASE WHEN is_current AND id IN (SELECT id FROM changed) THEN {run} ELSE valid_to END AS valid_to,
           CASE WHEN is_current AND id IN (SELECT id FROM changed) THEN FALSE ELSE is_current END AS is_current,
           load_date
    FROM {history}),
  opened AS (
    SELECT id, {cols}, {run} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current, {run} AS load_date
    FROM src WHERE id NOT IN (SELECT id FROM cur) OR id IN (SELECT id FROM changed))
SELECT * FROM kept UNION ALL SELECT * FROM opened
"""


def _change_set(history: str, decoded_block: str, tracked: list[tuple[str, str]]) -> str:
    flags = ", ".join(f"CASE WHEN {_differs('c', 's', c, k)} THEN '{c}' END" for c, k in tracked)
    return f"""
WITH {_source(decoded_block)},
  cur AS (SELECT * FROM {history} WHERE is_current),
  joined AS (
    SELECT COALESCE(c.id, s.id) AS id, c.id IS NOT NULL AS in_cur, s.id IS NOT NULL AS in_src,
           list_filter([{flags}], lambda x: x IS NOT NULL) AS diff
    FROM cur c FULL OUTER JOIN src s ON c.id = s.id)
SELECT id,
       CASE WHEN NOT in_cur THEN 'new' WHEN NOT in_src THEN 'absent' WHEN len(diff) > 0 THEN 'changed' ELSE 'unchanged' END AS change_kind,
       CASE WHEN in_cur AND in_src THEN diff ELSE [] END AS changed_columns
FROM joined
"""


MERGE_CAR_HISTORY = _merge("car_history", f"{_elements('car_pages')}, {_CAR_DECODED}", _CAR_TRACKED)
MERGE_CLIENT_HISTORY = _merge("client_history", f"{_elements('client_pages')}, {_CLIENT_DECODED}", _CLIENT_TRACKED)
MERGE_LEAD_HISTORY = _merge("lead_history", _LEAD_DECODED, _LEAD_TRACKED)
CAR_CHANGE_SET = _change_set("car_history", f"{_elements('car_pages')}, {_CAR_DECODED}", _CAR_TRACKED)
CLIENT_CHANGE_SET = _change_set("client_history", f"{_elements('client_pages')}, {_CLIENT_DECODED}", _CLIENT_TRACKED)
LEAD_CHANGE_SET = _change_set("lead_history", _LEAD_DECODED, _LEAD_TRACKED)

ALL.update(
    {
        "merge_car_history": MERGE_CAR_HISTORY,
        "merge_client_history": MERGE_CLIENT_HISTORY,
        "merge_lead_history": MERGE_LEAD_HISTORY,
        "car_change_set": CAR_CHANGE_SET,
        "client_change_set": CLIENT_CHANGE_SET,
        "lead_change_set": LEAD_CHANGE_SET,
    }
)


# ---------------------------------------------------------------- results that other statements already state

READ_LEAD_PAGES = """
SELECT extract_date, page, pos, id, name, status_id, pipeline_id, price, created_at, updated_at, custom_fields_values
FROM lead_records WHERE pipeline_id = 9877710
"""

STREAM_FLEET_USAGE_DAY = f"""
WITH {_CAR_DAYS}
SELECT usage_date, car_id, plate, COUNT(*)::BIGINT AS rentals_cnt, TRUE AS is_rented
FROM car_days GROUP BY usage_date, car_id, plate
"""

STREAM_STATUS_CHANGES = f"WITH {_TRANSITIONS} SELECT * FROM transitions"

BOOTSTRAP_LEAD_HISTORY = f"""
WITH {_LEAD_DECODED},
  first_day AS (SELECT MIN(extract_date) AS d FROM lead_records),
  src AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY extract_date, page, pos, landing) AS rn
      FROM decoded WHERE len(bad_fields) = 0 AND id IS NOT NULL AND extract_date = (SELECT d FROM first_day)) WHERE rn = 1)
SELECT {_LEAD_COLUMNS}, CAST((SELECT d FROM first_day) AS TIMESTAMP) + INTERVAL 3 HOUR AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
       CAST((SELECT d FROM first_day) AS TIMESTAMP) + INTERVAL 3 HOUR AS load_date
FROM src
"""

LOAD_LEAD_STAGING_LATEST = f"""
WITH {_LEAD_DECODED},
  per_day AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY id, extract_date ORDER BY page, pos, landing) AS rn
      FROM decoded WHERE len(bad_fields) = 0 AND id IS NOT NULL) WHERE rn = 1),
  marked AS (
    SELECT *, ({_LEAD_COLUMNS.replace('id, ', '', 1)}) AS vals,
           ROW_NUMBER() OVER (PARTITION BY id ORDER BY extract_date DESC) AS newest
    FROM per_day),
  changes AS (
    SELECT *, vals IS DISTINCT FROM LAG(vals) OVER (PARTITION BY id ORDER BY extract_date) AS moved FROM marked),
  last_change AS (SELECT id, MAX(extract_date) AS d FROM changes WHERE moved GROUP BY id)
SELECT {', '.join('c.' + c.strip() for c in _LEAD_COLUMNS.split(','))}, CAST(l.d AS TIMESTAMP) + INTERVAL 3 HOUR AS load_date
FROM changes c JOIN last_change l USING (id) WHERE c.newest = 1
"""

_FETCH = """
  fetched AS (
    SELECT DISTINCT status_id, pipeline_id, pipeline_name, status_name, status_sort, is_archive
    FROM flattened WHERE extract_date = (SELECT MAX(extract_date) FROM pipeline_pages))
"""

LOAD_STATUS_DICTIONARY = (
    "WITH flattened AS (" + FLATTEN_LEAD_STATUSES + "), " + _FETCH + f"""
SELECT COALESCE(f.status_id, d.status_id) AS status_id,
  CASE WHEN f.status_id IS NULL THEN d.pipeline_id ELSE f.pipeline_id END AS pipeline_id,
  CASE WHEN f.status_id IS NULL THEN d.pipeline_name ELSE f.pipeline_name END AS pipeline_name,
  CASE WHEN f.status_id IS NULL THEN d.status_name ELSE f.status_name END AS status_name,
  CASE WHEN f.status_id IS NULL THEN d.status_sort ELSE f.status_sort END AS status_sort,
  CASE WHEN f.status_id IS NULL THEN d.is_archive ELSE f.is_archive END AS is_archive,
  CASE WHEN f.status_id IS NULL THEN d.load_date
       WHEN d.status_id IS NULL OR (f.pipeline_id, f.pipeline_name, f.status_name, f.status_sort, f.is_archive)
            IS DISTINCT FROM (d.pipeline_id, d.pipeline_name, d.status_name, d.status_sort, d.is_archive)
       THEN {RUN_TS} ELSE d.load_date END AS load_date
FROM fetched f FULL OUTER JOIN status_dict d ON f.status_id = d.status_id
"""
)

STATUS_DICTIONARY_DIFF = (
    "WITH flattened AS (" + FLATTEN_LEAD_STATUSES + """),
  per_day AS (
    SELECT extract_date, status_id, list_sort(list(DISTINCT {'v': pipeline_id})) AS pipeline_id,
           list_sort(list(DISTINCT {'v': pipeline_name})) AS pipeline_name, list_sort(list(DISTINCT {'v': status_name})) AS status_name,
           list_sort(list(DISTINCT {'v': status_sort})) AS status_sort, list_sort(list(DISTINCT {'v': is_archive})) AS is_archive
    FROM flattened GROUP BY extract_date, status_id),
  days AS (SELECT DISTINCT extract_date AS d FROM per_day),
  pairs AS (SELECT * FROM (SELECT LAG(d) OVER (ORDER BY d) AS prev_date, d AS next_date FROM days) WHERE prev_date IS NOT NULL),
  p AS (SELECT pr.prev_date, pr.next_date, s.* FROM pairs pr JOIN per_day s ON s.extract_date = pr.prev_date),
  n AS (SELECT pr.prev_date, pr.next_date, s.* FROM pairs pr JOIN per_day s ON s.extract_date = pr.next_date),
  j AS (
    SELECT COALESCE(p.prev_date, n.prev_date) AS prev_date, COALESCE(p.next_date, n.next_date) AS next_date,
           COALESCE(p.status_id, n.status_id) AS status_id, p.status_id IS NOT NULL AS in_p, n.status_id IS NOT NULL AS in_n,
           list_filter([
             CASE WHEN p.pipeline_id IS DISTINCT FROM n.pipeline_id THEN 'pipeline_id' END,
             CASE WHEN p.pipeline_name IS DISTINCT FROM n.pipeline_name THEN 'pipeline_name' END,
             CASE WHEN p.status_name IS DISTINCT FROM n.status_name THEN 'status_name' END,
             CASE WHEN p.status_sort IS DISTINCT FROM n.status_sort THEN 'status_sort' END,
             CASE WHEN p.is_archive IS DISTINCT FROM n.is_archive THEN 'is_archive' END], lambda x: x IS NOT NULL) AS diff
    FROM p FULL OUTER JOIN n ON p.prev_date = n.prev_date AND p.status_id = n.status_id)
SELECT prev_date, next_date, status_id,
       CASE WHEN NOT in_p THEN 'added' WHEN NOT in_n THEN 'removed' ELSE 'changed' END AS kind,
       CASE WHEN in_p AND in_n THEN diff ELSE [] END AS changed_columns
FROM j WHERE NOT in_p OR NOT in_n OR len(diff) > 0
"""
)

ALL.update(
    {
        "read_lead_pages": READ_LEAD_PAGES,
        "lead_snapshot_roundtrip": LOAD_LEAD_STAGING,
        "stream_lead_staging": LOAD_LEAD_STAGING,
        "stream_fleet_usage_day": STREAM_FLEET_USAGE_DAY,
        "stream_status_changes": STREAM_STATUS_CHANGES,
        "bootstrap_lead_history": BOOTSTRAP_LEAD_HISTORY,
        "load_lead_staging_latest": LOAD_LEAD_STAGING_LATEST,
        "load_status_dictionary": LOAD_STATUS_DICTIONARY,
        "status_dictionary_diff": STATUS_DICTIONARY_DIFF,
    }
)


# ---------------------------------------------------------------- the daily load, composed


def _on_merged(statement: str) -> str:
    """`statement` evaluated over the histories after the latest extract's merges."""
    return (
        f"WITH car_history AS ({MERGE_CAR_HISTORY}), client_history AS ({MERGE_CLIENT_HISTORY}), "
        f"lead_history AS ({MERGE_LEAD_HISTORY}), status_dict AS ({LOAD_STATUS_DICTIONARY}) "
        f"SELECT * FROM ({statement})"
    )


def _latest_only(statement: str) -> str:
    return statement.replace(
        "FROM decoded WHERE len(bad_fields) = 0 AND id IS NOT NULL) WHERE rn = 1",
        f"FROM decoded WHERE len(bad_fields) = 0 AND id IS NOT NULL AND extract_date = {_LATEST}) WHERE rn = 1",
    )


def _count(name: str, statement: str) -> str:
    return f"SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS row_count FROM ({statement})"


DAILY_REFRESH = " UNION ALL ".join(
    [
        _count("stg_cars", _latest_only(LOAD_CAR_STAGING)),
        _count("stg_clients", _latest_only(LOAD_CLIENT_STAGING)),
        _count("stg_leads", _latest_only(LOAD_LEAD_STAGING)),
        _count("dict_status_leads", LOAD_STATUS_DICTIONARY),
        _count("ods_cars_hist", MERGE_CAR_HISTORY),
        _count("ods_clients_hist", MERGE_CLIENT_HISTORY),
        _count("ods_leads_hist", MERGE_LEAD_HISTORY),
        _count("dim_car", _on_merged(BUILD_DIM_CAR)),
        _count("dim_client", _on_merged(BUILD_DIM_CLIENT)),
        _count("dim_status", _on_merged(BUILD_DIM_STATUS)),
        _count("fact_rentals", _on_merged(BUILD_FACT_RENTALS)),
        _count("fact_lead_status_change", _on_merged(BUILD_FACT_LEAD_STATUS_CHANGE)),
        _count("fact_fleet_usage_day", _on_merged(BUILD_FACT_FLEET_USAGE_DAY)),
    ]
)

_FIRST_DAY = "(SELECT MIN(extract_date) FROM lead_records)"
_LAST_DAY = "(SELECT MAX(extract_date) FROM lead_records)"

# Two daily merges in a row: the first extract over the stored history, then the last one.
REPLAY_EXTRACT_DAYS = (
    f"WITH lead_history AS ({_merge('lead_history', _LEAD_DECODED, _LEAD_TRACKED, _FIRST_DAY)}) "
    f"SELECT * FROM ({_merge('lead_history', _LEAD_DECODED, _LEAD_TRACKED, _LAST_DAY)})"
)

ALL.update(
    {
        "daily_refresh": DAILY_REFRESH,
        "resume_daily_refresh": DAILY_REFRESH,
        "replay_extract_days": REPLAY_EXTRACT_DAYS,
        "stream_lead_history_merge": REPLAY_EXTRACT_DAYS,
    }
)


# ---------------------------------------------------------------- reports over time

DAILY_STATUS_SNAPSHOT = """
WITH days AS (SELECT CAST(UNNEST(range(MIN(valid_from)::DATE, MAX(valid_from)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM lead_history),
  stands AS (
    SELECT d, id, status_id, budget, ROW_NUMBER() OVER (PARTITION BY d, id ORDER BY valid_from DESC) AS rn
    FROM days JOIN lead_history ON valid_from < d + INTERVAL 1 DAY)
SELECT d AS snapshot_date, status_id, COUNT(*)::BIGINT AS leads, COALESCE(SUM(budget), 0)::DECIMAL(38, 9) AS budget,
       (COUNT(*) - COUNT(budget))::BIGINT AS without_budget
FROM stands WHERE rn = 1 GROUP BY d, status_id
"""

LEAD_STATUS_STAYS = """
WITH marked AS (
    SELECT *, ROW_NUMBER() OVER w AS rn, CASE WHEN ROW_NUMBER() OVER w = 1 OR status_id IS DISTINCT FROM LAG(status_id) OVER w THEN 1 ELSE 0 END AS starts
    FROM lead_history WINDOW w AS (PARTITION BY id ORDER BY valid_from)),
  numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY id ORDER BY valid_from) AS stay FROM marked),
  stays AS (SELECT id, stay, MIN(valid_from) AS entered_at, ANY_VALUE(status_id) AS status_id, COUNT(*)::BIGINT AS versions,
                   (array_agg(valid_to ORDER BY valid_from DESC))[1] AS last_to FROM numbered GROUP BY id, stay),
  ends AS (SELECT *, COALESCE(LEAD(entered_at) OVER (PARTITION BY id ORDER BY stay), last_to) AS left_at FROM stays)
SELECT id AS lead_id, entered_at, status_id, versions, left_at,
       CAST(floor((epoch_us(left_at) - epoch_us(entered_at) + 500000) / 1000000) AS BIGINT) AS stay_seconds
FROM ends
"""

FLEET_REVENUE_BY_MONTH = f"""
WITH rates AS ({LEAD_DAILYRATE_PARSED}),
  rentals AS (
    SELECT l.*, c.id AS car_id, r.dailyrate_value AS rate, s.status_sort = 10000 AS won
    FROM lead_history l JOIN rates r ON r.lead_id = l.id LEFT JOIN status_dict s ON s.status_id = l.status_id
      LEFT JOIN car_history c ON c.is_current AND c.plate = l.plate AND l.plate <> ''
    WHERE l.is_current AND l.rental_end > l.rental_start),
  days AS (
    SELECT *, CAST(UNNEST(range(rental_start::DATE, (rental_end - INTERVAL 1 SECOND)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM rentals)
SELECT car_id, date_trunc('month', d)::DATE AS month, COUNT(*)::BIGINT AS rental_days, (COUNT(*) - COUNT(rate))::BIGINT AS unpriced_days,
       COALESCE(SUM(rate), 0)::DECIMAL(38, 9) AS booked_revenue, COALESCE(SUM(rate) FILTER (WHERE won), 0)::DECIMAL(38, 9) AS won_revenue
FROM days GROUP BY car_id, month
"""

CLIENT_RETENTION_BY_MONTH = """
WITH active AS (
    SELECT DISTINCT c.id AS client_id, date_trunc('month', l.rental_start)::DATE AS m
    FROM lead_history l JOIN status_dict s ON s.status_id = l.status_id AND s.status_sort = 10000
      JOIN client_history c ON c.is_current AND c.license = l.license AND l.license <> ''
    WHERE l.is_current AND l.rental_start IS NOT NULL),
  cohorts AS (SELECT client_id, MIN(m) AS cohort_month FROM active GROUP BY client_id),
  sizes AS (SELECT cohort_month, COUNT(*)::BIGINT AS cohort_clients FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, m)::INTEGER AS months_later, cohort_clients, COUNT(*)::BIGINT AS active_clients,
       COUNT(*) / cohort_clients AS retention
FROM active JOIN cohorts USING (client_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, m, cohort_clients
"""

STALE_FLEET_USAGE_DAYS = """
WITH days AS (
    SELECT l.id, l.is_current, l.valid_to, c.id AS car_id, c.plate,
           CAST(UNNEST(range(rental_start::DATE, (rental_end - INTERVAL 1 SECOND)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS usage_date
    FROM lead_history l JOIN car_history c ON c.is_current AND c.plate = l.plate
    WHERE rental_end > rental_start)
SELECT usage_date, car_id, plate, COUNT(DISTINCT id)::BIGINT AS leads, MAX(valid_to) AS last_supported_until
FROM days GROUP BY usage_date, car_id, plate HAVING NOT bool_or(is_current)
"""

ALL.update(
    {
        "daily_status_snapshot": DAILY_STATUS_SNAPSHOT,
        "lead_status_stays": LEAD_STATUS_STAYS,
        "fleet_revenue_by_month": FLEET_REVENUE_BY_MONTH,
        "client_retention_by_month": CLIENT_RETENTION_BY_MONTH,
        "stale_fleet_usage_days": STALE_FLEET_USAGE_DAYS,
        "backfill_lead_extract": REPLAY_EXTRACT_DAYS,
    }
)

RENTALS_FACT_HISTORY = """
WITH leads AS (SELECT id, status_id, plate, license, valid_from AS f, LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS t FROM lead_history),
  cars AS (SELECT id, plate AS k, valid_from AS f, LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS t FROM car_history),
  clients AS (SELECT id, license AS k, valid_from AS f, LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS t FROM client_history),
  moments AS (
    SELECT id, f AS m FROM leads
    UNION SELECT l.id, b.m FROM leads l JOIN (SELECT k, f AS m FROM cars UNION SELECT k, t FROM cars) b ON b.k = l.plate AND b.m > l.f AND (l.t IS NULL OR b.m < l.t)
    UNION SELECT l.id, b.m FROM leads l JOIN (SELECT k, f AS m FROM clients UNION SELECT k, t FROM clients) b ON b.k = l.license AND b.m > l.f AND (l.t IS NULL OR b.m < l.t)),
  states AS (
    SELECT m.id, m.m, ROW(l.status_id, c.id, p.id) AS state, l.status_id, c.id AS car_id, p.id AS client_id
    FROM moments m JOIN leads l ON l.id = m.id AND l.f <= m.m AND (l.t IS NULL OR m.m < l.t)
    LEFT JOIN cars c ON c.k = l.plate AND c.k <> '' AND c.f <= m.m AND (c.t IS NULL OR m.m < c.t)
    LEFT JOIN clients p ON p.k = l.license AND p.k <> '' AND p.f <= m.m AND (p.t IS NULL OR m.m < p.t)),
  marked AS (
    SELECT *, ROW_NUMBER() OVER w = 1 OR state IS DISTINCT FROM LAG(state) OVER w AS starts FROM states WINDOW w AS (PARTITION BY id ORDER BY m))
SELECT id AS lead_id, m AS reported_from, LEAD(m) OVER (PARTITION BY id ORDER BY m) AS reported_to, status_id, car_id, client_id
FROM marked WHERE starts
"""


def _newest(column: str) -> str:
    filled = f"{column} IS NOT NULL" if column == "birth_date" else f"regexp_replace({column}, '[\\s\\p{{Z}}]', '', 'g') <> ''"
    return f"(array_agg({column} ORDER BY valid_from DESC, id DESC) FILTER ({filled}))[1] AS {column}"


MERGE_DUPLICATE_CLIENTS = (
    "WITH persons AS (" + CLIENT_IDENTITY_CLUSTERS + f"""),
  cards AS (SELECT c.*, p.cluster_id, regexp_replace(c.license, '[\\s\\p{{Z}}]', '', 'g') AS k FROM client_history c JOIN persons p ON p.client_id = c.id WHERE c.is_current),
  rentals AS (
    SELECT cluster_id, COUNT(DISTINCT l.id)::BIGINT AS n FROM cards c JOIN lead_history l ON l.is_current AND c.k <> '' AND regexp_replace(l.license, '[\\s\\p{{Z}}]', '', 'g') = c.k
    GROUP BY cluster_id)
SELECT cluster_id AS client_id, list_sort(list(DISTINCT id)) AS card_ids,
       {', '.join(_newest(c) for c in ('gender', 'phone', 'email', 'nationality', 'birth_date', 'license', 'client_name'))},
       COALESCE(ANY_VALUE(n), 0)::BIGINT AS rentals
FROM cards LEFT JOIN rentals USING (cluster_id) GROUP BY cluster_id
"""
)

RETIRE_DELETED_LEADS = f"""
WITH {_CAR_DAYS},
  export AS (SELECT * FROM lead_records WHERE extract_date = {_LAST_DAY}),
  gone AS (
    SELECT id FROM lead_history WHERE is_current AND id NOT IN (SELECT id FROM export WHERE pipeline_id = 9877710)
    AND EXISTS (SELECT 1 FROM export WHERE pipeline_id = 9877710))
SELECT id AS lead_id, CASE WHEN id IN (SELECT id FROM export) THEN 'moved' ELSE 'deleted' END AS reason,
       (SELECT COUNT(*) FROM car_days d WHERE d.id = gone.id)::BIGINT AS usage_days
FROM gone
"""

ALL.update({"rentals_fact_history": RENTALS_FACT_HISTORY, "merge_duplicate_clients": MERGE_DUPLICATE_CLIENTS, "retire_deleted_leads": RETIRE_DELETED_LEADS})
