"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The statements run over views named like the input tables and are an
independent restatement of each job's definition, used by the tests to check
the Spark plans. They are written for clarity, not speed.
"""

# Messages of the log topic, once per key; the JSON checks and the six fields.
_PARSED = """
WITH msgs AS (
    SELECT DISTINCT ON (topic, partition_id, msg_offset) topic, partition_id, msg_offset, value
    FROM log_messages WHERE topic = 'recharge-log'
),
checked AS (
    SELECT *, (value IS NULL OR NOT coalesce(json_valid(value), false)
               OR (CASE WHEN json_valid(value) THEN json_type(value::JSON) END) <> 'OBJECT') AS malformed
    FROM msgs
),
parsed AS (
    SELECT topic, partition_id, msg_offset, value, malformed,
        CASE WHEN NOT malformed THEN value::JSON->>'$.serviceName' END AS service_name,
        CASE WHEN NOT malformed THEN value::JSON->>'$.bussinessRst' END AS bussiness_rst,
        CASE WHEN NOT malformed THEN value::JSON->>'$.chargefee' END AS chargefee,
        CASE WHEN NOT malformed THEN value::JSON->>'$.requestId' END AS request_id,
        CASE WHEN NOT malformed THEN value::JSON->>'$.receiveNotifyTime' END AS receive_notify_time,
        CASE WHEN NOT malformed THEN value::JSON->>'$.provinceCode' END AS province_code
    FROM checked
)
"""

_DIMENSION = """
dim_tokens AS (
    SELECT line_no, string_split(line, ' ') AS tok
    FROM province_lines WHERE NOT regexp_full_match(line, ' *')
),
dim AS (
    SELECT tok[1] AS province_code, arg_max(tok[2], line_no) AS province
    FROM dim_tokens GROUP BY tok[1]
)
"""

_FACTS = (
    _PARSED
    + ","
    + _DIMENSION
    + """,
notif AS (
    SELECT p.*, d.province,
        CASE WHEN regexp_full_match(p.chargefee, '[+-]?[0-9]+(\\.[0-9]+)?')
             THEN TRY_CAST(p.chargefee AS DECIMAL(18,2)) END AS fee,
        CASE WHEN regexp_full_match(substr(p.request_id, 1, 17), '[0-9]{17}')
             THEN try_strptime(substr(p.request_id, 1, 17), '%Y%m%d%H%M%S%g') END AS request_ts,
        CASE WHEN regexp_full_match(p.receive_notify_time, '[0-9]{17}')
             THEN try_strptime(p.receive_notify_time, '%Y%m%d%H%M%S%g') END AS notify_ts
    FROM parsed p LEFT JOIN dim d ON p.province_code = d.province_code
    WHERE p.malformed OR p.service_name IS NULL OR lower(p.service_name) = 'rechargenotifyreq'
),
judged AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed_json'
        WHEN service_name IS NULL THEN 'missing_service'
        WHEN bussiness_rst IS NULL THEN 'missing_result'
        WHEN bussiness_rst = '0000' AND fee IS NULL THEN 'bad_fee'
        WHEN request_ts IS NULL THEN 'bad_request_time'
        WHEN notify_ts IS NULL THEN 'bad_notify_time'
        WHEN province IS NULL THEN 'unknown_province'
    END AS reject_reason
    FROM notif
),
facts AS (
    SELECT topic, partition_id, msg_offset,
        substr(request_id, 1, 8) AS day, substr(request_id, 1, 10) AS hour,
        substr(request_id, 1, 12) AS minute, province,
        CASE WHEN bussiness_rst = '0000' THEN 1 ELSE 0 END AS success,
        CASE WHEN bussiness_rst = '0000' THEN fee ELSE 0.00 END AS amount,
        epoch_ms(notify_ts) - epoch_ms(request_ts) AS duration_ms,
        request_id, request_ts
    FROM judged WHERE reject_reason IS NULL
)
"""
)

RECHARGE_FACTS_SQL = _FACTS + "SELECT * FROM facts"

REJECTED_RECORDS_SQL = (
    _FACTS + "SELECT topic, partition_id, msg_offset, value, reject_reason FROM judged WHERE reject_reason IS NOT NULL"
)

REJECT_SUMMARY_SQL = (
    _FACTS + "SELECT reject_reason, count(*) AS messages FROM judged WHERE reject_reason IS NOT NULL GROUP BY 1"
)

HOURLY_TOTALS_SQL = _FACTS + "SELECT hour, count(*) AS orders, sum(amount) AS amount FROM facts GROUP BY hour"

DAILY_OVERVIEW_SQL = (
    _FACTS
    + "SELECT day, count(*) AS orders, sum(amount) AS amount, sum(success) AS successes, "
    "sum(duration_ms) AS duration_ms FROM facts GROUP BY day"
)

MINUTE_ORDERS_SQL = _FACTS + "SELECT minute, count(*) AS orders FROM facts GROUP BY minute"

HOURLY_PROVINCE_FAILURES_SQL = (
    _FACTS + "SELECT hour, province, count(*) - sum(success) AS failures FROM facts GROUP BY hour, province"
)

# Half-up rounding on the exact ratio, in integers.
_RATES = (
    _FACTS
    + """, rates AS (
    SELECT province, count(*) AS orders, sum(success) AS successes,
        ((200 * sum(success) + count(*)) // (2 * count(*))) / 100.0 AS success_rate
    FROM facts GROUP BY province
)
"""
)

PROVINCE_SUCCESS_RATE_SQL = _RATES + "SELECT province, orders, successes, success_rate FROM rates"

FAILURE_COUNT_SQL = (
    _FACTS
    + "SELECT province, count(*) AS orders, sum(success) AS successes, count(*) - sum(success) AS failures "
    "FROM facts GROUP BY province"
)

ROUNDED_SUCCESS_RATE_SQL = _RATES + "SELECT province, success_rate, printf('%.2f', success_rate) AS rate_text FROM rates"

MEASURES_BY_MINUTE_PROVINCE_SQL = (
    _FACTS
    + "SELECT minute, province, count(*) AS orders, sum(amount) AS amount, sum(success) AS successes, "
    "sum(duration_ms) AS duration_ms FROM facts GROUP BY minute, province"
)

TOP_PROVINCES_BY_ORDERS_SQL = (
    _RATES
    + "SELECT CAST(row_number() OVER (ORDER BY orders DESC, province) AS INTEGER) AS rank, province, orders, "
    "successes, success_rate FROM rates ORDER BY orders DESC, province LIMIT 10"
)

FIRST_PROVINCES_BY_NAME_SQL = _RATES + "SELECT province, success_rate FROM rates ORDER BY province LIMIT 10"

LOWEST_SUCCESS_PROVINCES_SQL = (
    _RATES
    + "SELECT CAST(row_number() OVER (ORDER BY success_rate, province) AS INTEGER) AS rank, province, "
    "success_rate FROM rates ORDER BY success_rate, province LIMIT 10"
)

PARSE_LOG_JSON_SQL = (
    _PARSED
    + "SELECT topic, partition_id, msg_offset, service_name, bussiness_rst, chargefee, request_id, "
    "receive_notify_time, province_code, malformed FROM parsed"
)

_NOTIFICATIONS = "FROM parsed WHERE NOT malformed AND lower(service_name) = 'rechargenotifyreq'"

FILTER_NOTIFICATIONS_SQL = _PARSED + "SELECT topic, partition_id, msg_offset, value " + _NOTIFICATIONS

SUCCESS_FLAG_SQL = (
    _PARSED
    + "SELECT topic, partition_id, msg_offset, bussiness_rst, CAST(bussiness_rst = '0000' AS INTEGER) AS success "
    + _NOTIFICATIONS
)

FEE_TO_NUMBER_SQL = (
    _PARSED
    + "SELECT topic, partition_id, msg_offset, chargefee, CASE WHEN regexp_full_match(chargefee, "
    "'[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(chargefee AS DECIMAL(18,2)) END AS fee " + _NOTIFICATIONS
)

SUCCESSFUL_AMOUNT_SQL = (
    _PARSED
    + "SELECT topic, partition_id, msg_offset, CASE WHEN bussiness_rst = '0000' THEN (CASE WHEN "
    "regexp_full_match(chargefee, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(chargefee AS DECIMAL(18,2)) END) "
    "WHEN bussiness_rst IS NOT NULL THEN 0.00 END AS amount " + _NOTIFICATIONS
)

TIME_BUCKETS_SQL = (
    _PARSED
    + "SELECT topic, partition_id, msg_offset, substr(request_id, 1, 8) AS day, substr(request_id, 1, 10) AS hour, "
    "substr(request_id, 1, 12) AS minute " + _NOTIFICATIONS + " AND request_id IS NOT NULL"
)

_TIMES = (
    _PARSED
    + """, times AS (
    SELECT topic, partition_id, msg_offset,
        CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
             THEN try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g') END AS request_ts,
        CASE WHEN regexp_full_match(receive_notify_time, '[0-9]{17}')
             THEN try_strptime(receive_notify_time, '%Y%m%d%H%M%S%g') END AS notify_ts
    """
    + _NOTIFICATIONS
    + ")\n"
)

PARSE_COMPACT_TIME_SQL = _TIMES + "SELECT * FROM times"

RECHARGE_DURATION_SQL = (
    _TIMES
    + "SELECT topic, partition_id, msg_offset, epoch_ms(notify_ts) - epoch_ms(request_ts) AS duration_ms "
    "FROM times WHERE request_ts IS NOT NULL AND notify_ts IS NOT NULL"
)

PROVINCE_LOOKUP_SQL = (
    _PARSED
    + ","
    + _DIMENSION
    + "SELECT p.topic, p.partition_id, p.msg_offset, p.province_code, d.province FROM parsed p "
    "LEFT JOIN dim d ON p.province_code = d.province_code "
    "WHERE NOT p.malformed AND lower(p.service_name) = 'rechargenotifyreq'"
)

MESSAGE_PAYLOAD_SQL = (
    "SELECT value FROM (SELECT DISTINCT ON (topic, partition_id, msg_offset) value FROM log_messages "
    "WHERE topic = 'recharge-log')"
)

DIMENSION_LAST_WINS_SQL = "WITH " + _DIMENSION + "SELECT province_code, province FROM dim"

SPLIT_DIMENSION_LINE_SQL = (
    "SELECT line_no, string_split(line, ' ')[1] AS province_code, "
    "CASE WHEN len(string_split(line, ' ')) > 1 THEN string_split(line, ' ')[2] END AS province "
    "FROM province_lines WHERE NOT regexp_full_match(line, ' *')"
)

HOURLY_FAILURE_RATE_SQL = (
    _FACTS
    + "SELECT hour, province, count(*) AS orders, count(*) - sum(success) AS failures, "
    "((200 * (count(*) - sum(success)) + count(*)) // (2 * count(*))) / 100.0 AS failure_rate "
    "FROM facts GROUP BY hour, province"
)

PROVINCE_CODE_COLLISIONS_SQL = (
    "WITH "
    + _DIMENSION
    + ", named AS (SELECT province, province_code, count(*) OVER (PARTITION BY province) AS codes FROM dim) "
    "SELECT province, province_code, codes FROM named WHERE codes > 1"
)

# Day hashes of the counter store pivoted to one row per day; a missing field is 0.
_DAY_FIELDS = """
day_fields AS (
    SELECT store_key, hash_field, TRY_CAST(store_value AS DECIMAL(38,10)) AS v
    FROM counter_store
    WHERE regexp_full_match(store_key, '[0-9]{8}') AND hash_field IN ('count', 'money', 'success', 'time')
)
"""

STORED_DAY_COUNTERS_SQL = (
    "WITH "
    + _DAY_FIELDS
    + "SELECT store_key AS day, "
    "coalesce(CAST(trunc(max(CASE WHEN hash_field = 'count' THEN v END)) AS BIGINT), 0) AS orders, "
    "coalesce(round(max(CASE WHEN hash_field = 'money' THEN v END), 2), 0) AS amount, "
    "coalesce(CAST(trunc(max(CASE WHEN hash_field = 'success' THEN v END)) AS BIGINT), 0) AS successes, "
    "coalesce(CAST(trunc(max(CASE WHEN hash_field = 'time' THEN v END)) AS BIGINT), 0) AS duration_ms "
    "FROM day_fields GROUP BY store_key"
)

STORED_MINUTE_COUNTERS_SQL = (
    "SELECT store_key AS minute, "
    "coalesce(CAST(trunc(max(TRY_CAST(store_value AS DECIMAL(38,10)))) AS BIGINT), 0) AS orders "
    "FROM counter_store WHERE regexp_full_match(store_key, '[0-9]{12}') AND hash_field IS NULL GROUP BY store_key"
)

COUNTER_DRIFT_SQL = (
    _FACTS
    + ", "
    + _DAY_FIELDS
    + """, stored AS (
    SELECT store_key AS day,
        coalesce(CAST(trunc(max(CASE WHEN hash_field = 'count' THEN v END)) AS BIGINT), 0) AS orders,
        coalesce(round(max(CASE WHEN hash_field = 'money' THEN v END), 2), 0) AS amount,
        coalesce(CAST(trunc(max(CASE WHEN hash_field = 'success' THEN v END)) AS BIGINT), 0) AS successes,
        coalesce(CAST(trunc(max(CASE WHEN hash_field = 'time' THEN v END)) AS BIGINT), 0) AS duration_ms
    FROM day_fields GROUP BY store_key
),
logged AS (
    SELECT day, count(*) AS orders, sum(amount) AS amount, sum(success) AS successes,
        sum(duration_ms) AS duration_ms
    FROM facts GROUP BY day
)
SELECT coalesce(s.day, l.day) AS day,
    coalesce(s.orders, 0) AS stored_orders, coalesce(l.orders, 0) AS log_orders,
    coalesce(s.amount, 0) AS stored_amount, coalesce(l.amount, 0) AS log_amount,
    coalesce(s.successes, 0) AS stored_successes, coalesce(l.successes, 0) AS log_successes,
    coalesce(s.duration_ms, 0) AS stored_duration_ms, coalesce(l.duration_ms, 0) AS log_duration_ms,
    coalesce(s.orders, 0) = coalesce(l.orders, 0) AND coalesce(s.amount, 0) = coalesce(l.amount, 0)
        AND coalesce(s.successes, 0) = coalesce(l.successes, 0)
        AND coalesce(s.duration_ms, 0) = coalesce(l.duration_ms, 0) AS matches
FROM stored s FULL JOIN logged l ON s.day = l.day
"""
)

REJECT_RATE_BY_HOUR_SQL = (
    _FACTS
    + """, arrivals AS (
    SELECT DISTINCT topic, partition_id, msg_offset, date_trunc('hour', ingest_ts) AS arrival_hour
    FROM log_messages WHERE topic = 'recharge-log'
),
per_hour AS (
    SELECT a.arrival_hour, count(*) AS messages,
        count(*) FILTER (WHERE j.msg_offset IS NOT NULL AND j.reject_reason IS NULL) AS facts,
        count(*) FILTER (WHERE j.reject_reason IS NOT NULL) AS rejected
    FROM arrivals a LEFT JOIN judged j
        ON a.topic = j.topic AND a.partition_id = j.partition_id AND a.msg_offset = j.msg_offset
    GROUP BY a.arrival_hour
)
SELECT arrival_hour, messages, facts, rejected,
    ((200 * rejected + messages) // (2 * messages)) / 100.0 AS reject_share
FROM per_hour
"""
)

PROVINCE_HOURLY_AMOUNT_SQL = (
    _FACTS + "SELECT hour, province, count(*) AS orders, sum(amount) AS amount FROM facts GROUP BY hour, province"
)

DOUBLE_COUNTED_RECHARGES_SQL = (
    _FACTS
    + """SELECT request_id, day, count(*) AS notifications, sum(success) AS successes,
    sum(amount) AS reported_amount, sum(amount) - max(amount) AS overstated_amount
FROM facts GROUP BY request_id, day HAVING count(*) > 1"""
)

HANDLING_TIME_PERCENTILES_SQL = (
    _FACTS
    + """SELECT day, province, count(*) AS orders, quantile_disc(duration_ms, 0.5) AS p50_ms,
    quantile_disc(duration_ms, 0.95) AS p95_ms, quantile_disc(duration_ms, 0.99) AS p99_ms, max(duration_ms) AS max_ms
FROM facts GROUP BY day, province"""
)

PROVINCE_OUTAGES_SQL = (
    _FACTS
    + """, ended AS (
    SELECT f.province, f.request_ts,
        (SELECT min(s.request_ts) FROM facts s
         WHERE s.province = f.province AND s.success = 1 AND s.request_ts > f.request_ts) AS ended_at
    FROM facts f WHERE f.success = 0
)
SELECT province, min(request_ts) AS started_at, ended_at, count(*) AS failures
FROM ended GROUP BY province, ended_at HAVING count(*) >= 3"""
)
