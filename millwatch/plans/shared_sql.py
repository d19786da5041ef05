"""Common table expressions that the DuckDB statements beside the queries build on."""

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_DATE_TIME_PATTERN = rf"\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d"

LENIENT_TIME_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?[0-5]\d)?)?)?"


def strict_time_sql(value: str) -> str:
    return rf"""CASE WHEN regexp_full_match({value}, '{_DATE_TIME_PATTERN}(Z|[+-]\d\d([0-5]\d)?)')
        THEN make_timestamp(epoch_us(try_cast({value} AS TIMESTAMPTZ))) END"""


def json_sql(value: str, kind: str = "OBJECT") -> str:
    """The text as JSON if it is of that kind. DuckDB alone takes NaN and trailing commas too."""
    outside_strings = rf"""regexp_replace({value}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({value})
        AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')
        THEN CASE WHEN json_type({value}) = '{kind}' THEN {value}::JSON END END"""


def _number_sql(name: str, data_type: str, spelling: str, fraction: str) -> str:
    value = f"(doc ->> '{name}')"
    return f"""CASE json_type(doc, '{name}')
        WHEN 'BOOLEAN' THEN ({value} = 'true')::{data_type}
        WHEN 'DOUBLE' THEN try_cast({fraction}({value}::DOUBLE) AS {data_type})
        ELSE CASE WHEN regexp_full_match(trim({value}), '{spelling}')
            THEN try_cast(trim({value}) AS {data_type}) END END"""


def _integer_sql(name: str) -> str:
    return _number_sql(name, "BIGINT", r"[+-]?\d+", "trunc")


def _double_sql(name: str) -> str:
    return _number_sql(
        name, "DOUBLE", r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN", ""
    )


def classified_sql(source: str) -> str:
    """`timed` adds the two clocks to the readings, and `classified` fills and rates them."""
    return rf"""
timed AS (
    SELECT *, {strict_time_sql("time_text")} AS ts,
        CASE WHEN regexp_full_match(collected_at, '{_DATE_TIME_PATTERN}(\.\d+)?Z?')
            THEN try_cast(rtrim(collected_at, 'Z') AS TIMESTAMP) END AS collected
    FROM {source}
),
filled AS (
    SELECT * REPLACE (coalesce(motor1, 0) AS motor1, coalesce(motor2, 0) AS motor2,
        coalesce(motor3, 0) AS motor3, coalesce(is_fail, false) AS is_fail)
    FROM timed
),
classified AS (
    SELECT *, (sensor1 + sensor2 + sensor3) / 3 AS sensor_avg,
        try(motor1 + motor2 + motor3) AS motor_total,
        CASE WHEN ts IS NULL OR device_id NOT BETWEEN 1 AND 100 THEN 'CHECK'
            WHEN is_fail OR NOT ({ALL_IN_RANGE}) THEN 'ALERT' ELSE 'NORMAL' END AS status
    FROM filled
)"""


ALL_IN_RANGE = """sensor1 BETWEEN 0 AND 100 AND sensor2 BETWEEN 0 AND 100
    AND sensor3 BETWEEN 0 AND 150 AND motor1 BETWEEN 0 AND 2000 AND motor2 BETWEEN 0 AND 1500
    AND motor3 BETWEEN 0 AND 1800"""

MEASURE_LIST = "sensor1, sensor2, sensor3, motor1, motor2, motor3"

# Selecting this turns a reading into one row per measure.
UNPIVOT_MEASURES = f"""
    unnest(['sensor1', 'sensor2', 'sensor3', 'motor1', 'motor2', 'motor3']) AS measure_name,
    unnest([{MEASURE_LIST}]::DOUBLE[]) AS value,
    unnest([100, 100, 150, 2000, 1500, 1800]) AS high"""

ERROR_AGGREGATES = """count(*) AS total_count, count(*) FILTER (status = 'ALERT') AS error_count,
    (error_count / total_count) * 100 AS error_rate"""

CLASSIFIED_CTE = classified_sql("readings")

TIMELINE_CTE = f"""{CLASSIFIED_CTE},
timeline AS (FROM timed WHERE ts IS NOT NULL AND device_id BETWEEN 1 AND 100),
fleet_rows AS (FROM classified WHERE ts IS NOT NULL AND device_id BETWEEN 1 AND 100)"""

HOURLY_CTE = f"""
hourly AS (
    SELECT device_id, date_trunc('hour', ts) AS hour_start, {ERROR_AGGREGATES}
    FROM classified WHERE device_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)"""

VALIDATED_CTE = f"""
decoded AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
        {json_sql("msg_value")} AS object,
        CASE WHEN len(json_keys(object)) = len(list_distinct(json_keys(object)))
            THEN object END AS doc
    FROM sensor_messages
),
coerced AS (
    SELECT *, CASE WHEN json_type(doc, 'time') = 'VARCHAR' THEN doc ->> 'time' END AS time_text,
        {_integer_sql("DeviceId")} AS device_id,
        {", ".join(f"{_double_sql(f'sensor{n}')} AS sensor{n}" for n in (1, 2, 3))},
        {", ".join(f"{_integer_sql(f'motor{n}')} AS motor{n}" for n in (1, 2, 3))},
        CASE WHEN json_type(doc, 'isFail') = 'BOOLEAN'
            THEN (doc ->> 'isFail') = 'true' END AS is_fail,
        CASE WHEN json_type(doc, 'collected_at') = 'VARCHAR'
            THEN doc ->> 'collected_at' END AS collected_at,
        coalesce(json_exists(doc, 'time') AND json_exists(doc, 'DeviceId'), false) AS has_required,
        coalesce(regexp_full_match(time_text, '{LENIENT_TIME_PATTERN}')
            AND try_cast(left(time_text, 10) AS DATE) IS NOT NULL, false) AS has_iso_time
    FROM decoded
),
gated AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed_json'
        WHEN NOT has_required THEN 'missing_field'
        WHEN NOT has_iso_time THEN 'bad_time'
        WHEN device_id IS NULL THEN 'bad_device'
        WHEN sensor1 IS NULL OR sensor2 IS NULL OR sensor3 IS NULL THEN 'bad_sensor'
        WHEN motor1 IS NULL OR motor2 IS NULL OR motor3 IS NULL THEN 'bad_motor'
        ELSE 'accepted' END AS verdict
    FROM coerced
),
landed AS (
    SELECT * REPLACE (nullif(sensor1, 'NaN'::DOUBLE) AS sensor1,
            nullif(sensor2, 'NaN'::DOUBLE) AS sensor2, nullif(sensor3, 'NaN'::DOUBLE) AS sensor3),
        regexp_extract(time_text, '^.{{10}}(.[0-9:]+)?')::TIMESTAMP AS written
    FROM gated WHERE verdict = 'accepted'
)"""
