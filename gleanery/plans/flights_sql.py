"""DuckDB reference queries used by the tests to validate the flight analyses."""

DELAYS_CTE = """
delays AS (
    SELECT year, month, unique_carrier AS carrier, origin_airport_id AS origin,
        dest_airport_id AS dest, coalesce(dep_delay_new, 0) AS dep,
        coalesce(arr_delay_new, 300) AS arr
    FROM flights
)"""


def _build_adjusted_delays_query(arrival_airport_col: str) -> str:
    return f"""
WITH {DELAYS_CTE}
SELECT carrier, count(*) AS num_flights, avg(arr - arrival - departure) AS normalized_arrival_delay
FROM delays
JOIN (SELECT origin, avg(dep) AS departure FROM delays GROUP BY 1) USING (origin)
JOIN (SELECT {arrival_airport_col} AS dest, avg(arr) AS arrival FROM delays GROUP BY 1) USING (dest)
GROUP BY carrier
"""


ADJUSTED_DELAYS = _build_adjusted_delays_query("dest")

CARRIER_DELAY_RANKING = f"SELECT * EXCLUDE (num_flights) FROM ({ADJUSTED_DELAYS})"

CARRIER_DELAY_RANKING_COMPAT = (
    f"SELECT * EXCLUDE (num_flights) FROM ({_build_adjusted_delays_query('origin')})"
)

WORST_AIRPORTS = f"""
WITH {DELAYS_CTE},
means AS (
    SELECT 'departure' AS direction, origin AS airport, sum(dep) / count(*) AS avg_delay
    FROM delays GROUP BY origin
    UNION ALL
    SELECT 'arrival', dest, sum(arr) / count(*) FROM delays GROUP BY dest
)
SELECT direction,
    row_number() OVER (PARTITION BY direction ORDER BY avg_delay DESC, airport NULLS FIRST)::INT
        AS rank,
    airport, avg_delay
FROM means QUALIFY rank <= 20
"""

CARRIER_MONTHLY_TREND = f"""
WITH {DELAYS_CTE},
adjusted AS (
    SELECT *, arr - avg(arr) OVER (PARTITION BY year, month, dest)
        - avg(dep) OVER (PARTITION BY year, month, origin) AS delay
    FROM delays WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
),
months AS (
    SELECT carrier, year, month, count(*) AS num_flights, avg(delay) AS adjusted_delay
    FROM adjusted WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.adjusted_delay - p.adjusted_delay AS change
FROM months m LEFT JOIN months p ON p.carrier IS NOT DISTINCT FROM m.carrier
    AND p.year::BIGINT * 12 + p.month + 1 = m.year::BIGINT * 12 + m.month
"""

BEST_CARRIER_BY_ROUTE = f"""
WITH {DELAYS_CTE}
SELECT origin, dest, carrier, count(*) AS carrier_flights, sum(arr) / count(*) AS carrier_delay,
    sum(count(*)) OVER route::BIGINT AS route_flights,
    sum(sum(arr)) OVER route / sum(count(*)) OVER route AS route_delay
FROM delays WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL
GROUP BY origin, dest, carrier
WINDOW route AS (PARTITION BY origin, dest)
QUALIFY row_number() OVER (route ORDER BY carrier_delay, carrier_flights DESC, carrier) = 1
"""

EXACT_DELAY_PERCENTILES = f"""
WITH {DELAYS_CTE}
SELECT carrier, count(*) AS num_flights, quantile_disc(arr, 0.5) AS p50,
    quantile_disc(arr, 0.9) AS p90, quantile_disc(arr, 0.99) AS p99
FROM delays GROUP BY carrier
"""
