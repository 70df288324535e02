-- Each earlier poll's delay beside its departure's final delay.
-- uses: timed_daily_extracts
SELECT service_name, (final_unix - query_date_unix + 300) // 600 * 10 AS lead_minutes, early_delay, final_delay
FROM (
    SELECT *, first(query_date_unix) OVER polls AS final_unix, first(early_delay) OVER polls AS final_delay
    FROM (
        SELECT *,
               (origin_id, service_name, destination_name, planned_departure_date, planned_departure_time) AS departure,
               if(ran, delay, NULL) AS early_delay
        FROM timed_daily_extracts
        QUALIFY row_number() OVER (PARTITION BY departure, query_date_unix ORDER BY extract_row_id) = 1
    )
    WINDOW polls AS (PARTITION BY departure ORDER BY query_date_unix DESC)
)
WHERE query_date_unix < final_unix AND early_delay IS NOT NULL AND final_delay IS NOT NULL
