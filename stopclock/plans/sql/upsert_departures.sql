-- The history after each incoming poll has replaced the older rows of its departure.
-- uses: incoming_departures
SELECT * EXCLUDE (incoming, stored_unix, incoming_unix),
       CASE WHEN NOT incoming THEN 'kept' WHEN stored_unix IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM (
    SELECT *,
           max(query_date_unix) FILTER (NOT incoming) OVER departure AS stored_unix,
           max(query_date_unix) FILTER (incoming) OVER departure AS incoming_unix
    FROM (SELECT *, false AS incoming FROM departures UNION ALL SELECT *, true FROM incoming_departures)
    WINDOW departure AS (
        PARTITION BY origin_id, service_name, destination_name, planned_departure_date, planned_departure_time
    )
)
WHERE incoming = coalesce(incoming_unix > stored_unix, stored_unix IS NULL)
