-- The number of rows of each mart, which is the number of its occurring keys.
-- uses: lookbacks, departures_by_lookback, registered_stops
SELECT mart, lookback, row_count
FROM (
    SELECT lookback,
           count(DISTINCT planned_date) FILTER (ran) AS "MeanBy_Date",
           count(DISTINCT day_of_week) FILTER (ran) AS "MeanBy_DayOfWeek",
           count(DISTINCT bucket_30 || day_type) FILTER (ran) AS "MeanBy_TimeOfDay30MinBuckets_WeekdayOrWeekend",
           count(DISTINCT bucket_15 || day_type) FILTER (ran) AS "MeanBy_TimeOfDay15MinBuckets_WeekdayOrWeekend",
           count(DISTINCT line) FILTER (ran) AS "MeanBy_Line",
           count(DISTINCT service) FILTER (ran) AS "MeanBy_Service",
           count(DISTINCT line || planned_date) FILTER (ran) AS "MeanBy_Line_Date",
           count(DISTINCT line || day_of_week) FILTER (ran) AS "MeanBy_Line_DayOfWeek",
           count(DISTINCT line || bucket_30 || day_type) FILTER (ran)
               AS "MeanBy_Line_TimeOfDay30MinBuckets_WeekdayOrWeekend",
           "MeanBy_Date" AS "PercDelaysBy_Date",
           "MeanBy_Line" AS "PercDelaysBy_Line",
           "MeanBy_Service" AS "PercDelaysBy_Service",
           "MeanBy_Line_Date" AS "PercDelaysBy_Line_Date",
           count(DISTINCT line) FILTER (is_cancelled IN ('True', 'False')) AS "CancellationCountBy_Line",
           count(DISTINCT service) FILTER (is_cancelled IN ('True', 'False')) AS "CancellationCountBy_Service",
           count(DISTINCT delay) FILTER (ran) AS "DelayDistribution",
           count(DISTINCT origin_id) FILTER (ran AND latitude_mean IS NOT NULL) AS "StopMap",
           count(DISTINCT line || ' ' || origin_id) FILTER (ran AND latitude_mean IS NOT NULL) AS "StopMap_Line",
           1::BIGINT AS "SummaryTable"
    FROM lookbacks
    LEFT JOIN departures_by_lookback USING (lookback)
    LEFT JOIN registered_stops USING (origin_id)
    GROUP BY lookback
)
UNPIVOT (row_count FOR mart IN (COLUMNS(* EXCLUDE (lookback))))
