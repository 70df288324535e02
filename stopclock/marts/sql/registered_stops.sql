-- Each listed stop with its mean coordinates and its names.
SELECT origin_id,
       avg(latitude) FILTER (NOT isnan(latitude)) AS latitude_mean,
       avg(longitude) FILTER (NOT isnan(longitude)) AS longitude_mean,
       list_sort(list(DISTINCT coalesce(stop_name, ''))) AS name_list
FROM stop_listings
WHERE origin_id IS NOT NULL
GROUP BY origin_id
