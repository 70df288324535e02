-- Every name of every stop, with the stop's mean coordinates.
-- uses: registered_stops
SELECT origin_id, latitude_mean, longitude_mean, unnest(name_list) AS stop_name FROM registered_stops
