-- The colours of the network's map markers.
-- uses: stop_map
SELECT lookback, origin_id, mean_delay,
       printf('#%02x%02x%02xff', channel[1], channel[2], channel[3]) AS marker_colour,
       printf('#%02x%02x%02xff', channel[4], channel[5], channel[6]) AS marker_colour_alt
FROM (
    SELECT *,
           [floor(((1 - t) * ends[1] + t * ends[2]) / 255 * 255.9999)::INTEGER
            FOR ends IN [[255, 0], [165, 0], [0, 255], [0, 255], [128, 0], [0, 0]]] AS channel
    FROM (SELECT *, if(mean_delay IS NULL, NULL, least(greatest((mean_delay - 0.5) / 6.5, 0), 1)) AS t FROM stop_map)
)
