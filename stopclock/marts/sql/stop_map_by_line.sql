-- Each line's map markers.
-- uses: stop_map_by_page
SELECT * EXCLUDE (tenths) FROM stop_map_by_page WHERE line <> 'All'
