-- The route table of the named lines.
-- uses: route_table
SELECT * EXCLUDE (service) FROM line_names JOIN route_table USING (line)
