SELECT cells_per_degree,
       floor(x * cells_per_degree)::INTEGER AS cell_x,
       floor(y * cells_per_degree)::INTEGER AS cell_y,
       count(*) AS violations, count(DISTINCT licenseplate) AS plates, avg(speed) AS mean_speed
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM stored_rows WHERE has_position)
GROUP BY ALL
