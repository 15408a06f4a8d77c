SELECT update_date::DATE AS update_day, count(*) AS change_count, count(*) FILTER (shipped > 0) AS shipped_changes,
    coalesce(sum(shipped) FILTER (shipped > 0), 0) AS quantity_shipped,
    count(*) FILTER (ordered IS NULL OR shipped IS NULL) AS unreadable_changes
FROM (SELECT DISTINCT * FROM release_rows)
GROUP BY update_day
