WITH versions AS (
    SELECT *, update_date::DATE AS saved_day,
        lead(update_date::DATE) OVER (PARTITION BY release_key ORDER BY update_date) AS replaced_day
    FROM (SELECT DISTINCT * FROM release_rows)
),
periods AS (SELECT *, end_date + 5 AS close_day FROM fiscal_period)
SELECT period_display AS period, close_day,
    count(*) FILTER (saved_day >= close_day) AS versions_added,
    count(*) FILTER (replaced_day >= close_day) AS versions_withdrawn,
    max(greatest(saved_day, replaced_day)) FILTER (greatest(saved_day, replaced_day) >= close_day) AS last_change_day,
    coalesce(sum(shipped) FILTER (saved_day < close_day AND coalesce(replaced_day >= close_day, true)), 0)
        AS shipped_at_close,
    coalesce(sum(shipped) FILTER (replaced_day IS NULL), 0) AS shipped_now
FROM versions JOIN periods ON begin_date <= ship_date AND ship_date < end_date
GROUP BY period_display, close_day
