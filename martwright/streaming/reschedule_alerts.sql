SELECT release_key, update_date, lag(due_day) OVER (PARTITION BY release_key ORDER BY update_date) AS old_due_day,
    due_day AS new_due_day, (new_due_day - old_due_day)::INTEGER AS days_moved
FROM (SELECT DISTINCT release_key, update_date, due_date::DATE AS due_day FROM sales_release WHERE due_date IS NOT NULL)
QUALIFY old_due_day <> new_due_day
