SELECT customer_address_no, count(DISTINCT release_key) AS release_count,
    count(DISTINCT release_key) FILTER (moves.days_moved <> 0) AS moved_releases,
    count(*) FILTER (moves.days_moved < 0) AS pull_ins, count(*) FILTER (moves.days_moved > 0) AS push_outs,
    coalesce(sum(abs(moves.days_moved)), 0)::BIGINT AS days_moved, 1 - moved_releases / release_count AS stable_share
FROM sales LEFT JOIN {{ reschedule_alerts }} moves USING (release_key)
WHERE customer_address_no IS NOT NULL
GROUP BY customer_address_no
