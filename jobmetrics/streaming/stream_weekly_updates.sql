SELECT date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start,
       agency,
       count(*) AS update_count,
       count(*) FILTER (change_type = 'new') AS new_count,
       count(*) FILTER (change_type = 'withdraw') AS withdraw_count,
       count(*) FILTER (process_date > changed_at + INTERVAL 24 HOUR) AS late_count
FROM ${listing_changes}
GROUP BY ALL
