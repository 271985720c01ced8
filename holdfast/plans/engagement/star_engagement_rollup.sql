SELECT period_name, device, count(*) AS activity_rows, count(*) FILTER (isodow(activity_date) > 5) AS weekend_rows,
       count(DISTINCT user_id) FILTER (lessons_completed > 0) AS active_users,
       coalesce(sum(lessons_completed), 0)::BIGINT AS lessons, coalesce(sum(xp_gained), 0)::BIGINT AS xp
FROM daily_activity JOIN users USING (user_id),
     unnest([coalesce(upper(device_type), 'unknown'), 'all']) devices (device),
     unnest([strftime(activity_date, '%Y-%m'), strftime(activity_date, '%Y-Q') || quarter(activity_date),
             strftime(activity_date, '%Y'), 'all']) periods (period_name)
GROUP BY period_name, device
