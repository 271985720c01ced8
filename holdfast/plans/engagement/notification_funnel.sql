SELECT attribute, segment, count(*) AS sent_count, count(*) FILTER (opened) AS opened_count,
       count(*) FILTER (clicked) AS clicked_count, opened_count / nullif(count(opened), 0) AS open_rate,
       clicked_count / nullif(count(clicked), 0) AS click_rate,
       clicked_count / nullif(opened_count, 0) AS clicks_per_open
FROM notifications UNPIVOT (segment FOR attribute IN (channel, notification_type))
GROUP BY attribute, segment
