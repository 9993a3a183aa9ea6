WITH rows AS (
    SELECT row_pos, site_id, $severity AS severity FROM $records WHERE bp_label IS NOT NULL
)
SELECT site_id, site_name, severity, count(row_pos) AS count,
    (sum(count) OVER (PARTITION BY site_id))::BIGINT AS total_site,
    coalesce(count / nullif(total_site, 0), 0) AS perc
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 99]) AS severity FROM sites)
LEFT JOIN rows USING (site_id, severity)
GROUP BY site_id, site_name, severity
