SELECT link_type, personnel_id, (sum(count(*)) OVER (PARTITION BY link_type))::BIGINT AS type_rows,
       count(*) AS approx_rows
FROM staff_link
GROUP BY link_type, personnel_id
QUALIFY 1000 * approx_rows >= type_rows
