SELECT DISTINCT case_id, lower(label) AS crime_type
FROM (SELECT case_id, unnest(crime_types) AS label FROM case_record)
WHERE label IS NOT NULL
