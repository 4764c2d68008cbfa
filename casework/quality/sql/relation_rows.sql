-- The keys of every row of the twenty relations, repeats included.
WITH labels AS (
    SELECT case_id, lower(unnest(crime_types)) AS entry FROM case_record
), contacts AS (
    SELECT personnel_id, lower(unnest(contact_info)) AS entry FROM personnel
), judge_contacts AS (
    SELECT judge_id, lower(unnest(contact_info)) AS entry FROM judge
)
SELECT 'department' AS table_name, concat(did) AS row_key, did FROM department
UNION ALL BY NAME
SELECT 'judge' AS table_name, concat(judge_id) AS row_key, judge_id FROM judge
UNION ALL BY NAME
SELECT 'personnel' AS table_name, concat(personnel_id) AS row_key, personnel_id, did FROM personnel
UNION ALL BY NAME
SELECT 'case_record' AS table_name, concat(case_id) AS row_key, case_id FROM case_record
UNION ALL BY NAME
SELECT 'warrant' AS table_name, concat(warrant_id) AS row_key, warrant_id, case_id FROM warrant
UNION ALL BY NAME
SELECT 'case_event' AS table_name, concat(case_event_id, '|', case_id) AS row_key,
       case_event_id, case_id
FROM case_event
UNION ALL BY NAME
SELECT 'evidence_items' AS table_name, concat(evidence_id, '|', case_id) AS row_key,
       evidence_id, case_id
FROM evidence_items
UNION ALL BY NAME
SELECT 'lab_analysis' AS table_name, concat(analysis_id) AS row_key,
       personnel_id, case_id, evidence_id
FROM lab_analysis
UNION ALL BY NAME
SELECT 'chain_of_custody' AS table_name, concat(custody_id) AS row_key, custody_id
FROM chain_of_custody
UNION ALL BY NAME
SELECT 'has' AS table_name, concat(custody_id, '|', case_id, '|', evidence_id) AS row_key,
       custody_id, case_id, evidence_id
FROM chain_of_custody WHERE coalesce(case_id, evidence_id) IS NOT NULL
UNION ALL BY NAME
SELECT 'crime_type' AS table_name, concat(case_id, '|', entry) AS row_key, case_id
FROM labels WHERE entry IS NOT NULL
UNION ALL BY NAME
SELECT 'contact_info' AS table_name, concat(entry, '|', personnel_id) AS row_key, personnel_id
FROM contacts WHERE entry IS NOT NULL
UNION ALL BY NAME
SELECT 'jcontact_info' AS table_name, concat(judge_id, '|', entry) AS row_key, judge_id
FROM judge_contacts WHERE entry IS NOT NULL
UNION ALL BY NAME
SELECT role AS table_name, concat(personnel_id) AS row_key, personnel_id,
       if(role = 'administrative_staff', oversee_did, NULL) AS oversee_did
FROM ${roles_held} JOIN personnel USING (personnel_id)
UNION ALL BY NAME
SELECT link_type AS table_name, concat(personnel_id, '|', case_id) AS row_key,
       personnel_id, case_id
FROM staff_link WHERE link_type = 'handle'
UNION ALL BY NAME
SELECT link_type AS table_name, concat(personnel_id, '|', case_id, '|', case_event_id) AS row_key,
       personnel_id, case_id, case_event_id
FROM staff_link WHERE link_type = 'participate'
UNION ALL BY NAME
SELECT link_type AS table_name, concat(personnel_id, '|', custody_id) AS row_key,
       personnel_id, custody_id
FROM staff_link WHERE link_type = 'part_of'
UNION ALL BY NAME
SELECT link_type AS table_name, concat(warrant_id, '|', personnel_id, '|', judge_id) AS row_key,
       warrant_id, personnel_id, judge_id
FROM staff_link WHERE link_type = 'handled_by'
