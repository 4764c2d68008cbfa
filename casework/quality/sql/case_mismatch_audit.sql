WITH bookings (table_name, owner_case_id, booked_case_id) AS (
    SELECT 'lab_analysis', item.case_id, booking.case_id
    FROM lab_analysis AS booking JOIN evidence_items AS item USING (evidence_id)
    UNION ALL
    SELECT 'has', item.case_id, booking.case_id
    FROM ${transfers} AS booking JOIN evidence_items AS item USING (evidence_id)
    UNION ALL
    SELECT 'participate', case_event.case_id, booking.case_id
    FROM ${attendances} AS booking JOIN case_event USING (case_event_id)
)
SELECT *, count(*) AS row_count FROM bookings WHERE owner_case_id <> booked_case_id GROUP BY ALL
