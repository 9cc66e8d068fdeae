SELECT l.row_no AS lab_row_no, c.row_no AS case_row_no, lab_id, l.case_id, disease_name,
    epoch_us(c.received_at) // 1000000 - epoch_us(l.received_at) // 1000000 AS lag_seconds
FROM raw_labs l LEFT JOIN raw_cases c
    ON l.case_id = c.case_id
    AND c.received_at BETWEEN l.received_at - INTERVAL 720 HOUR AND l.received_at + INTERVAL 720 HOUR
WHERE result = 'Positive'
