SELECT employee_id, opened_on AS delivered_on, effective_start_date, effective_end_date FROM versions
