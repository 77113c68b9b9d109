-- The parsed tape with standard job titles: what the load fills.
SELECT parsed.* REPLACE (titles.emp_title AS emp_title)
FROM ${parse_tape_fields} AS parsed
JOIN ${normalize_job_titles} AS titles USING (row_no)
