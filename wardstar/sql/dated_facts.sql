-- The facts of known hospitals on days of the calendar.
-- uses: hospital_facts, calendar_days
SELECT * FROM hospital_facts JOIN calendar_days USING (date_key)
