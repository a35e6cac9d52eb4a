-- The longest text, in code points, that each column may hold.
SELECT *
FROM (VALUES ('provider_id', 10), ('hospital_name', 200), ('address', 200), ('city', 100),
             ('state', 2), ('zip_code', 10), ('county_name', 100), ('region', 50),
             ('phone_number', 20), ('hospital_type', 100), ('hospital_ownership', 100),
             ('measure_id', 50), ('measure_name', 300), ('category', 100), ('sub_category', 100),
             ('footnote', 500)) AS limits(column_name, max_length)
