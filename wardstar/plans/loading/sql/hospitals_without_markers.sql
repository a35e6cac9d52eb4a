SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (fetched_at)), ''), 'N/A'), 'Not Available'),
       fetched_at
FROM hospital_general
