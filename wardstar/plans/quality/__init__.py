"""The daily load's data quality gate, and audits of the source data and the star schema."""
