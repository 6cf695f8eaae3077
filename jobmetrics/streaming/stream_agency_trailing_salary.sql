SELECT * FROM ${agency_trailing_salary}
