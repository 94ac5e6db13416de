SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS line, section, code FROM section_codes
