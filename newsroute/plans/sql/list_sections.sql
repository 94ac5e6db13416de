SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS position, section, code FROM section_codes
