SELECT section, code FROM section_codes
