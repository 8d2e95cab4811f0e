-- The stored sales after the corrections.
SELECT * FROM corrected_lines
