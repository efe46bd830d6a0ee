-- uses: checked_postcode_lines
SELECT line_id, line_text, reason FROM checked_postcode_lines WHERE reason IS NOT NULL
