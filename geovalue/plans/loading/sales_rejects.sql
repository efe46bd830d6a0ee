-- uses: checked_price_lines
SELECT line_id, file_name, line_text, reason FROM checked_price_lines WHERE reason IS NOT NULL
