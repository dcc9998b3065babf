-- uses: flatten_json
SELECT * FROM flatten_json
