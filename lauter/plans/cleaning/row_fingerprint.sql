-- uses: dimension_rows
SELECT record_no, id, hash_merge FROM dimension_rows
