-- uses: check_batch_gates
SELECT * EXCLUDE (ratio, threshold) FROM check_batch_gates WHERE check_name = 'unique_id'
