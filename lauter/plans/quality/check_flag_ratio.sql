-- uses: check_batch_gates
SELECT * FROM check_batch_gates WHERE threshold IS NOT NULL
