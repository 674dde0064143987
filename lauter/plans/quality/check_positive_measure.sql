-- uses: check_summary_gates
SELECT * FROM check_summary_gates WHERE check_name = 'positive_count'
