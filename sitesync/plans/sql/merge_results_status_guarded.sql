-- uses: merged_results
SELECT * FROM merged_results
