-- uses: sent_results
SELECT * FROM sent_results
