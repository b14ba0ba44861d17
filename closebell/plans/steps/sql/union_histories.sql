-- uses: read_history_files
SELECT * FROM read_history_files
