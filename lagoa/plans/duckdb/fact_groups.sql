-- uses: counted_groups
SELECT * EXCLUDE (silver_rows) FROM counted_groups
