-- uses: technology_hashes
SELECT * FROM technology_hashes WHERE tecnologia IS NOT NULL
