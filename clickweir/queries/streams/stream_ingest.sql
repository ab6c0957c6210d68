-- uses: valid_events
SELECT * FROM valid_events
