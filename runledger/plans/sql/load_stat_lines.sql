-- uses: placed_statistics
SELECT * EXCLUDE (place) FROM placed_statistics
