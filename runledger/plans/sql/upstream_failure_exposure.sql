-- uses: last_writers
SELECT * EXCLUDE (writer_status) FROM last_writers WHERE writer_status = 3
