-- The lines of readable files that are not trips.
SELECT file_path, line FROM delivered_lines WHERE NOT sound
