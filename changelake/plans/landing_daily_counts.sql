-- Landed lines and distinct changes per stream, capture date and operation.
SELECT stream, date_partition, op, COUNT(*) AS lines, COUNT(DISTINCT lsn) AS changes,
       COUNT(*) - COUNT(DISTINCT lsn) AS repeats
FROM landing_lines
GROUP BY stream, date_partition, op
