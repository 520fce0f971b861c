-- Report rows numbered 1.. without gaps in seq order.
SELECT row_number() OVER (ORDER BY seq) AS "row", seq, source_id, action FROM migration_report
