-- Running success and failure counts, percent, rate and ETA at every 25th and the last reply.
WITH o AS (SELECT ts, op_id, coalesce(http_status IN (200, 201) AND exception IS NULL, false) AS ok FROM receipts),
n AS (SELECT ts, row_number() OVER (ORDER BY ts, op_id) AS p,
        sum(ok::INTEGER) OVER (ORDER BY ts, op_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
        count(*) OVER () AS total FROM o),
r AS (SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) / 1000000.0 AS elapsed FROM n
      WHERE p % 25 = 0 OR p = total),
q AS (SELECT *, CASE WHEN elapsed > 0 THEN p / elapsed ELSE 0.0 END AS rate FROM r)
SELECT p::BIGINT AS processed, s::BIGINT AS successes, (p - s)::BIGINT AS failures, 100.0 * p / total AS percent,
  rate, CASE WHEN rate > 0 THEN (total - p) / rate ELSE 0.0 END AS eta
FROM q
