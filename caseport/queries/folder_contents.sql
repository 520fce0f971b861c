-- Distinct tests in /root or below.
SELECT DISTINCT issue_id, CASE WHEN folder IS NULL OR folder = '' THEN '/' ELSE folder END AS folder FROM target_tests
WHERE (CASE WHEN folder IS NULL OR folder = '' THEN '/' ELSE folder END) = '/root'
   OR starts_with(CASE WHEN folder IS NULL OR folder = '' THEN '/' ELSE folder END, '/root/')
