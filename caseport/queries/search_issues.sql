-- Issues whose summary mentions login or checkout, or whose back-reference names c50001.
SELECT issue_id, key, summary, source_ref FROM target_issues
WHERE coalesce(contains(lower(summary), 'login'), false) OR coalesce(contains(lower(summary), 'checkout'), false)
   OR coalesce(contains(lower(source_ref), 'c50001'), false)
