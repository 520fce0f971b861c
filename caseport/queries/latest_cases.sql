-- Current version of every source case: its row with the largest seq.
SELECT id, project, section_id, title, updated_on::TIMESTAMP AS updated_on, seq FROM (SELECT * FROM cases QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
