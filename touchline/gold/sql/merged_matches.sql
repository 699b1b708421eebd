FROM ${latest_match_updates}
UNION ALL
FROM silver_matches ANTI JOIN match_updates USING (match_id)
