-- Expects "matches".
WITH results AS ${results_by_side}
FROM ${ranked_records}
