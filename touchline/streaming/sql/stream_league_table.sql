WITH matches AS ${merged_matches}
FROM ${standings}
