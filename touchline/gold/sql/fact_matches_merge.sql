WITH matches AS ${merged_matches}
FROM ${keyed_matches}
