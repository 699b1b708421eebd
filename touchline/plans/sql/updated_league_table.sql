WITH matches AS ${merged_matches}
FROM ${described_standings}
