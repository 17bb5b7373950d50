SELECT * EXCLUDE (player_a, player_b) FROM lane_pairs
