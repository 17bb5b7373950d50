"""Gold layer: lane matchups and their statistics, fully recomputed from silver."""
