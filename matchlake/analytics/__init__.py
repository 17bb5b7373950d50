"""Analytics reports on champions, players and match timelines."""
