"""Reading and writing snapshot lines, snapshot files, leaderboard CSV and the request log."""
