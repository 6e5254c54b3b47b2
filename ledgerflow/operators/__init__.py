"""DataFrame-to-DataFrame operators: cleaning, rollups, marts, history, quality."""
