"""Feature engineering: build model inputs from the auction and bid snapshots."""
