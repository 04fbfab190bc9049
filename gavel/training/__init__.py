"""Models that predict the probability that a bid is the final bid of its auction."""
