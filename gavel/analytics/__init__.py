"""Descriptive analytics on auctions, bidders and products, independent of the prediction models."""
