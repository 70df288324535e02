"""Historical delay, punctuality and cancellation metrics, computed for five lookback periods at once."""
