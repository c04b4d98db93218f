"""Models trained on daily prices: per-coin price forecasts, move risk and behaviour clusters."""
