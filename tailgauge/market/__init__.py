"""Market data derived only from FX rates: bars, returns, lookbacks, quality checks and currency conversion."""
