"""Sources of raw bars: bulk files, a landing folder of per-ticker files, or a provider queried per ticker."""
