"""Payment graph analysis: money mules, cycles, fraud rings, fund tracing, hubs and communities."""
