"""Gold layer: data marts and the dashboard views built on them."""
