"""History that the current-state tables do not retain: versions, transitions and snapshots."""
