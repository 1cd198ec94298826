"""Short-term consumer loan study: audit loan statuses and predict which loans go into collection."""
