"""DataFrame-in, DataFrame-out operators over logs and transfers."""
