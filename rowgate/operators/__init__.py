"""DataFrame-to-DataFrame operators: validation, projection, envelopes, merges."""
