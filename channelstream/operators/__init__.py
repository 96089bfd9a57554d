"""DataFrame-to-DataFrame operators on envelopes, stored tables and fetch records."""
