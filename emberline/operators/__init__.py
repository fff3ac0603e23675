"""DataFrame-to-DataFrame operators. They take column names and compose with `transform`."""
