"""DataFrame-to-DataFrame operators: snapshots, backlog, history, billing, quality."""
